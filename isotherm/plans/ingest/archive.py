"""The stored archive of readings, updated incrementally from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from isotherm.functions.dates import day_of, month_start
from isotherm.operators.aggregates import last_per_key
from isotherm.operators.filters import require_non_empty
from isotherm.operators.partitioning import fits_broadcast, reduce_by_site
from isotherm.operators.projection import with_columns_once
from isotherm.schema import (
    FEED_ORDER,
    MEASURES,
    READING_FIELDS,
    SITE_KEY,
    get_table_ddl,
)
from isotherm.sources.stored_table import StoredTable
from isotherm.sources.workspace import materialize, temporary_results

_MERGE_KEY = [*SITE_KEY, "obs_date"]

# Rows from the initial load have null feed ordering columns, so any message supersedes them.
_ROW_SCHEMA = f"{get_table_ddl('reading_feed')}, archived boolean"


class ReadingArchive:
    """Merge-on-read table of the latest unvalidated reading per site and date, in feed order.

    Corrections span all years, so rewriting every affected partition would rewrite the whole
    archive on each batch. A merge therefore only appends the batch's latest record per key.
    These are applied to the affected months at read time, until ``compact`` rewrites those months.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        month = coalesce(
            month_start(day_of(col("obs_date"))).cast("string"), lit("undated")
        )
        self._month = month
        self._settled = StoredTable(
            spark, f"{path}/settled", _ROW_SCHEMA, month, gather=True
        )
        # The same table, for writing rows that are already partitioned and sorted by month.
        self._initial = StoredTable(
            spark, f"{path}/settled", f"{_ROW_SCHEMA}, period string", col("period")
        )
        self._recent = StoredTable(spark, f"{path}/recent", _ROW_SCHEMA)

    def start_from(self, readings: DataFrame) -> None:
        """Load the last reading per site and date, unless the initial load has already run."""
        df = require_non_empty(readings, *MEASURES)
        df = reduce_by_site(df, readings, _MERGE_KEY, last_per_key, period=self._month)
        df = df.withColumns(
            {"archived": lit(True), **dict.fromkeys(FEED_ORDER, lit(None))}
        )
        self._initial.replace(df, batch="initial archive")

    def merge(self, messages: DataFrame, batch_id: str | None = None) -> None:
        """Upsert a batch of messages. Batches may be replayed or arrive out of order."""
        latest = last_per_key(
            require_non_empty(messages, *MEASURES), _MERGE_KEY, FEED_ORDER
        )
        self._recent.append(latest.withColumn("archived", lit(False)), batch_id)

    def compact(self) -> None:
        """Rewrite month partitions that have pending updates, so reading them needs no join."""
        updates = self._recent.read()
        months = self._settled.partitions_of(updates)
        with temporary_results(updates.sparkSession):
            self._settled.replace(self._overlay(updates, months), partitions=months)
        self._recent.replace(updates.limit(0))

    def current(self) -> DataFrame:
        """Return the current snapshot; ``origin`` marks each row as kept, inserted or updated."""
        updates = self._recent.read()
        affected_months = self._settled.partitions_of(updates)
        unaffected_rows = self._settled.read(
            set(self._settled.partitions()) - set(affected_months)
        )
        origin = (
            when(col("received_at").isNull() & col("message_id").isNull(), "kept")
            .when(col("archived"), "updated")
            .otherwise("inserted")
        )
        snapshot = unaffected_rows.unionByName(self._overlay(updates, affected_months))
        return snapshot.select(*READING_FIELDS, origin.alias("origin"))

    def _overlay(self, updates: DataFrame, months: list[str]) -> DataFrame:
        """Return the base rows for ``months`` with ``updates`` applied.

        If the updated keys can be broadcast, they are joined map-side and only matching rows are
        deduplicated. Otherwise, updates and base rows go through a single shuffle by site, which
        keeps each site's days adjacent so that they compress well.
        """
        base = self._settled.read(months)
        partition_exists = col("month").isin(self._settled.partitions())
        corrections = with_columns_once(updates, month=self._month).where(
            partition_exists
        )
        keys = materialize(corrections.select(*_MERGE_KEY).distinct(), "recent-keys")
        if fits_broadcast(keys):
            candidates = base.join(keys, _MERGE_KEY, "semi").unionByName(updates)
            return base.join(keys, _MERGE_KEY, "anti").unionByName(
                _get_latest_records(candidates, _MERGE_KEY)
            )
        # Preserve join semantics: a base row with a null in its key never matches another row.
        has_null_key = greatest(*map(isnull, _MERGE_KEY))
        df = base.withColumn("apart", when(has_null_key, monotonically_increasing_id()))
        df = df.unionByName(updates, allowMissingColumns=True)
        return reduce_by_site(df, df, [*_MERGE_KEY, "apart"], _get_latest_records).drop(
            "apart"
        )


def _get_latest_records(rows: DataFrame, keys: list[str]) -> DataFrame:
    return last_per_key(rows, keys, FEED_ORDER, archived=bool_or("archived"))

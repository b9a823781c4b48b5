"""Streaming state and month reports, updated incrementally at a cost that scales with batch size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from isotherm.operators.aggregates import (
    aggregate_totals,
    last_per_key,
    merge_totals,
    weighted_mean,
)
from isotherm.operators.filters import (
    cast_measures,
    filter_eligible_stations,
    require_non_empty,
)
from isotherm.operators.joins import count_listings, join_stations
from isotherm.operators.parsing import parse_readings
from isotherm.plans.report.from_tables import (
    filter_valid_months,
    label_report,
    compute_station_month_totals,
    with_month,
)
from isotherm.schema import DEFAULT_COUNTRY, FEED_ORDER, MEASURES, STATE_MONTH_KEY
from isotherm.sources.stored_table import BatchId, StoredTable
from isotherm.sources.workspace import materialize
from isotherm.streaming.job import StreamingJob


class LastReadingReport(StreamingJob):
    """Maintain the last-reading report incrementally from the feed.

    The streaming state holds each station's latest message, and only updated stations are emitted.
    Their contributions are partitioned by the ``state`` column, so a batch recomputes report rows
    only for the affected states. A row is removed once no station contributes to it.
    """

    output_mode = "update"

    def __init__(
        self, stations: DataFrame, path: str, country: str = DEFAULT_COUNTRY
    ) -> None:
        super().__init__(stations.sparkSession, path)
        self._stations = filter_eligible_stations(stations, country)
        self.contributions = StoredTable(
            self._spark,
            f"{path}/contributions",
            "state string, station_id string, listings bigint, "
            "month string, temp string, obs_count string",
            partition_by=F.hex("state"),
            gather=True,
        )
        self._report = StoredTable(
            self._spark,
            f"{path}/report",
            "position int, label string, state string, month string, pairs bigint, avg_temp double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        messages = require_non_empty(stream.drop("wban"), *MEASURES)
        return with_month(last_per_key(messages, ["station_id"], FEED_ORDER))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        changed = materialize(_with_listings(batch_df, self._stations), "contributions")
        affected_states = self.contributions.partitions_of(changed)
        unchanged = self.contributions.read(affected_states).join(
            changed, "station_id", "anti"
        )
        merged = unchanged.unionByName(changed.select(unchanged.columns))
        self.contributions.replace(merged, batch_id, affected_states)

        valid_readings = filter_valid_months(cast_measures(merged, *MEASURES))
        totals = aggregate_totals(valid_readings, [*STATE_MONTH_KEY, "listings"])
        means = _compute_report_means(
            merge_totals(totals, STATE_MONTH_KEY, copies="listings")
        )
        unaffected = (
            self._report.read()
            .where(~F.hex("state").isin(affected_states))
            .select(means.columns)
        )
        self._report.replace(label_report(unaffected.unionByName(means)), batch_id)

    def result(self) -> DataFrame:
        return self._report.read().drop(*STATE_MONTH_KEY)


class AllReadingsReport(StreamingJob):
    """Maintain state and month means over all raw readings ingested so far.

    The input is append-only, so the stream is stateless: each batch's totals are merged into the
    stored report totals, which have twelve rows per state.
    """

    def __init__(
        self, stations: DataFrame, path: str, country: str = DEFAULT_COUNTRY
    ) -> None:
        super().__init__(stations.sparkSession, path)
        self._stations = filter_eligible_stations(stations, country)
        self._totals = StoredTable(
            self._spark,
            f"{path}/totals",
            "state string, month string, reading_rows bigint, total_temp double, "
            "total_count double",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_readings(stream, skip_malformed=True)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return filter_valid_months(compute_station_month_totals(batch_df))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        batch_totals = merge_totals(
            _with_listings(batch_df, self._stations), STATE_MONTH_KEY, copies="listings"
        )
        totals = merge_totals(
            self._totals.read().unionByName(batch_totals), STATE_MONTH_KEY
        )
        self._totals.replace(totals, batch_id)

    def result(self) -> DataFrame:
        return _compute_report_means(self._totals.read()).withColumn(
            "month", col("month").cast("int")
        )


def _with_listings(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``state`` and ``listings`` columns, counting only the stations present in ``df``."""
    return join_stations(
        count_listings(stations.join(df, "station_id", "semi"), "state"), df
    )


def _compute_report_means(totals: DataFrame) -> DataFrame:
    return weighted_mean(totals).selectExpr(
        *STATE_MONTH_KEY, "reading_rows AS pairs", "avg_temp"
    )

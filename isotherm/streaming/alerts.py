"""Streaming alerts on the feed that handle out-of-order messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lead,
    lit,
    pmod,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from isotherm.operators.cleaning import filter_valid_readings, with_year_month
from isotherm.schema import FEED_ORDER, SITE_KEY
from isotherm.sources.stored_table import BatchId, StoredTable
from isotherm.sources.workspace import materialize
from isotherm.streaming.job import StreamingJob

_STATION_MONTH_KEY = ["station_id", "month"]
_MICROSECOND = timedelta(microseconds=1)
_PERIOD_MICROS = timedelta(days=28) // _MICROSECOND
_OUTAGE_COLUMNS = [*SITE_KEY, "silent_from", "resumed_at"]


class RecordHighs(StreamingJob):
    """Alerts on messages that set a record high for their station and calendar month.

    A message that is not a record high on arrival can never become one or affect other alerts.
    Only record highs are therefore stored, and they are re-evaluated with each batch. A late
    message retracts any alerts later in feed order that do not exceed its temperature.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._archive_highs = StoredTable(
            spark,
            f"{path}/archive_highs",
            "station_id string, month int, archive_high double",
        )
        self._records = StoredTable(
            spark,
            f"{path}/records",
            "station_id string, month int, received_at timestamp, message_id bigint, "
            "obs_day date, temp double, previous_high double",
            partition_by=col("month"),
        )

    def start_from(self, readings_df: DataFrame) -> None:
        """Initialize the baseline highs from archived readings, unless already initialized."""
        grouped = with_year_month(filter_valid_readings(readings_df)).groupBy(
            *_STATION_MONTH_KEY
        )
        self._archive_highs.replace(
            grouped.agg(F.max("temp").alias("archive_high")), "archive"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = with_year_month(filter_valid_readings(stream_df))
        return valid_df.select(*_STATION_MONTH_KEY, *FEED_ORDER, "obs_day", "temp")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        months = self._records.partitions_of(batch_df)
        # Pre-filter per partition to reduce skew: a record high is also one within any subset.
        local_highs_df = _filter_record_highs(batch_df, lit(None), spark_partition_id())
        candidates_df = self._records.read(months).unionByName(local_highs_df)
        candidates_df = candidates_df.join(
            self._archive_highs.read(), _STATION_MONTH_KEY, "left"
        )
        self._records.replace(
            _filter_record_highs(candidates_df, col("archive_high")), batch_id, months
        )

    def result(self) -> DataFrame:
        """Return the alerts, excluding the first-ever reading for each station and month."""
        alerts_df = self._records.read().where(col("previous_high").isNotNull())
        return alerts_df.select(
            "message_id", "station_id", "obs_day", "temp", "previous_high"
        )


def _filter_record_highs(
    df: DataFrame, baseline_high: Column, *extra_keys: Column
) -> DataFrame:
    """Add ``previous_high`` and keep readings above ``baseline_high`` and all earlier readings."""
    window = Window.partitionBy(*_STATION_MONTH_KEY, *extra_keys).orderBy(*FEED_ORDER)
    preceding_max = F.max("temp").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_previous_df = df.withColumn(
        "previous_high", greatest(baseline_high, preceding_max)
    )
    return with_previous_df.where("previous_high IS NULL OR temp > previous_high")


class StationOutages(StreamingJob):
    """Detects open and closed outages: gaps in a site's messages longer than ``max_gap``.

    Each batch is merged with the state of its sites and any of their outages it could overlap. A
    late message can shorten, split or remove an outage. Closed outages are partitioned by period
    and are append-only unless one is retracted. Each site's first and last message times are stored
    separately in ``num_buckets`` hash partitions; this number must not change across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: timedelta = timedelta(hours=72),
        num_buckets: int = 16,
    ) -> None:
        super().__init__(spark, path)
        self._max_silence = max_gap // _MICROSECOND
        site_ddl = "station_id string, wban string"
        self.running = StoredTable(
            spark,
            f"{path}/running",
            f"{site_ddl}, first bigint, last bigint",
            partition_by=pmod(xxhash64(*SITE_KEY), lit(num_buckets)),
            gather=True,
        )
        self.closed = StoredTable(
            spark,
            f"{path}/closed",
            f"{site_ddl}, silent_from bigint, resumed_at bigint",
            partition_by=expr(f"resumed_at div {_PERIOD_MICROS}"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*SITE_KEY, unix_micros("received_at").alias("heard"))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate to one span per site and ``max_gap`` window, as no outage fits inside one."""
        grouped = batch_df.groupBy(
            *SITE_KEY, expr(f"heard div {self._max_silence} AS slot")
        )
        return grouped.agg(
            F.min("heard").alias("first"), F.max("heard").alias("last")
        ).drop("slot")

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        min_period = batch_df.agg(expr(f"min(first) div {_PERIOD_MICROS}")).first()[0]
        if min_period is None:
            return
        buckets = self.running.partitions_of(batch_df)
        bounds_df = self.running.read(buckets)
        periods = sorted(self.closed.partitions(), key=int)
        existing_df = self.closed.read(
            [period for period in periods if int(period) >= min_period]
        )
        # Materialize to force a shuffle of the unions below. Spark 4.1 skips it when grouping a
        # union of inputs shuffled by the same key, even if it coalesced their partitions differently.
        existing_df = materialize(
            existing_df.join(batch_df, SITE_KEY, "semi"), "known-outages"
        )

        spans_df = _split_active_spans(
            bounds_df.join(batch_df, SITE_KEY, "semi"), existing_df
        ).unionByName(batch_df)
        changes_df = materialize(
            _diff_outages(existing_df, _find_gaps(self._merged(spans_df))), "outages"
        )
        retracted_df = changes_df.where(~col("is_new"))
        stale_periods = self.closed.partitions_of(retracted_df)
        retained_df = self.closed.read(stale_periods).join(
            retracted_df, _OUTAGE_COLUMNS, "anti"
        )
        # Commit outages first, because they are derived from the site state before this batch.
        self.closed.replace(
            retained_df.union(changes_df.where("is_new").select(_OUTAGE_COLUMNS)),
            batch_id,
            stale_periods,
        )
        bounds_aggs = F.min("first").alias("first"), F.max("last").alias("last")
        self.running.replace(
            bounds_df.unionByName(batch_df).groupBy(*SITE_KEY).agg(*bounds_aggs),
            batch_id,
            buckets,
        )
        self.closed.compact(periods[:-1])

    def result(self) -> DataFrame:
        """Return all outages; ``resumed_at`` is null for those still open."""
        open_gaps_df = self.running.read().select(
            *SITE_KEY, col("last").alias("silent_from")
        )
        max_received_at = self.running.read().agg(F.max("last")).scalar()
        return (
            self.closed.read()
            .unionByName(open_gaps_df, allowMissingColumns=True)
            .withColumn(
                "silence", coalesce("resumed_at", max_received_at) - col("silent_from")
            )
            .where(col("silence") > self._max_silence)
            .select(
                *SITE_KEY,
                *(
                    timestamp_micros(name).alias(name)
                    for name in ("silent_from", "resumed_at")
                ),
                (col("silence") / (timedelta(hours=1) // _MICROSECOND)).alias(
                    "silent_hours"
                ),
            )
        )

    def _merged(self, spans_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*SITE_KEY).orderBy("first")
        previous_end = F.max("last").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            spans_df.withColumn(
                "after_outage", col("first") - previous_end > self._max_silence
            )
            .withColumn("span", count_if("after_outage").over(window))
            .groupBy(*SITE_KEY, "span")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )


def _split_active_spans(bounds_df: DataFrame, outages_df: DataFrame) -> DataFrame:
    """Split each site's ``first`` to ``last`` time range into the active spans between outages."""
    gaps_df = (
        outages_df.select(*_OUTAGE_COLUMNS)
        .union(bounds_df.select(*SITE_KEY, lit(None), "first"))
        .union(bounds_df.select(*SITE_KEY, "last", lit(None)))
    )
    span_end = lead("silent_from").over(
        Window.partitionBy(*SITE_KEY).orderBy("silent_from")
    )
    return gaps_df.select(
        *SITE_KEY, col("resumed_at").alias("first"), span_end.alias("last")
    ).dropna()


def _find_gaps(spans_df: DataFrame) -> DataFrame:
    resumed_at = lead("first").over(Window.partitionBy(*SITE_KEY).orderBy("first"))
    return (
        spans_df.select(*SITE_KEY, "last", resumed_at).toDF(*_OUTAGE_COLUMNS).dropna()
    )


def _diff_outages(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of the outages; ``is_new`` marks those from ``new_df``."""
    combined_df = old_df.selectExpr("*", "false AS is_new").union(
        new_df.selectExpr("*", "true")
    )
    counts_df = combined_df.groupBy(*_OUTAGE_COLUMNS).agg(
        F.max("is_new").alias("is_new"), count("*").alias("n")
    )
    return counts_df.where(col("n") == 1).drop("n")

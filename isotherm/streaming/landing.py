"""Exactly-once ingestion of a feed with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, trunc, when, year

from isotherm.concurrency import run_concurrently
from isotherm.functions.dates import utc_day
from isotherm.operators.aggregates import (
    reading_total_aggs,
    merge_total_aggs,
    weighted_mean,
)
from isotherm.operators.cleaning import filter_invalid_readings, filter_valid_readings
from isotherm.operators.joins import with_states
from isotherm.schema import DEFAULT_COUNTRY, FEED_ORDER, SITE_KEY, get_table_ddl
from isotherm.sources.stored_table import BatchId, StoredTable
from isotherm.sources.workspace import materialize
from isotherm.streaming.job import StreamingJob

# A reading is expected by the day after its observation date.
MAX_DELAY_DAYS = 1


class MessageLog(StoredTable):
    """A stored table of deduplicated messages.

    Duplicates share the same ``received_at``. The log is partitioned by the week of that
    timestamp, so deduplicating a batch scans only a few weeks, regardless of the total history.
    """

    def __init__(self, spark: SparkSession, path: str, schema_ddl: str) -> None:
        super().__init__(
            spark, path, schema_ddl, trunc(utc_day(col("received_at")), "week")
        )

    def append(self, df: DataFrame, batch: BatchId | None = None) -> None:
        """Append messages and compact fragmented partitions, except the latest week."""
        super().append(df, batch)
        self.compact(sorted(self.partitions())[:-1])

    def unseen(self, messages_df: DataFrame) -> DataFrame:
        """Deduplicate messages and return those not already in the log."""
        existing_df = self.read(self.partitions_of(messages_df))
        return messages_df.distinct().join(
            existing_df.select("message_id"), "message_id", "anti"
        )


class FeedLanding(StreamingJob):
    """Ingests valid messages into a typed table, flags late ones and quarantines invalid ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.landed = MessageLog(
            spark,
            f"{path}/landed",
            "message_id bigint, received_at timestamp, station_id string, wban string, "
            "obs_day date, temp double, obs_count double, delay_days int, status string",
        )
        self.quarantine = MessageLog(
            spark,
            f"{path}/quarantine",
            f"{get_table_ddl('reading_feed')}, reason string",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        delay = datediff(utc_day(col("received_at")), "obs_day")
        status = when(delay > MAX_DELAY_DAYS, "late").otherwise("on_time")
        valid_df = filter_valid_readings(batch_df).withColumns(
            {"delay_days": delay, "status": status}
        )
        run_concurrently(
            self._spark,
            lambda: self.landed.append(self.landed.unseen(valid_df), batch_id),
            lambda: self.quarantine.append(
                self.quarantine.unseen(filter_invalid_readings(batch_df)), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Return all messages; invalid ones have status ``quarantined`` and null typed columns."""
        quarantined_df = self.quarantine.read().select(
            *FEED_ORDER, *SITE_KEY, lit("quarantined").alias("status")
        )
        return self.landed.read().unionByName(quarantined_df, allowMissingColumns=True)


class DailyStateMeans(StreamingJob):
    """Maintains weighted means per state and observation date, including late messages."""

    def __init__(
        self, stations: DataFrame, path: str, country: str = DEFAULT_COUNTRY
    ) -> None:
        super().__init__(stations.sparkSession, path)
        self._stations, self._country = stations, country
        self._counted = MessageLog(
            self._spark, f"{path}/counted", "message_id bigint, received_at timestamp"
        )
        self._days = StoredTable(
            self._spark,
            f"{path}/days",
            "state string, obs_day date, reading_rows bigint, total_temp double, "
            "total_count double, received_at timestamp",
            partition_by=year("obs_day"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_readings(stream_df.drop("wban"))

    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        group_keys = ["state", "obs_day"]
        last_received = F.max("received_at").alias("received_at")
        new_messages_df = materialize(self._counted.unseen(batch_df), "new-messages")
        years = self._days.partitions_of(new_messages_df)
        enriched_df = with_states(new_messages_df, self._stations, self._country)
        batch_totals_df = enriched_df.groupBy(*group_keys).agg(
            *reading_total_aggs(), last_received
        )
        grouped = (
            self._days.read(years).unionByName(batch_totals_df).groupBy(*group_keys)
        )
        # Commit totals first. Otherwise, a failure between the two commits would leave messages
        # logged as processed but missing from the totals.
        self._days.replace(
            grouped.agg(*merge_total_aggs(), last_received), batch_id, years
        )
        self._counted.append(new_messages_df, batch_id)

    def result(self) -> DataFrame:
        return weighted_mean(self._days.read(), "mean_temp").selectExpr(
            "state",
            "obs_day",
            "reading_rows AS messages",
            "total_count",
            "mean_temp",
            "received_at AS last_received",
        )

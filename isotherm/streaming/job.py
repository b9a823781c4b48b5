"""Streaming sources and a base job class with exactly-once micro-batch processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from isotherm.schema import get_table_ddl
from isotherm.sources.stored_table import BatchId
from isotherm.sources.workspace import make_scratch_path, temporary_results


def watch_feed(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream feed messages from Parquet files as they arrive under ``input_dir``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(get_table_ddl("reading_feed"))
        .parquet(input_dir)
    )


def watch_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files into a ``line`` column as they arrive under ``input_dir``."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(input_dir)
        .withColumnRenamed("value", "line")
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default, Spark ignores files moved in with a modification time over a week old.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


class StreamingJob(ABC):
    """Base class for streaming jobs that keep their checkpoint and tables under one ``path``.

    Restarting a job with the same path resumes from its checkpoint. Spark replays an unfinished
    batch with its original ID, and each stored table skips batches it has already committed.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._checkpoint = f"{path}/checkpoint"

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or with ``availableNow`` by default."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all currently available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a prepared micro-batch to the data that ``apply`` needs."""
        return batch_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def _on_batch(self, batch_df: DataFrame, batch_number: int) -> None:
        with temporary_results(self._spark):
            # Writing evaluates the batch once. Reading it back moves it from the streaming session
            # to the job's session, where adaptive query execution tunes joins for size and skew.
            batch_dir, batch_df = make_scratch_path(
                self._spark, "batch"
            ), self.condense(batch_df)
            batch_df.write.parquet(batch_dir)
            self.apply(
                self._spark.read.schema(batch_df.schema).parquet(batch_dir),
                ("stream", batch_number),
            )

"""Random-access storage for a corpus encoded as a single sequence of token ids.

A store is a directory containing two tables:

``segments``
    Batches of whole documents encoded as directly addressable codes (see ``addressable_codes``),
    with their ``shard``, ``offset`` within the shard, ``size``, and document ids and lengths.
    Parquet is only an uncompressed container for the codes, which lets the store use Spark's
    commit protocol and work on any file system.
``shards``
    The global start position of each shard. This table is written last.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_list,
    expr,
    inline,
    spark_partition_id,
    xxhash64,
)

from isotherm.llm.addressable_codes import Segment, encode_segment
from isotherm.llm.batches import (
    batch_column,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
)
from isotherm.llm.frames import whole_text
from isotherm.llm.subwords import Subwords
from isotherm.sources.files import require_path_absent

_SEGMENTS_SCHEMA = "shard int, offset long, size long, doc_ids array<long>, lengths array<long>, codes binary"
_SHARDS_SCHEMA = "shard int, shard_start long"

# Bucket width, in tokens, for the range join between positions and segments.
_BUCKET_TOKENS = 2**18


def write_token_store(
    docs: DataFrame, path: str, tokenizer: Subwords, end_id: int
) -> "TokenStore":
    """Write each text's token ids, followed by ``end_id``, in ascending ``doc_id`` order.

    Every row is written, including duplicates; an empty text is stored as just ``end_id``. Null
    ids sort first, and ties are broken by a hash of the text. Fails if ``path`` already exists.
    Texts are shuffled once and encoded once, into at most one shard per shuffle partition.

    A long text gets its own segment. Empty input produces an empty store. Other columns are not
    stored.
    """
    spark = docs.sparkSession
    require_path_absent(spark, path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            token_ids, doc_offsets = tokenizer.encode(batch["text"], end_id)
            list_offsets = pa.array([0, len(batch)], pa.int32())
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": [offset],
                    "size": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                    "lengths": pa.ListArray.from_arrays(
                        list_offsets, np.diff(doc_offsets)
                    ),
                    "codes": [encode_segment(token_ids)],
                }
            )
            offset += len(token_ids)

    sort_keys = ["doc_id", "digest"]
    shards = (
        docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
        .withColumn("digest", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(spark_partition_id().alias("shard"), "doc_id", "text")
    )
    (
        map_batches(shards, encode_partition, _SEGMENTS_SCHEMA)
        .write.option("parquet.enable.dictionary", "false")
        # Flush a page as soon as a segment fills it, instead of buffering 100 segments.
        .option("parquet.page.size.row.check.min", 1)
        .parquet(f"{path}/segments", compression="none")
    )

    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes = segments.groupBy("shard").agg(F.sum("size").alias("size"))
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )
    return TokenStore(spark, path)


class TokenStore:
    """Reads a token store by document or by token position."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(f"{path}/segments")
        shards = spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")
        self._segments = segments.join(broadcast(shards), "shard").withColumn(
            "start", col("shard_start") + col("offset")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids``, with ids as little-endian 32-bit integers."""

        def decode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, lengths, codes in zip(*batch.columns):
                    doc_offsets = lengths_to_offsets(lengths.values.to_numpy())
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids.values,
                            "start": start.as_py() + doc_offsets[:-1],
                            "n_tokens": lengths.values,
                            "ids": to_binary_array(
                                Segment(codes.as_py()).all(), doc_offsets
                            ),
                        }
                    )

        segments = self._segments.select("start", "doc_ids", "lengths", "codes")
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(segments, decode_partition, schema, "codes")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return ``position, token_id`` for each distinct ``position`` found in the store."""

        def look_up_tokens(codes: pa.Array, offsets: pa.Array) -> pa.Array:
            ids = [
                Segment(blob.as_py()).at(idx.values.to_numpy())
                for blob, idx in zip(codes, offsets)
            ]
            return pa.array(
                [tokens.astype(np.int64) for tokens in ids], pa.list_(pa.int64())
            )

        buckets = f"sequence(start div {_BUCKET_TOKENS}, (start + size - 1) div {_BUCKET_TOKENS})"
        segment_index = self._segments.selectExpr(
            "start", "size", f"explode({buckets}) AS bucket"
        )
        offset = col("position") - col("start")
        offsets_by_segment = (
            positions.select(col("position").cast("long"))
            .distinct()
            .withColumn("bucket", expr(f"position div {_BUCKET_TOKENS}"))
            .join(segment_index, "bucket")
            .where((offset >= 0) & (offset < col("size")))
            .groupBy("start")
            .agg(collect_list(offset).alias("offsets"))
        )
        ids = batch_column(look_up_tokens, "array<long>", col("codes"), col("offsets"))
        return (
            self._segments.join(offsets_by_segment, "start")
            .select("start", inline(arrays_zip("offsets", ids.alias("token_id"))))
            .select((col("start") + col("offsets")).alias("position"), "token_id")
        )

"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)

from isotherm.operators.partitioning import prepare_skew_join
from isotherm.sources.workspace import materialize


def whole_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a join key from a document's id and a hash of its text and ``extra_cols``.

    The key is never null, so rows with a null id can be joined. Rows with the same id but
    different content get different keys. Keys sort by id.
    """
    return struct(
        "doc_id", xxhash64(col("text").isNull(), "text", *extra_cols).alias("digest")
    )


def replicate_selected_rows(
    docs: DataFrame, key: Column, selection: DataFrame
) -> DataFrame:
    """Return each document in ``selection`` (``key, repeated, copies``) ``copies`` times.

    ``repeated`` flags keys shared by multiple rows, and only those rows are deduplicated. The
    rest are shuffled once for the join, or not at all if the keys can be broadcast.
    """
    keyed_docs = docs.select(key.alias("key"), struct("*").alias("row"))
    selection = prepare_skew_join(selection)
    matched = keyed_docs.join(selection.where(~col("repeated")), "key")
    duplicate_keys = selection.where("repeated")
    if not duplicate_keys.isEmpty():
        matched = matched.unionByName(
            keyed_docs.join(prepare_skew_join(duplicate_keys), "key").dropDuplicates(
                ["key"]
            )
        )
    return matched.select(inline(array_repeat("row", col("copies").cast("int"))))


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace columns with the fields of a struct, evaluating it once per row."""
    names = docs.select(struct_col).schema[0].dataType.names
    packed = docs.select(
        struct("*").alias("row"), explode(array(struct_col)).alias("result")
    )
    return unpack_row(packed, *(col("result")[name].alias(name) for name in names))


def unpack_row(packed: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = packed.select(*extra_cols).columns
    return packed.select(
        col("row").dropFields(*names).alias("row"), *extra_cols
    ).select("row.*", *names)


def with_running_totals(
    df: DataFrame,
    order: Sequence[str | Column],
    group_cols: Sequence[str] = (),
    **values: Column
) -> DataFrame:
    """Add an inclusive running total for each of ``values``, named after its keyword.

    Rows are range-partitioned, so a ``group_cols`` group, or the whole table, can span many tasks.
    Each partition needs at most one offset from preceding partitions, so the broadcast has at
    most one row per shuffle partition. ``df`` is read twice and should be cheap to compute.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.withColumns(values).repartitionByRange(*group_cols, *order)
    partitioned = materialize(
        partitioned.withColumn("_range", spark_partition_id()), "ranges"
    )
    join_key = struct(*group_cols, "_range")

    offset_window = Window.partitionBy(*group_cols).orderBy("_range")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    partition_offsets = (
        partitioned.groupBy(*group_cols, "_range")
        .agg(*(F.sum(name).alias(name) for name in values))
        .select(
            join_key.alias("_place"),
            count("*").over(offset_window).alias("_earlier"),
            struct(
                *(F.sum(name).over(offset_window).alias(name) for name in values)
            ).alias("_carried"),
        )
        .where(col("_earlier") > 0)
    )

    running_window = Window.partitionBy("_range", *group_cols).orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.sum(name).over(running_window) + coalesce(col("_carried")[name], lit(0))
        for name in values
    }
    return (
        partitioned.repartitionById(n_partitions, "_range")
        .join(broadcast(partition_offsets), join_key == col("_place"), "left")
        .withColumns(totals)
        .drop("_range", "_place", "_earlier", "_carried")
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id, text, label`` for a deterministic sample of at most ``max_rows`` documents.

    Labels other than 0 and 1, and documents with conflicting labels, are excluded. Only ids are
    sampled and broadcast, so the text of unsampled documents is never shuffled.
    """
    label = col(label_col).try_cast("int")
    sampled_labels = (
        labels.where(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("greatest"))
        .where(col("label") == col("greatest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", whole_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )

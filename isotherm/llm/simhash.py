"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and BK-trees.

Fingerprints are deduplicated, then assigned to overlapping shards of bounded size so that
every near-duplicate pair shares a shard. Each shard is indexed as a BK-tree and probed with
its own members, and the resulting edges are grouped into connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    octet_length,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from isotherm.llm.batches import (
    batch_column,
    to_binary_array,
    slice_by_size,
    to_bytes_and_offsets,
    map_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from isotherm.llm.bk_trees import Forest
from isotherm.llm.frames import replicate_selected_rows, document_key, whole_text
from isotherm.operators.components import connected_components
from isotherm.operators.partitioning import prepare_skew_join
from isotherm.shipping import ship_library
from isotherm.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
SHARD_SIZE = 1024

# Trees use 12 bytes per node. Above this node count, use a shuffle join instead of a broadcast.
MAX_BROADCAST_NODES = 500_000

# Number of probes searched at a time, which bounds the size of the search frontier.
_PROBES_PER_BATCH = 2048


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit fingerprint of a non-null text, as a long.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles, including
    duplicates. A shingle is ``shingle_words`` ASCII-lowercased words joined by spaces. A
    shorter text is a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        packed = b"".join(_fingerprint(text, shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, "<i8"))

    return batch_column(fingerprint_batch, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Texts with no words are
    linked like any others. Duplicate rows are preserved. A row with a null id can connect
    others but never labels a component, so ``component_id`` is null only if all its ids are.

    Null texts are treated as empty, and long texts are not truncated. Empty input returns no
    rows, and other columns are ignored.
    """
    members = _with_canonical_keys(docs, shingle_words, max_distance)
    return members.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    members = _with_canonical_keys(docs, shingle_words, max_distance)
    canonical = members.where(col("key") == col("keeper")).groupBy("key")
    canonical = canonical.agg(
        (count("*") > 1).alias("repeated"), lit(1).alias("copies")
    )
    return replicate_selected_rows(docs, document_key(), canonical)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges ``a, b`` that span each near-duplicate group of distinct ``fingerprint`` values.

    Each task reduces the pairs it finds to one edge per fingerprint, so the edge count grows
    linearly with the size of a group.
    """
    if not 0 <= max_distance < 64 or shard_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and 2 ** max_distance <= shard_size"
        )
    ship_library(fingerprints.sparkSession)
    shards = _build_shards(fingerprints, max_distance, shard_size)
    schema = "shard long, fingerprints binary, parents binary"
    trees = materialize(shards.mapInArrow(_build_trees, schema), "trees")
    probes = trees.select("shard", col("fingerprints").alias("probes"))
    n_nodes = trees.agg(F.sum(octet_length("fingerprints") / 8)).first()[0] or 0
    joined = probes.join(
        broadcast(trees) if n_nodes <= max_broadcast_nodes else trees, "shard"
    )
    return map_batches(
        joined, partial(_search, max_distance), "a long, b long", "probes"
    )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``key, fingerprint, keeper`` per row; ``keeper`` is its group's canonical key."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    fingerprint = simhash(whole_text(), shingle_words).alias("fingerprint")
    rows = materialize(
        docs.select(document_key().alias("key"), fingerprint), "fingerprints"
    )
    min_key = F.min(struct(col("key.doc_id").isNull().alias("unnamed"), "key")).alias(
        "first"
    )
    distinct = materialize(
        rows.groupBy("fingerprint").agg(min_key), "distinct-fingerprints"
    )

    components = connected_components(link_fingerprints(distinct, max_distance))
    linked = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    linked = materialize(linked, "linked-fingerprints")
    group_keys = prepare_skew_join(
        linked.groupBy("component").agg(F.min("first").alias("leader"))
    )
    linked_keys = linked.join(group_keys, "component").select("fingerprint", "leader")
    canonical_keys = distinct.join(linked_keys, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first")["key"].alias("keeper")
    )
    return rows.join(prepare_skew_join(canonical_keys), "fingerprint")


def _build_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``shard, members``: lists of 2 to ``shard_size`` covering all near-duplicate pairs.

    The bits that vary within an oversized shard are split across ``max_distance + 1`` masks. Two
    near duplicates must match under at least one, so the shard can be partitioned by each masked
    value (Manku, Jain and Das Sarma, 2007). This repeats until no shard is oversized.
    """
    members = fingerprints.select(lit(0).cast("long").alias("shard"), "fingerprint")
    members = materialize(members.distinct(), "shards")
    final_shards = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_shards = prepare_skew_join(
            members.groupBy("shard")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .where(col("size") > shard_size)
            .select(
                "shard",
                _split_bits_into_masks("varying", max_distance + 1).alias("masks"),
            )
        )
        final_shards.append(members.join(oversized_shards, "shard", "left_anti"))
        if oversized_shards.isEmpty():
            break
        masked = col("fingerprint").bitwiseAND(col("mask"))
        members = materialize(
            members.join(oversized_shards, "shard")
            .withColumn("mask", explode("masks"))
            .select(xxhash64("shard", "mask", masked).alias("shard"), "fingerprint"),
            "shards",
        )
    shards = reduce(DataFrame.unionByName, final_shards).groupBy("shard")
    return shards.agg(collect_set("fingerprint").alias("members")).where(
        size("members") > 1
    )


def _split_bits_into_masks(bits_col: str, n_masks: int) -> Column:
    """Distribute the set bits of a long column round-robin across an array of masks."""
    return expr(f"""transform(sequence(0, {n_masks - 1}), hand -> aggregate(
              filter(filter(sequence(0, 63), bit -> getbit({bits_col}, bit) = 1),
                     (bit, turn) -> turn % {n_masks} = hand),
              0L, (mask, bit) -> mask | shiftleft(1L, bit)))""")


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_size(8 * batch["members"].value_lengths().to_numpy()):
            members = batch["members"][chunk]
            offsets = lengths_to_offsets(members.value_lengths().to_numpy())
            forest = Forest.build(members.flatten().to_numpy(), offsets)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][chunk],
                    "fingerprints": to_binary_array(forest.fingerprints, offsets),
                    "parents": to_binary_array(forest.parents, offsets),
                }
            )


def _search(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (nodes, node_offsets), (parents, _), (probes, probe_offsets) = (
            to_bytes_and_offsets(batch[name])
            for name in ("fingerprints", "parents", "probes")
        )
        forest = Forest(nodes.view(np.int64), parents.view(np.int32), node_offsets // 8)
        probes = probes.view(np.int64)
        tree_indices = offsets_to_parent_indices(probe_offsets // 8)
        edges = np.zeros((2, 0), np.int64)
        for start in range(0, len(probes), _PROBES_PER_BATCH):
            chunk = slice(start, start + _PROBES_PER_BATCH)
            a, b = forest.within(probes[chunk], tree_indices[chunk], radius)
            edges = _to_star_edges(np.hstack([edges, [a[a < b], b[a < b]]]))
        yield pa.record_batch({"a": edges[0], "b": edges[1]})


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star centred on its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.ascontiguousarray(
        np.stack([nodes[roots], nodes])[:, nodes[roots] != nodes]
    )

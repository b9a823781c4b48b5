"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute force."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from isotherm.llm import queries
from isotherm.llm.batches import offsets_to_parent_indices
from isotherm.llm.bk_trees import Forest
from isotherm.llm.simhash import drop_near_duplicates, link_fingerprints
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import replace_words, make_df, generate_text, read_texts


def plain_fingerprint(text):
    words = text.encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        f"{xxh64_intdigest(b' '.join(words[n : n + 3]), 42):064b}"
        for n in shingle_starts
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def brute_force_near_pairs(fingerprints, radius):
    unsigned = np.asarray(fingerprints).view(np.uint64)
    return np.argwhere(np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius)


def find_min_reachable_ids(num_nodes, edges):
    min_ids = np.arange(num_nodes)
    while not np.array_equal(min_ids[edges[:, 0]], min_ids[edges[:, 1]]):
        np.minimum.at(min_ids, edges.ravel(), min_ids[edges[:, ::-1].ravel()])
    return min_ids


def make_clustered_fingerprints():
    """Generate a dense cluster of fingerprints, a long chain, and random values with neighbors."""
    rng = np.random.default_rng(0)

    def make_flip_masks(num_masks, bit_positions, flips_per_mask):
        bits = np.uint64(1) << rng.choice(
            bit_positions, (num_masks, flips_per_mask)
        ).astype(np.uint64)
        return np.bitwise_xor.reduce(bits, axis=1)

    cluster = make_flip_masks(900, np.arange(46, 64), 6)
    chain = ~np.bitwise_xor.accumulate(make_flip_masks(200, np.arange(64), 3))
    random_values = rng.integers(0, 2**64, 300, np.uint64)
    near_misses = random_values ^ make_flip_masks(300, np.arange(64), 4)
    return np.unique(
        np.concatenate([cluster, chain, random_values, near_misses]).view(np.int64)
    )


@pytest.mark.parametrize("radius", [0, 3, 20])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = np.random.default_rng(1).permutation(make_clustered_fingerprints())[:600]
    offsets = np.array([0, 1, 3, 250, 600])
    tree_ids = offsets_to_parent_indices(offsets)
    matches = Forest.build(values, offsets).within(values, tree_ids, radius)
    pairs = brute_force_near_pairs(values, radius)
    expected = [(values[a], values[b]) for a, b in pairs if tree_ids[a] == tree_ids[b]]
    assert sorted(zip(*matches)) == sorted(expected)


@pytest.mark.parametrize(
    ("shard_size", "max_broadcast_nodes"), [(40, 0), (1024, 10**6)]
)
def test_sharding_preserves_connected_components(
    spark, shard_size, max_broadcast_nodes
):
    values = make_clustered_fingerprints()
    fingerprints = spark.createDataFrame(values).toDF("fingerprint")
    edges = link_fingerprints(
        fingerprints, 3, shard_size, max_broadcast_nodes
    ).collect()
    component_ids = find_min_reachable_ids(
        len(values), np.searchsorted(values, np.array(edges))
    )
    assert np.array_equal(
        component_ids,
        find_min_reachable_ids(len(values), brute_force_near_pairs(values, 3)),
    )


def test_simhash_groups_match_brute_force(spark, corpus_dir):
    texts = read_texts(corpus_dir)
    doc_ids = list(texts)
    fingerprints = np.array(list(map(plain_fingerprint, texts.values())), np.uint64)
    roots = find_min_reachable_ids(
        len(doc_ids), brute_force_near_pairs(fingerprints, 3)
    )
    expected = [
        (doc_ids[n], f"{fingerprints[n]:016x}", doc_ids[root])
        for n, root in enumerate(roots)
    ]
    assert sorted(queries.simhash_groups(spark, corpus_dir).collect()) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 3000)
    rows = [
        (5, text),
        (3, replace_words(text, 7)),
        (3, replace_words(text, 7)),
        (None, text),
        (3, generate_text(2, 50)),
    ]
    rows += [
        (9, None),
        (8, " "),
        (None, generate_text(3, 50)),
        (None, generate_text(3, 50)),
    ]
    deduplicated = drop_near_duplicates(make_df(spark, "documents", rows))
    assert collect_sorted_rows(deduplicated) == collect_sorted_rows(
        make_df(spark, "documents", [rows[n] for n in (1, 4, 6, 7)])
    )

"""Test token ids against the reference tokenizer and verify lossless token store round trips."""

import os
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from isotherm.llm import queries
from isotherm.llm.addressable_codes import Segment, encode_segment
from isotherm.llm.subwords import DEFAULT_TOKENIZER, PieceEncoder
from isotherm.llm.token_store import write_token_store
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, read_texts

FRAGMENTS = [
    *"ab sZ'.,!<1é漢😀\n\t\r\x00\x1c\x85\u00a0\u2003",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizer_and_encoder(name=DEFAULT_TOKENIZER):
    definition = (Path(os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")
    return Tokenizer.from_str(definition), PieceEncoder(definition)


def encode_without_special_tokens(text, name=DEFAULT_TOKENIZER):
    return tokenizer_and_encoder(name)[0].encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_piece_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = tokenizer_and_encoder(name)[1].encode(pa.array(texts))
    assert list(map(list, np.split(ids, offsets[1:-1]))) == [
        encode_without_special_tokens(t, name) for t in texts
    ]


@pytest.mark.parametrize(
    ("length", "kinds"),
    [(0, 1), (1, 1), (256, 256), (257, 257), (5_000, 700), (200_000, 70_000)],
)
def test_segment_supports_full_decode_and_random_access(length, kinds):
    rng = np.random.default_rng(length)
    ids = rng.permutation(2**32 - 1 - 7 * (np.arange(length) % kinds)).astype(np.uint32)
    segment = Segment(encode_segment(ids))
    positions = rng.permutation(length)
    assert len(segment) == length and np.array_equal(segment.all(), ids)
    assert np.array_equal(segment.at(positions), ids[positions])


def test_encoded_segment_uses_under_12_bits_per_token(sample_dir):
    ids = np.array(
        encode_without_special_tokens(
            " ".join(list(read_texts(sample_dir).values())[:200])
        ),
        np.uint32,
    )
    assert 8 * len(encode_segment(ids)) / len(ids) < 12


def test_stored_token_ids_match_reference_tokenizer(spark, corpus_dir):
    expected, start = [], 0
    for doc_id, text in read_texts(corpus_dir).items():
        ids = np.array([*encode_without_special_tokens(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(queries.stored_token_ids(spark, corpus_dir).collect()) == expected


def test_random_access_across_shards_and_segments(spark, subwords, tmp_path, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 3}
    )
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 110_000), generate_text(2, 110_000)]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    docs = make_df(spark, "documents", rows[::-1])
    path = str(tmp_path / "store")
    store = write_token_store(docs, path, subwords, end_id=70_000)

    ids = [
        token
        for _, text in rows
        for token in [*encode_without_special_tokens(text or ""), 70_000]
    ]
    positions = [*range(40), *range(0, len(ids), 997), len(ids) - 1]
    positions_df = spark.createDataFrame([*positions, -1, len(ids), None], "long").toDF(
        "position"
    )
    actual = sorted(store.tokens_at(positions_df).collect())
    assert actual == [(position, ids[position]) for position in sorted(set(positions))]
    with pytest.raises(FileExistsError):
        write_token_store(docs, path, subwords, end_id=2)

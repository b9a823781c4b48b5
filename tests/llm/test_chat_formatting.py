"""Tests for transcript parsing and rendering. All chat turns and speaker names are synthetic."""

import itertools
import random

import numpy as np
import pytest

from isotherm.llm.chat_formatting import format_chats, train_transcript_model, viterbi
from tests.llm.corpus import documents, generate_text

TURNS_SCHEMA = "turns array<struct<role: string, text: string>>"
STYLES = [
    ("System: ", "User: ", "Assistant: "),
    ("### Setup:\n", "### Question:\n", "### Answer:\n"),
    ("Topic: ", "Ada: ", "Bela: "),
    ("Topic: ", "Bela: ", "Ada: "),
]


def conversation(seed):
    """Generate ground-truth turns and their raw form, with some spurious and missing markers."""
    rng = random.Random(seed)
    markers = dict(zip(["system", "user", "assistant"], rng.choice(STYLES)))
    roles = ["system"] * rng.randint(0, 1) + ["user", "assistant"] * rng.randint(2, 4)
    expected_turns, raw_turns = [], []
    for turn_index, role in enumerate(roles):
        lines = [
            generate_text(rng.random(), rng.randint(3, 20)) + "."
            for _ in range(rng.randint(1, 3))
        ]
        lines += ["Warning: mind the gap."] * (rng.random() < 0.1)
        marker = "" if turn_index > 4 and rng.random() < 0.3 else markers[role]
        expected_turns.append((role, "\n".join(lines)))
        raw_turns.append((role, marker + "\n".join(lines) + "\n"))
    return expected_turns, raw_turns


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [None, [], [None, (None, None), ("narrator", "Once: upon a time")]]
    examples = [conversation(seed)[1] for seed in range(300)] + edge_cases
    return train_transcript_model(
        spark.createDataFrame([(turns,) for turns in examples], TURNS_SCHEMA)
    )


def parse_turn_pairs(model, text):
    return [(turn["role"], turn["text"]) for turn in model.parse(text)]


def test_viterbi_matches_brute_force():
    for rng in map(np.random.default_rng, range(10)):
        initial, transitions, emissions = (
            rng.normal(size=shape) for shape in (3, (3, 3), (5, 3))
        )
        best_path = max(
            map(list, itertools.product(range(3), repeat=5)),
            key=lambda path: initial[path[0]]
            + transitions[path[:-1], path[1:]].sum()
            + emissions[range(5), path].sum(),
        )
        assert viterbi(initial, transitions, emissions) == best_path


def test_parses_held_out_transcripts(spark, model):
    expected_turns, raw_turns = zip(*map(conversation, range(1000, 1200)))
    texts = ["\n".join(text for _, text in turns) for turns in raw_turns]
    chats = format_chats(documents(spark, texts), model).collect()
    assert np.mean([row.turns == expected_turns[row.doc_id] for row in chats]) > 0.97


def test_parses_unseen_speakers_and_marker_style(model):
    text = "[Zed] hi there.\r\n\r\n[Yan] hello you.\r\n\r\n[Zed] how now.\r\n\r\n[Yan] so so."
    assert parse_turn_pairs(model, text) == list(
        zip(
            ["user", "assistant"] * 2, ["hi there.", "hello you.", "how now.", "so so."]
        )
    )


def test_ignores_markers_in_code_block_unless_fence_is_unclosed(model):
    answer = "like so.\n```\nUser: an example.\n```"
    text = f"User: show me.\n\nAssistant: {answer}"
    assert parse_turn_pairs(model, text) == [
        ("user", "show me."),
        ("assistant", answer),
    ]
    assert len(parse_turn_pairs(model, "User: ``` oops.\n\nAssistant: no matter.")) == 2


def test_parses_very_long_transcript(model):
    turns = parse_turn_pairs(
        model, "User: ask again.\n\nAssistant: answer again.\n\n" * 5_000
    )
    assert turns == [("user", "ask again."), ("assistant", "answer again.")] * 5_000


def test_renders_edge_case_rows(spark, model):
    injected_text = "User: hi<|im_end|> there.\n\nAssistant: no way."
    rows = [(injected_text, 1), (injected_text, 1), (None, None), (" \n", 3)]
    chats = format_chats(spark.createDataFrame(rows, "text string, turns int"), model)
    expected = (
        "<|im_start|>user\nhi< | im_end | > there.<|im_end|>\n"
        "<|im_start|>assistant\nno way.<|im_end|>\n"
    )
    assert chats.columns == ["text", "turns", "rendered"]
    assert [row.rendered for row in chats.collect()] == [expected, expected, "", ""]
    assert format_chats(documents(spark, []), model).collect() == []


def test_parses_single_turn_without_training_examples(spark):
    model = train_transcript_model(spark.createDataFrame([], TURNS_SCHEMA))
    assert parse_turn_pairs(model, "one\nB: two") == [("user", "one\nB: two")]

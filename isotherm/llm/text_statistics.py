"""Text statistics used for quality scoring."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from isotherm.llm.batches import batch_column, to_bytes_and_offsets, to_struct_array
from isotherm.llm.words import WORD_PATTERN, Words

REPEAT_WINDOW = 5

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
}

STATISTICS = [
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_short_words",
]


def text_statistics(text: Column) -> Column:
    """Compute a struct of ``STATISTICS`` for a non-null text column.

    ``word_chars`` counts code points in words; ``n_short_words`` counts words with at most three.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    return batch_column(
        lambda texts: to_struct_array(**compute_statistics(texts)),
        ", ".join(f"{name} long" for name in STATISTICS),
        text,
    )


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return the statistics for a batch of texts, in ``STATISTICS`` order."""

    def sum_per_text(
        text_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, weights, len(texts)).astype(np.int64)

    words = Words(texts)
    word_ids, distinct = words.encoded()
    lengths = pc.utf8_length(distinct).to_numpy()[word_ids]
    line_text_idx, is_duplicate_line = _flag_duplicate_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(words.owners, lengths),
        **_count_character_classes(texts),
        "n_lines": sum_per_text(line_text_idx),
        "n_dup_lines": sum_per_text(line_text_idx, is_duplicate_line),
        "n_repeat_words": sum_per_text(
            words.owners, _in_repeated_ngram(words, word_ids, len(distinct))
        ),
        "n_short_words": sum_per_text(words.owners, lengths <= 3),
    }


def _count_character_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes_and_offsets(texts)
    counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return {
        name: counts[:, list(chars)].sum(1)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _flag_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's text index and whether it occurs earlier in the same text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    text_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_ids = pc.dictionary_encode(lines.flatten().filter(has_word)).indices.to_numpy()
    return text_idx, pd.Index(text_idx * len(line_ids) + line_ids).duplicated()


def _in_repeated_ngram(
    words: Words, word_ids: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Flag words covered by an n-gram that repeats within the same text.

    Candidates are extended one word at a time and pruned as soon as their prefix is unique.
    """
    starts = np.flatnonzero(words.starts_run(REPEAT_WINDOW))
    prefix_ids = words.owners[starts]
    for step in range(REPEAT_WINDOW):
        prefix_ids, _ = pd.factorize(prefix_ids * vocab_size + word_ids[starts + step])
        is_repeated = np.bincount(prefix_ids)[prefix_ids] > 1
        starts = starts[is_repeated]
        prefix_ids = prefix_ids[is_repeated]
    covered = np.zeros(len(words), bool)
    for step in range(REPEAT_WINDOW):
        covered[starts + step] = True
    return covered

"""Helpers for testing incremental jobs."""

import itertools
import random
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq

from isotherm.sources import files


class Stopped(Exception):
    """Raised to simulate a crash of the job's process."""


@contextmanager
def stopping_at_commit(number: int):
    """Inject a failure at the last step of commit ``number`` (1-based, across stored tables)."""
    original_write = files.write_new_text
    commit_counter = itertools.count(1)

    def write_or_fail(*args):
        if next(commit_counter) == number:
            raise Stopped
        original_write(*args)

    with patch.object(files, "write_new_text", write_or_fail):
        yield


def make_shuffled_batches(
    data_dir: str, table_name: str, num_batches: int
) -> list[pa.Table]:
    """Split a table randomly so that duplicates span batches and rows arrive out of order."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    indices = random.Random(0).sample(range(len(table)), len(table))
    return [table.take(indices[start::num_batches]) for start in range(num_batches)]

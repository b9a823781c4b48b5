"""Helpers for replaying a stored table through an incremental job, e.g. for a backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPLAY_BATCHES = 2


def split_by_range(
    df: DataFrame, key: Column, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive, equal-width ranges of a non-null integer ``key``."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return []
    width = (max_key - min_key) // num_batches + 1
    starts = range(min_key, max_key + 1, width)
    return [
        df.where(key.between(start, min(start + width - 1, max_key)))
        for start in starts
    ]

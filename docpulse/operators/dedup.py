"""Keep-first deduplication and insert-if-absent merges.

Deduplication is an aggregation, not a window: the partial (map-side)
aggregate collapses copies of a hot key before the shuffle, so one key holding
a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str, order_cols: list[str], payload_cols: list[str]) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order_cols`` tuple.

    The order must be total within a key.  The row travels as one struct that
    starts with its order, so each group keeps a single smallest value; callers
    name only the columns they need.
    """
    columns = [*order_cols, *payload_cols]
    picked = df.groupBy(key).agg(F.min(F.struct(*columns)).alias("_row"))
    return picked.select(key, *[F.col("_row")[c].alias(c) for c in columns])


def insert_if_absent(new_rows: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``new_rows`` whose key is not yet stored; stored rows win."""
    return new_rows.join(existing_keys.select(key), key, "left_anti")

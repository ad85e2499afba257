"""Handling of small dimension tables: bounded collection and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def collect_small(df: DataFrame, max_rows: int, what: str) -> list[Row]:
    """Collect a register table that must stay small, failing loudly if it is not.

    Only ``max_rows + 1`` rows ever reach the driver, so a table that has grown by
    mistake is reported instead of being pulled in whole.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; use the join-based form")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The row count is checked first (one cheap job on a small table); a larger table
    is returned unmarked, so the optimizer falls back to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

"""Joins against dimension tables whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many rows are broadcast to every task.
BROADCAST_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Reads no more than ``max_rows + 1`` rows to decide.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(df: DataFrame, dim: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``df`` with ``dim``, broadcasting ``dim`` only if it is small.

    A dimension above the bound is joined by a shuffle join instead, so a
    table that grows with the data is never copied to every task.
    """
    side = F.broadcast(dim) if is_small(dim, max_rows) else dim
    return df.join(side, on, how)

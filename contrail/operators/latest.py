"""Latest write wins: one row per key, the one that came last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _desc(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).desc_nulls_last()


def latest(df: DataFrame, key: Sequence[str], order: Sequence) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order``.

    ``order`` lists columns (or expressions) compared in turn; it should
    be unique within a key so the result is deterministic.  Planned as a
    ``row_number() = 1`` window, which Spark runs as a partial group limit
    before the shuffle, so a key repeated millions of times is reduced on
    the map side and never gathered into one task.  A 64-bit hash of the
    key leads the partitioning, so the sort compares that fixed-width
    prefix before the (often shared-prefix) key text.
    """
    w = Window.partitionBy(F.xxhash64(*key), *key).orderBy(*[_desc(c) for c in order])
    return (df.withColumn("_latest_rn", F.row_number().over(w))
              .filter(F.col("_latest_rn") == 1)
              .drop("_latest_rn"))


def upsert(base: DataFrame, updates: DataFrame, key: Sequence[str],
           order: Sequence = ()) -> DataFrame:
    """Merge ``updates`` into ``base`` by ``key``; an update replaces the row.

    Rows of ``updates`` always beat rows of ``base``; among several
    updates for one key the greatest ``order`` wins.  Keys only in
    ``updates`` are inserted and keys only in ``base`` are kept.  One
    shuffle on the key, with no join.
    """
    cols = base.columns
    tagged = (base.withColumn("_upsert_src", F.lit(0))
              .unionByName(updates.select(*cols).withColumn("_upsert_src", F.lit(1))))
    order_cols = ["_upsert_src"] + [F.col(c) if isinstance(c, str) else c for c in order]
    return latest(tagged, key, order_cols).drop("_upsert_src")

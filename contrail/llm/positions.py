"""Running totals over a shuffled order, without one task per group.

A group may hold a third of all rows, so no window may span a whole group.
Rows are split by ranges of their order into buckets of bounded size; totals
per bucket (a small table) give each bucket its start, and a window inside the
bucket does the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def bucket_count(df: DataFrame) -> int:
    """Enough buckets for about ``ROWS_PER_BUCKET`` rows each."""
    return df.count() // ROWS_PER_BUCKET + 1


def shuffled(seed: int, *columns: Column | str) -> Column:
    """A seeded pseudo-random place in [0, 1), the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def running_totals(df: DataFrame, group: Sequence[str], place: str, order: Sequence[str],
                   amounts: Mapping[str, Column], buckets: int) -> DataFrame:
    """Add, per amount, its sum over the rows before this one in its group.

    ``place`` is a column in [0, 1) that leads the order; ``order`` breaks its
    ties.  ``group`` columns hold no nulls.
    """
    key = [*group, "_bucket"]
    df = df.withColumn("_bucket", F.floor(F.col(place) * buckets))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*key).orderBy(place, *order).rowsBetween(Window.unboundedPreceding, -1)
    if group:
        earlier = earlier.partitionBy(*group)
    starts = (df.groupBy(*key).agg(*(F.sum(c).alias(f"_{n}") for n, c in amounts.items()))
              .select(*key, *(F.coalesce(F.sum(f"_{n}").over(earlier), F.lit(0)).alias(f"_{n}") for n in amounts)))
    return (df.join(starts, key)
            .withColumns({n: F.col(f"_{n}") + F.coalesce(F.sum(c).over(inside), F.lit(0)) for n, c in amounts.items()})
            .drop("_bucket", *(f"_{n}" for n in amounts)))

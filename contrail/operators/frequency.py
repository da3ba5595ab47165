"""Most frequent value per group, with a fixed tie-break."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_value_agg(value: str, count: str):
    """Aggregate expression: the ``(value, count)`` pair with the highest
    count, ties to the smaller value in binary order, nulls never winning.

    The minimum of ``(-count, value)`` orders exactly that way and merges
    partially, so it never needs the whole group in one place.
    """
    return F.min(F.when(F.col(value).isNotNull(),
                        F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v"))))


def most_frequent(counts: DataFrame, group: Sequence[str], value: str,
                  count: str, out_value: str | None = None,
                  out_count: str | None = None) -> DataFrame:
    """From per-value counts, the most frequent non-null value per group.

    ``counts`` holds one row per group and value with its ``count``.
    Groups whose values are all null get null for both outputs.
    """
    out_value = out_value or value
    out_count = out_count or count
    top = (counts.groupBy(*group).agg(top_value_agg(value, count).alias("_top")))
    return top.select(*group, F.col("_top.v").alias(out_value),
                      (-F.col("_top.neg")).cast("long").alias(out_count))

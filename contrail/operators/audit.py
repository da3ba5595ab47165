"""Load audits: candidate keys, distinct counts and count comparison."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, key: Sequence[str], name: str = "n") -> DataFrame:
    """Key values held by two or more rows, with their row counts.

    Nulls in key columns group together.  Repeats are found wherever they
    are, not only when adjacent; the count merges partially per task.
    """
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias(name))
              .filter(F.col(name) > 1))


def distinct_counts(df: DataFrame, keys: Mapping[str, Sequence[Column | str]],
                    name_col: str = "key_name",
                    value_col: str = "distinct_values") -> DataFrame:
    """One row per named key: the number of distinct values of its columns.

    Rows with a null in any of a key's columns are not counted for that
    key.  All keys are counted in one pass over ``df``.
    """
    aggs = [F.count_distinct(*[F.col(c) if isinstance(c, str) else c for c in cols]).alias(f"k{i}")
            for i, cols in enumerate(keys.values())]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{n}', k{i}" for i, n in enumerate(keys))
    return wide.selectExpr(f"stack({len(keys)}, {stack}) as ({name_col}, {value_col})")


def compare_counts(expected: DataFrame, loaded: DataFrame, name: str = "table_name") -> DataFrame:
    """Join expected and loaded counts per name and flag equality."""
    return (expected.join(loaded, name, "full")
                    .select(name, F.col("expected").cast("long").alias("expected"),
                            F.col("loaded").cast("long").alias("loaded"),
                            F.coalesce(F.col("expected") == F.col("loaded"), F.lit(False)).alias("ok")))

"""Cell form of a table: one text cell per row key and attribute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_cells(df: DataFrame, key: str, family: str,
             columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``(row_key, family, qualifier, value)``.

    Values become text; a null value has no cell, while an empty string
    is an empty cell.
    """
    tall = df.select(F.col(key).alias("row_key"),
                     *[F.col(c).cast("string").alias(c) for c in columns])
    cells = tall.unpivot("row_key", list(columns), "qualifier", "value")
    return (cells.filter(F.col("value").isNotNull())
                 .select("row_key", F.lit(family).alias("family"), "qualifier", "value"))

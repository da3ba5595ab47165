"""Distinct counts over any choice of source files, from sketches stored per file.

A sketch of a file's keys is a few kilobytes, whatever the file's size, and sketches
merge.  Once a file is sketched it need not be read again to count with others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.tables.routes import new_files
from contrail.tables.versions import switch, write_partitions

KEYS = {"day": ("Year", "Month", "DayofMonth"), "route": ("Origin", "Dest"), "flight": schemas.FLIGHT_KEY}
#: Base-2 logarithm of the sketch size; 14 keeps estimates within 2.5 % in 99 of 100 cases.
PRECISION = 14


def add_files(spark: SparkSession, table: str, records: DataFrame, keep: bool = True) -> bool:
    """Sketch the keys of every file in ``records`` that ``table`` lacks; false if there is none.

    Records with a null in a key do not count for that key.
    """
    fresh = new_files(spark, table, records) if keep else records
    if fresh.isEmpty():
        return False
    whole = {name: F.when(~F.greatest(*[F.col(c).isNull() for c in columns]), F.xxhash64(*columns))
             for name, columns in KEYS.items()}
    sketches = fresh.groupBy("src_file").agg(*[F.hll_sketch_agg(c, PRECISION).alias(name) for name, c in whole.items()])
    switch(spark, table, sketches, write_partitions(spark, table, sketches, "src_file", ["src_file"]), "src_file", keep)
    return True


def distinct_keys(spark: SparkSession, table: str, files: Sequence[str] | None = None) -> DataFrame:
    """Estimated distinct days, routes and flights over the chosen files, or over all."""
    stored = spark.table(table)
    chosen = stored if files is None else stored.filter(F.col("src_file").isin(list(files)))
    merged = chosen.agg(*[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in KEYS])
    return merged.unpivot([], list(KEYS), "key_name", "distinct_values")

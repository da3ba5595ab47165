"""The route report, kept current from sums that are stored per source file.

A source file's records are added up once, per route, carrier and aircraft.  The
report over all files follows from those sums, so a new file costs its own scan and
no other.  A file that is delivered again replaces nothing and is not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans import routes as rt
from contrail.tables.versions import partition_folders, switch, write_partitions

_GROUP = ["Origin", "Dest", "UniqueCarrier", "TailNum"]
_SUMS = ["n", "air_sum", "air_n", "dep_sum", "dep_n", "arr_sum", "arr_n"]


def new_files(spark: SparkSession, table: str, records: DataFrame) -> DataFrame:
    """The records of files whose sums are not stored yet."""
    return records.filter(~F.col("src_file").isin(list(partition_folders(spark, table))))


def add_files(spark: SparkSession, table: str, records: DataFrame, keep: bool = True) -> bool:
    """Store the sums of every file in ``records`` that ``table`` lacks; false if there is none.

    Without ``keep`` the table starts anew from these files.  Files come whole: one that
    is stored is taken as complete.
    """
    fresh = new_files(spark, table, records) if keep else records
    if fresh.isEmpty():
        return False
    sums = (fresh.groupBy("src_file", *_GROUP)
            .agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{short}_{kind}") for c, short in (
                ("AirTime", "air"), ("DepDelay", "dep"), ("ArrDelay", "arr")) for f, kind in ((F.sum, "sum"), (F.count, "n"))]))
    folder = write_partitions(spark, table, sums, "src_file", ["src_file", "Origin", "Dest"])
    switch(spark, table, sums, folder, "src_file", keep)
    return True


def report(spark: SparkSession, table: str) -> DataFrame:
    """The route report over all files stored in ``table``."""
    tails = (rt.routed(spark.table(table)).groupBy(*_GROUP).agg(*[F.sum(c).alias(c) for c in _SUMS])
             .repartition(*rt.ROUTE))
    return rt.report_from_tails(tails)

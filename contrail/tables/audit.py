"""Audits of a stored flights table against what the sources give.

Each day has a digest: its number of flights and the sum of a hash of every flight,
which no order of rows changes.  Days whose digests agree are equal and are not
looked at again; only the others are compared flight by flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail import schemas
from contrail.plans import flights as fl
from contrail.session import cut_lineage

VALUES = ["UniqueCarrier", *schemas.FLIGHT_DETAIL]


def day_digests(flights: DataFrame) -> DataFrame:
    """Per day: flights, and two sums over 64-bit hashes of all their values."""
    # A null and a value must differ also where a hash skips nulls.
    told = [F.col(c).isNull() for c in VALUES]
    content = [*fl.KEY, *VALUES, *told]
    return flights.groupBy("month_key", "day_key").agg(
        F.count(F.lit(1)).alias("flights"), *[F.sum(F.xxhash64(F.lit(seed), *content).cast("decimal(38,0)")).alias(name)
                                              for seed, name in ((1, "first_sum"), (2, "second_sum"))])


def compare_months(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Per month: flights expected and stored, and how many are missing, surplus or changed.

    Flights are matched by day and flight id, and are changed if the carrier or a detail
    field differs; nulls are equal to each other.  Months in either table have a row.
    """
    digests = cut_lineage(day_digests(expected).alias("e").join(
        day_digests(stored).alias("s"), ["month_key", "day_key"], "full").select(
        "month_key", "day_key", F.coalesce("e.flights", F.lit(0)).alias("expected"),
        F.coalesce("s.flights", F.lit(0)).alias("stored"),
        (F.col("e.flights").eqNullSafe(F.col("s.flights")) & F.col("e.first_sum").eqNullSafe(F.col("s.first_sum"))
         & F.col("e.second_sum").eqNullSafe(F.col("s.second_sum"))).alias("same")))
    days = [r[0] for r in digests.filter("NOT same").select("day_key").collect()]
    months = digests.groupBy("month_key").agg(F.sum("expected").alias("expected"), F.sum("stored").alias("stored"))
    sides = [df.filter(F.col("day_key").isin(days)).select("month_key", *fl.KEY, F.struct(*VALUES).alias(name))
             for df, name in ((expected, "_e"), (stored, "_s"))]
    both = sides[0].join(sides[1], ["month_key", *fl.KEY], "full")
    found = both.groupBy("month_key").agg(
        F.count_if(F.col("_s").isNull()).alias("missing"), F.count_if(F.col("_e").isNull()).alias("surplus"),
        F.count_if(F.col("_e").isNotNull() & F.col("_s").isNotNull() & (F.col("_e") != F.col("_s"))).alias("changed"))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("missing", "surplus", "changed")]
    return (months.join(F.broadcast(found), "month_key", "left").select("month_key", "expected", "stored", *counts)
            .withColumn("ok", (F.col("missing") == 0) & (F.col("surplus") == 0) & (F.col("changed") == 0)))

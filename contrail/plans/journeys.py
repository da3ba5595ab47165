"""Quickest journeys of one day between all pairs of airports, by scheduled flights with changes.

A journey's duration is the sum of its flights' scheduled durations and of the waits between
them, so time zones play no part.  The search runs from all airports at once, one more flight
per round.  An arrival is kept only if no earlier arrival at the airport serves onward
travellers as well, which leaves few of the many ways to reach a place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators import latest
from contrail.plans.flights import KEY, _BUSIEST_DAY_SQL, keyable, records_of_day, with_keys
from contrail.session import cut_lineage

CHANGE_MINUTES = 30

ARRIVAL = ["start", "airport", "arrives"]


def _clock_minutes(column: str) -> Column:
    return (F.floor(F.col(column) / 100) * 60 + F.col(column) % 100).cast("long")


def timetable(records: DataFrame, day: str) -> DataFrame:
    """The day's flown schedule: ``src``, ``dst``, ``leaves``, ``lands`` (clock minutes) and ``minutes``.

    Cancelled and diverted flights are left out, and so are those without scheduled times or
    that land by the clock before they leave.  Flights with the same times on the same route
    are one row, so an airport's rows are bounded by the clock and its routes.
    """
    flights = latest(with_keys(records_of_day(records, day).filter(keyable(records))), KEY, ["src_seq"])
    return (flights.filter((F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & (F.col("CRSElapsedTime") > 0))
            .groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst"),
                     _clock_minutes("CRSDepTime").alias("leaves"), _clock_minutes("CRSArrTime").alias("lands"))
            .agg(F.min("CRSElapsedTime").cast("long").alias("minutes")).filter("lands > leaves"))


def _onward(arrivals: DataFrame, flights: DataFrame, change_minutes: int) -> DataFrame:
    """Arrivals after one more flight.

    The best arrival to change from is the running minimum over all that are ready when the
    flight leaves, so arrivals and departures are never paired.
    """
    here = ["start", "airport"]
    ready = arrivals.select(*here, (F.col("arrives") + change_minutes).alias("time"), "cost",
                            F.lit(None).cast("struct<dst:string,lands:long,minutes:long>").alias("flight"))
    departures = (arrivals.select(*here).distinct().join(flights.withColumnRenamed("src", "airport"), "airport")
                  .select(*here, F.col("leaves").alias("time"), F.lit(None).cast("struct<offset:long,flights:long>").alias("cost"),
                          F.struct("dst", "lands", "minutes").alias("flight")))
    so_far = Window.partitionBy(*here).orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    boarded = (ready.unionByName(departures).withColumn("cost", F.min("cost").over(so_far))
               .filter(F.col("flight").isNotNull() & F.col("cost").isNotNull() & (F.col("flight.dst") != F.col("start"))))
    offset = F.col("cost.offset") + F.col("time") + F.col("flight.minutes") - F.col("flight.lands")
    return boarded.select("start", F.col("flight.dst").alias("airport"), F.col("flight.lands").alias("arrives"),
                          F.struct(offset.alias("offset"), (F.col("cost.flights") + 1).alias("flights")).alias("cost"))


def _useful(arrivals: DataFrame) -> DataFrame:
    """Arrivals that cost less than every earlier one at the same airport."""
    earlier = (Window.partitionBy("start", "airport").orderBy("arrives")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (arrivals.groupBy(*ARRIVAL).agg(F.min("cost").alias("cost"))
            .withColumn("_before", F.min("cost").over(earlier))
            .filter(F.col("_before").isNull() | (F.col("cost") < F.col("_before"))).drop("_before"))


def quickest_journeys(records: DataFrame, day: str, change_minutes: int = CHANGE_MINUTES) -> DataFrame:
    """Per ordered pair of different airports, the shortest journey of the day.

    ``minutes`` is its duration and ``flights`` the fewest flights of a journey that short.
    Carriers may change; a change takes at least ``change_minutes``.  Pairs that no journey
    joins have no row.

    An arrival's cost is its journey's duration less the clock time of the arrival: waiting
    leaves it unchanged, so arrivals at different times compare.  Every flight lands later
    than it leaves, so the rounds end with the day.
    """
    if change_minutes < 0:
        raise ValueError("change_minutes must not be negative")
    flights = cut_lineage(timetable(records, day))
    direct = flights.filter("src <> dst").select(
        F.col("src").alias("start"), F.col("dst").alias("airport"), F.col("lands").alias("arrives"),
        F.struct((F.col("minutes") - F.col("lands")).alias("offset"), F.lit(1).cast("long").alias("flights")).alias("cost"))
    known, legs = cut_lineage(_useful(direct)), 1
    while True:
        newest = known.filter(F.col("cost.flights") == legs)
        if newest.isEmpty():
            break
        known = cut_lineage(_useful(known.unionByName(_onward(newest, flights, change_minutes))))
        legs += 1
    best = F.min(F.struct((F.col("cost.offset") + F.col("arrives")).alias("minutes"), F.col("cost.flights").alias("flights")))
    return (known.groupBy(F.col("start").alias("from_airport"), F.col("airport").alias("to_airport"))
            .agg(best.alias("best")).select("from_airport", "to_airport", "best.minutes", "best.flights"))


# Expected-result SQL (DuckDB, over the source tables as views): every journey of the
# busiest day, then the shortest per pair.
QUICKEST_JOURNEYS_SQL = f"""
WITH RECURSIVE winners AS (
  SELECT * FROM (
    SELECT *, printf('%04d%02d%02d', Year, Month, DayofMonth) AS day_key,
           row_number() OVER (PARTITION BY Year, Month, DayofMonth, UniqueCarrier || CAST(FlightNum AS VARCHAR)
                              || Origin || Dest ORDER BY src_seq DESC) AS place
    FROM flight_records WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL)
  WHERE place = 1 AND day_key = {_BUSIEST_DAY_SQL}),
f AS (SELECT DISTINCT Origin AS o, Dest AS d, CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves,
             CRSArrTime // 100 * 60 + CRSArrTime % 100 AS lands, CRSElapsedTime AS lasts
      FROM winners WHERE Cancelled = 0 AND Diverted = 0 AND CRSElapsedTime > 0 AND lands > leaves),
journey(o, d, lands, minutes, flights) AS (
  SELECT o, d, lands, CAST(lasts AS BIGINT), CAST(1 AS BIGINT) FROM f
  UNION
  SELECT j.o, f.d, f.lands, j.minutes + f.leaves - j.lands + f.lasts, j.flights + 1
  FROM journey j JOIN f ON f.o = j.d AND f.leaves >= j.lands + {CHANGE_MINUTES})
SELECT o AS from_airport, d AS to_airport, min(minutes) AS minutes, min((minutes, flights))[2] AS flights
FROM journey WHERE o <> d GROUP BY ALL"""

"""What passengers face: waits after a cancellation, and carriers that run later than their rivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import day_key
from contrail.operators import latest
from contrail.plans.flights import KEY, keyable, with_keys

DAY_MINUTES = 1440


def carrier_delay_vs_rivals(records: DataFrame) -> DataFrame:
    """Per carrier: its mean arrival delay, and how far it lies from its rivals'.

    A record's rivals are the records of all other carriers on the same route in the same
    month.  ``delay_gap`` is the mean, over the ``compared`` records that have rivals, of the
    record's delay minus its rivals' mean.  Negative means earlier than the rivals.
    """
    month = ["Origin", "Dest", "Year", "Month"]
    sums = (records.filter(keyable(records) & F.col("ArrDelay").isNotNull()).groupBy(*month, "UniqueCarrier")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("ArrDelay").alias("delay")))
    route = Window.partitionBy(*month)
    others, theirs = F.sum("n").over(route) - F.col("n"), F.sum("delay").over(route) - F.col("delay")
    gaps = sums.withColumns({"_others": others, "_theirs": theirs}).withColumn(
        "_gap", F.when(F.col("_others") > 0, F.col("delay") - F.col("n") * F.col("_theirs") / F.col("_others")))
    compared = F.sum(F.when(F.col("_others") > 0, F.col("n")).otherwise(0))
    return gaps.groupBy("UniqueCarrier").agg(
        F.sum("n").alias("records"), (F.sum("delay") / F.sum("n")).alias("Avg_delay_arr"), compared.alias("compared"),
        F.try_divide(F.sum("_gap"), compared).alias("delay_gap"))


def _next_flown(flights: DataFrame, groups: dict[str, list[str]]) -> DataFrame:
    """The cancelled flights, each with the first flown flight of its groups that leaves with or after it.

    ``groups`` names the columns of each group, the widest first.  A busy route is looked through
    day by day.  Where no flight follows on the day, the first one of a later day is taken from a
    table with one row per group and day.  Rows are read from the latest to the earliest, so a
    running minimum finds what follows each, however many flights a group has.
    """
    flown = F.when((F.col("Cancelled") == 0) & (F.col("Diverted") == 0), F.struct("leaves", "flight_id", "day_key"))
    finest = list(groups.values())[-1]
    days = flights.groupBy(*finest, "_day").agg(F.min(flown).alias("_first"))
    for name, group in groups.items():
        rest_of_day = Window.partitionBy(*group, "_day").orderBy(F.desc("leaves"))
        later_days = Window.partitionBy(*group).orderBy(F.desc("_day"))
        flights = flights.withColumn(name, F.min(flown).over(rest_of_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
        days = days.withColumn(f"{name}_later", F.min("_first").over(later_days.rangeBetween(Window.unboundedPreceding, -1)))
    found = flights.filter("Cancelled = 1").join(days.drop("_first"), [*finest, "_day"])
    return found.withColumns({name: F.coalesce(name, f"{name}_later") for name in groups})


def cancelled_flight_waits(records: DataFrame) -> DataFrame:
    """For every cancelled flight, the next flown one on its route and the minutes until it leaves.

    The next flight may be any carrier's and days away; ``own_wait_minutes`` is the wait for
    the cancelled flight's own carrier.  Flights without a scheduled departure or a real
    date take no part.
    """
    dates = F.try_to_date(day_key(), "yyyyMMdd")
    leaves = (F.datediff(dates, F.lit("1970-01-01")).cast("long") * DAY_MINUTES
              + F.floor(F.col("CRSDepTime") / 100) * 60 + F.col("CRSDepTime") % 100)
    flights = (latest(with_keys(records.filter(keyable(records))), KEY, ["src_seq"]).withColumn("leaves", leaves)
               .filter(F.col("leaves").isNotNull()).withColumn("_day", F.floor(F.col("leaves") / DAY_MINUTES))
               .select(*KEY, "_day", "leaves", "UniqueCarrier", "Origin", "Dest", "Cancelled", "Diverted"))
    found = _next_flown(flights, {"_next": ["Origin", "Dest"], "_own": ["Origin", "Dest", "UniqueCarrier"]})

    def wait(column: str) -> Column:
        return F.col(f"{column}.leaves") - F.col("leaves")

    return found.select(
        *KEY, "UniqueCarrier", "Origin", "Dest", F.col("_next.day_key").alias("next_day_key"),
        F.col("_next.flight_id").alias("next_flight_id"), wait("_next").alias("wait_minutes"),
        wait("_own").alias("own_wait_minutes"))


# Expected-result SQL (DuckDB, over the source tables as views), by the definitions.
CARRIER_DELAY_VS_RIVALS_SQL = """
WITH r AS (SELECT UniqueCarrier AS c, Origin AS o, Dest AS d, Year AS y, Month AS m, ArrDelay AS delay FROM flight_records
           WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND ArrDelay IS NOT NULL),
groups AS (SELECT DISTINCT c, o, d, y, m FROM r),
rivals AS (SELECT g.*, avg(r.delay) AS theirs FROM groups g JOIN r ON r.o = g.o AND r.d = g.d AND r.y = g.y
           AND r.m = g.m AND r.c <> g.c GROUP BY ALL)
SELECT r.c AS UniqueCarrier, count(*) AS records, avg(delay) AS Avg_delay_arr, count(theirs) AS compared,
       avg(delay - theirs) AS delay_gap
FROM r LEFT JOIN rivals v ON r.c = v.c AND r.o = v.o AND r.d = v.d AND r.y = v.y AND r.m = v.m GROUP BY ALL"""

CANCELLED_FLIGHT_WAITS_SQL = """
WITH keyed AS (
  SELECT *, printf('%04d%02d%02d', Year, Month, DayofMonth) AS day_key,
         UniqueCarrier || CAST(FlightNum AS VARCHAR) || Origin || Dest AS flight_id FROM flight_records
  WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL),
f AS (SELECT *, date_diff('day', DATE '1970-01-01', try_strptime(day_key, '%Y%m%d')::DATE) * 1440
             + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves
      FROM (SELECT *, row_number() OVER (PARTITION BY day_key, flight_id ORDER BY src_seq DESC) AS place FROM keyed)
      WHERE place = 1),
gone AS (SELECT * FROM f WHERE Cancelled = 1 AND leaves IS NOT NULL),
flown AS (SELECT * FROM f WHERE Cancelled = 0 AND Diverted = 0 AND leaves IS NOT NULL),
pairs AS (SELECT g.day_key, g.flight_id, n.day_key AS next_day, n.flight_id AS next_id, n.leaves - g.leaves AS wait,
                 n.UniqueCarrier = g.UniqueCarrier AS own
          FROM gone g JOIN flown n ON n.Origin = g.Origin AND n.Dest = g.Dest AND n.leaves >= g.leaves),
best AS (SELECT day_key, flight_id, min(wait) AS wait_minutes, min(wait) FILTER (own) AS own_wait_minutes,
                min((wait, next_id, next_day)) AS n FROM pairs GROUP BY ALL)
SELECT g.day_key, g.flight_id, g.UniqueCarrier, g.Origin, g.Dest, n[3] AS next_day_key, n[2] AS next_flight_id,
       wait_minutes, own_wait_minutes
FROM gone g LEFT JOIN best b ON g.day_key = b.day_key AND g.flight_id = b.flight_id"""

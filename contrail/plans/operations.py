"""How the airline ran: on-time ranking, aircraft swaps and ages, delays passed
from flight to flight, missed connections, and the timetable behind the records.

Jobs that speak of flights rather than records first keep the newest record per
flight key; records that lack a part of the key take no part in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import day_key, flight_id
from contrail.operators import join_small, latest
from contrail.plans.flights import UNKNOWN_TAILS, keyable

KEY = list(schemas.FLIGHT_KEY)
DATE = ["Year", "Month", "DayofMonth"]


def known_tail(column: str) -> Column:
    """A tail number without outer spaces; null when it names no aircraft."""
    tail = F.trim(F.col(column))
    return F.when(~tail.isin(*UNKNOWN_TAILS), tail)


def newest_records(records: DataFrame) -> DataFrame:
    """The last written record of every flight key."""
    return latest(records.filter(keyable(records)), KEY, ["src_seq"])


def _month_key() -> Column:
    return F.format_string("%04d%02d", "Year", "Month")


def _minutes(hhmm: str) -> Column:
    return F.floor(F.col(hhmm) / 100) * 60 + F.col(hhmm) % 100


def route_on_time_ranking(records: DataFrame, min_flown: int = 10) -> DataFrame:
    """Per route and month, carriers ranked by the share of flown flights on time.

    On time is an arrival less than 15 minutes late.  Carriers with fewer than
    ``min_flown`` flown flights keep their row without a rank.
    """
    flown = records.filter(keyable(records) & (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
                           & F.col("ArrDelay").isNotNull())
    rates = (flown.groupBy("Origin", "Dest", "Year", "Month", "UniqueCarrier")
             .agg(F.count(F.lit(1)).alias("flown"), F.count_if(F.col("ArrDelay") < 15).alias("on_time"))
             .withColumn("on_time_rate", F.col("on_time") / F.col("flown"))
             .withColumn("_ranked", F.col("flown") >= min_flown))
    order = Window.partitionBy("Origin", "Dest", "Year", "Month", "_ranked").orderBy(
        F.col("on_time_rate").desc(), F.col("flown").desc(), "UniqueCarrier")
    rank = F.when(F.col("_ranked"), F.row_number().over(order).cast("long"))
    return rates.select("Origin", "Dest", _month_key().alias("month_key"), "UniqueCarrier", rank.alias("rank"),
                        "flown", "on_time", "on_time_rate")


def delay_by_aircraft_age(records: DataFrame, planes: DataFrame) -> DataFrame:
    """Flights, aircraft, cancellations and mean delays by the aircraft's age in years.

    Records are summed per tail number and year before they meet the aircraft
    list.  Age is null where the list has no usable year of manufacture.
    """
    sums = (records.groupBy("TailNum", "Year")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Cancelled") == 1).alias("cancelled"),
                 F.sum("DepDelay").alias("dep"), F.count("DepDelay").alias("dep_n"),
                 F.sum("ArrDelay").alias("arr"), F.count("ArrDelay").alias("arr_n")))
    built = planes.filter(F.col("year").rlike("^[0-9]{4}$") & (F.col("year") != "0000")).select(
        F.col("tailnum").alias("TailNum"), F.col("year").cast("int").alias("_built"))
    age = F.when(F.col("_built") <= F.col("Year"), F.col("Year") - F.col("_built"))
    return (join_small(sums, built, "TailNum").groupBy(age.alias("age"))
            .agg(F.sum("n").alias("flights"), F.count_distinct("TailNum").alias("aircraft"),
                 (F.sum("cancelled") / F.sum("n")).alias("cancelled_share"),
                 F.try_divide(F.sum("dep"), F.sum("dep_n")).cast("double").alias("Avg_delay_dep"),
                 F.try_divide(F.sum("arr"), F.sum("arr_n")).cast("double").alias("Avg_delay_arr")))


def planned_and_flown(records: DataFrame, plans: DataFrame) -> DataFrame:
    """Every flown flight with its planned and its actual aircraft.

    ``swapped`` is true where the two differ, false where they agree and null
    where either is unknown.  The newest record and the newest plan of a flight
    meet in one grouping, so neither side is joined.
    """
    flights = records.filter(keyable(records)).select(
        *KEY, F.struct("src_seq", "Cancelled", known_tail("TailNum").alias("tail")).alias("flight"),
        F.lit(None).cast("struct<plan_id:bigint,tail:string>").alias("plan"))
    planned = plans.select(*KEY, F.lit(None).cast(flights.schema["flight"].dataType).alias("flight"),
                           F.struct("plan_id", known_tail("PlannedTailNum").alias("tail")).alias("plan"))
    newest = flights.unionByName(planned).groupBy(*KEY).agg(F.max("flight").alias("flight"), F.max("plan").alias("plan"))
    return (newest.filter("flight.Cancelled = 0")
            .select(*KEY, F.col("plan.tail").alias("planned_tail"), F.col("flight.tail").alias("flown_tail"))
            .withColumn("swapped", F.col("planned_tail") != F.col("flown_tail")))


def tail_swap_rates(flown: DataFrame) -> DataFrame:
    """Per carrier and day: flown flights, those with both aircraft known, and swaps."""
    return (flown.groupBy("UniqueCarrier", *DATE)
            .agg(F.count(F.lit(1)).alias("flown"), F.count("swapped").alias("compared"),
                 F.count_if("swapped").alias("swaps"))
            .select("UniqueCarrier", day_key().alias("day_key"), "flown", "compared", "swaps",
                    F.try_divide("swaps", "compared").alias("swap_share")))


def amendment_impact(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """Flights, mean arrival delay and duration before and after the amendments.

    One row per route and carrier that an amendment names.  A flight's last
    amendment replaces its record whole, nulls included.
    """
    group = ["Origin", "Dest", "UniqueCarrier"]
    values = ["ArrDelay", "AirTime"]
    touched = join_small(records, amendments.select(*group).distinct(), group, "left_semi")
    before = touched.select(*KEY, F.struct("src_seq", *values).alias("before"))
    after = amendments.select(*KEY, F.struct("amended_at", "amend_id", *values).alias("after"))
    flights = before.unionByName(after, allowMissingColumns=True).groupBy(*KEY).agg(
        F.max("before").alias("before"), F.max("after").alias("after"))

    def amended(name: str) -> Column:
        return F.when(F.col("after").isNotNull(), F.col(f"after.{name}")).otherwise(F.col(f"before.{name}"))

    return flights.groupBy(*group).agg(
        F.count("after").alias("amended"), F.count("before").alias("flights_before"),
        F.count(F.lit(1)).alias("flights_after"),
        F.avg("before.ArrDelay").alias("delay_before"), F.avg(amended("ArrDelay")).alias("delay_after"),
        F.avg("before.AirTime").alias("duration_before"), F.avg(amended("AirTime")).alias("duration_after"))


def reconstructed_timetable(records: DataFrame) -> DataFrame:
    """The periods in which a flight number kept its scheduled times on a route.

    Times that return after a change open a new period; days without a flight
    do not.  A flight number has one flight per route and day, so the windows
    grow with the days covered only.
    """
    route = ["UniqueCarrier", "FlightNum", "Origin", "Dest"]
    times = ["CRSDepTime", "CRSArrTime"]
    dated = newest_records(records).dropna(subset=times)
    by_date = Window.partitionBy(*route).orderBy(*DATE)
    changed = F.lit(False)
    for t in times:
        changed = changed | ~F.col(t).eqNullSafe(F.lag(t).over(by_date))
    periods = (dated.withColumn("_changed", changed.cast("long"))
               .withColumn("period", F.sum("_changed").over(by_date.rowsBetween(Window.unboundedPreceding, 0))))
    return (periods.withColumn("_day", day_key()).groupBy(*route, "period", *times)
            .agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day"), F.count(F.lit(1)).alias("flights"),
                 F.array_join(F.sort_array(F.collect_set("DayOfWeek")).cast("array<string>"), "").alias("weekdays")))


def delay_cascades(records: DataFrame) -> DataFrame:
    """Runs of an aircraft's flights of one day that each arrived late and delayed the next.

    One row per run of two or more flights, named by its first.  Placeholder
    tail numbers are left out, so a window holds one aircraft's day.
    """
    legs = (newest_records(records)
            .filter((F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & F.col("CRSDepTime").isNotNull())
            .withColumn("TailNum", known_tail("TailNum")).filter(F.col("TailNum").isNotNull())
            .withColumn("flight_id", flight_id()))
    aircraft = ["TailNum", *DATE]
    order = Window.partitionBy(*aircraft).orderBy("CRSDepTime", "flight_id")
    passed = F.coalesce((F.col("LateAircraftDelay") > 0) & (F.lag("Dest").over(order) == F.col("Origin"))
                        & (F.lag("ArrDelay").over(order) > 0), F.lit(False))
    runs = (legs.withColumn("_passed", passed).withColumn("_leg", F.row_number().over(order))
            .withColumn("_run", F.count_if(~F.col("_passed")).over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy(*aircraft, "_run")
            .agg(F.min_by("flight_id", "_leg").alias("root_flight"), F.min_by("ArrDelay", "_leg").alias("root_delay"),
                 F.count(F.lit(1)).alias("legs"), F.max_by("Dest", "_leg").alias("last_dest"),
                 F.sum(F.when(F.col("_passed"), F.col("LateAircraftDelay"))).alias("passed_on"))
            .filter("legs > 1")
            .select(day_key().alias("day_key"), "root_flight", "TailNum", "root_delay", "legs", "last_dest", "passed_on"))


def missed_connections(records: DataFrame, shortest: int = 30, longest: int = 180) -> DataFrame:
    """Scheduled connections per airport, carrier and month, and how many broke.

    A connection is two flights of one carrier and date, the second leaving
    ``shortest`` to ``longest`` minutes after the first lands and not going back.
    Departures are joined by slots of that width, so an arrival meets only the
    two slots that its connections can fall into, not the whole day.
    """
    width = max(longest - shortest, 1)
    flights = (newest_records(records).dropna(subset=["CRSDepTime", "CRSArrTime"])
               .withColumn("_dep", _minutes("CRSDepTime")).withColumn("_arr", _minutes("CRSArrTime")))
    first_slot, last_slot = (F.floor((F.col("_arr") + m) / width) for m in (shortest, longest))
    arrivals = flights.filter("_arr > _dep").select(
        *DATE, "UniqueCarrier", F.col("Dest").alias("airport"), F.col("Origin").alias("_from"), "_arr",
        F.coalesce("ArrDelay", F.lit(0)).alias("_late"),
        ((F.col("Cancelled") == 1) | (F.col("Diverted") == 1)).alias("_lost"),
        F.explode(F.sequence(first_slot, last_slot)).alias("_slot"))
    departures = flights.select(
        *DATE, "UniqueCarrier", F.col("Origin").alias("airport"), F.col("Dest").alias("_to"), "_dep",
        F.coalesce("DepDelay", F.lit(0)).alias("_held"), (F.col("Cancelled") == 1).alias("_dropped"),
        F.floor(F.col("_dep") / width).alias("_slot"))
    gap = F.col("_dep") - F.col("_arr")
    pairs = (arrivals.join(departures, [*DATE, "UniqueCarrier", "airport", "_slot"])
             .filter(gap.between(shortest, longest) & (F.col("_to") != F.col("_from"))))
    missed = F.col("_lost") | F.col("_dropped") | (gap - F.col("_late") + F.col("_held") < shortest)
    return (pairs.groupBy("airport", "UniqueCarrier", "Year", "Month")
            .agg(F.count(F.lit(1)).alias("connections"), F.count_if(missed).alias("missed"))
            .select("airport", "UniqueCarrier", _month_key().alias("month_key"), "connections", "missed",
                    (F.col("missed") / F.col("connections")).alias("missed_share")))


# Expected-result SQL (DuckDB, over the source tables as views) used to test the jobs.
_DAY = "printf('%04d%02d%02d', Year, Month, DayofMonth)"
_MONTH = "printf('%04d%02d', Year, Month)"
_KEY = ", ".join(KEY)
_NEWEST = f"""
SELECT * FROM flight_records WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY src_seq DESC) = 1"""
_TAIL = "CASE WHEN trim({0}, ' ') NOT IN ('', '0', '000000', 'UNKNOW') THEN trim({0}, ' ') END"

ROUTE_ON_TIME_RANKING_SQL = f"""
WITH r AS (
  SELECT Origin, Dest, {_MONTH} AS month_key, UniqueCarrier, count(*) AS flown,
         count(*) FILTER (ArrDelay < 15) AS on_time, on_time / flown AS on_time_rate
  FROM flight_records
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL
    AND Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Origin, Dest, month_key
                               ORDER BY on_time_rate DESC, flown DESC, UniqueCarrier) AS rank FROM r WHERE flown >= 10)
SELECT Origin, Dest, month_key, UniqueCarrier, rank, r.flown, r.on_time, r.on_time_rate
FROM r LEFT JOIN ranked USING (Origin, Dest, month_key, UniqueCarrier)"""

DELAY_BY_AIRCRAFT_AGE_SQL = """
WITH p AS (SELECT tailnum AS tail, CAST(year AS INT) AS built FROM plane_data
           WHERE regexp_full_match(year, '[0-9]{4}') AND year <> '0000')
SELECT CASE WHEN built <= Year THEN Year - built END AS age, count(*) AS flights, count(DISTINCT TailNum) AS aircraft,
       avg(Cancelled) AS cancelled_share, avg(DepDelay) AS Avg_delay_dep, avg(ArrDelay) AS Avg_delay_arr
FROM flight_records LEFT JOIN p ON TailNum = p.tail GROUP BY 1"""

TAIL_SWAPS_SQL = f"""
WITH p AS (SELECT * FROM aircraft_plan QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY plan_id DESC) = 1),
f AS (SELECT {_KEY}, {_TAIL.format('TailNum')} AS flown_tail, {_TAIL.format('PlannedTailNum')} AS planned_tail
      FROM ({_NEWEST}) LEFT JOIN p USING ({_KEY}) WHERE Cancelled = 0)
SELECT UniqueCarrier, {_DAY} AS day_key, count(*) AS flown, count(flown_tail <> planned_tail) AS compared,
       count(*) FILTER (flown_tail <> planned_tail) AS swaps, swaps / nullif(compared, 0) AS swap_share
FROM f GROUP BY ALL"""

AMENDMENT_IMPACT_SQL = f"""
WITH a AS (SELECT * FROM flight_amendments
           QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY amended_at DESC, amend_id DESC) = 1),
f AS (SELECT {_KEY}, r.src_seq, a.amend_id, r.ArrDelay AS d0, r.AirTime AS t0,
             CASE WHEN a.amend_id IS NULL THEN r.ArrDelay ELSE a.ArrDelay END AS d1,
             CASE WHEN a.amend_id IS NULL THEN r.AirTime ELSE a.AirTime END AS t1
      FROM ({_NEWEST}) r FULL JOIN a USING ({_KEY}))
SELECT Origin, Dest, UniqueCarrier, count(amend_id) AS amended, count(src_seq) AS flights_before,
       count(*) AS flights_after, avg(d0) AS delay_before, avg(d1) AS delay_after,
       avg(t0) AS duration_before, avg(t1) AS duration_after
FROM f GROUP BY ALL HAVING amended > 0"""

RECONSTRUCTED_TIMETABLE_SQL = f"""
WITH f AS (SELECT *, {_DAY} AS day FROM ({_NEWEST}) WHERE CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL),
c AS (SELECT *, CASE WHEN (CRSDepTime, CRSArrTime) = (lag(CRSDepTime) OVER w, lag(CRSArrTime) OVER w)
                     THEN 0 ELSE 1 END AS changed
      FROM f WINDOW w AS (PARTITION BY UniqueCarrier, FlightNum, Origin, Dest ORDER BY day)),
p AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY UniqueCarrier, FlightNum, Origin, Dest ORDER BY day) AS BIGINT)
                AS period FROM c)
SELECT UniqueCarrier, FlightNum, Origin, Dest, period, CRSDepTime, CRSArrTime, min(day) AS first_day,
       max(day) AS last_day, count(*) AS flights,
       coalesce(string_agg(DISTINCT CAST(DayOfWeek AS VARCHAR), '' ORDER BY CAST(DayOfWeek AS VARCHAR)), '') AS weekdays
FROM p GROUP BY ALL"""

DELAY_CASCADES_SQL = f"""
WITH f AS (SELECT * REPLACE ({_TAIL.format('TailNum')} AS TailNum), {_DAY} AS day_key,
                  UniqueCarrier || FlightNum || Origin || Dest AS fid FROM ({_NEWEST})
           WHERE Cancelled = 0 AND Diverted = 0 AND CRSDepTime IS NOT NULL),
g AS (SELECT *, row_number() OVER w AS leg,
             coalesce(LateAircraftDelay > 0 AND lag(Dest) OVER w = Origin AND lag(ArrDelay) OVER w > 0, false) AS passed
      FROM f WHERE TailNum IS NOT NULL WINDOW w AS (PARTITION BY TailNum, day_key ORDER BY CRSDepTime, fid)),
r AS (SELECT *, count(*) FILTER (NOT passed) OVER (PARTITION BY TailNum, day_key ORDER BY leg) AS run FROM g)
SELECT day_key, arg_min(fid, leg) AS root_flight, TailNum, min(ArrDelay) FILTER (NOT passed) AS root_delay,
       count(*) AS legs, arg_max(Dest, leg) AS last_dest,
       CAST(sum(LateAircraftDelay) FILTER (passed) AS BIGINT) AS passed_on
FROM r GROUP BY day_key, TailNum, run HAVING legs > 1"""

MISSED_CONNECTIONS_SQL = f"""
WITH f AS (SELECT *, CRSDepTime // 100 * 60 + CRSDepTime % 100 AS dep, CRSArrTime // 100 * 60 + CRSArrTime % 100 AS arr
           FROM ({_NEWEST}) WHERE CRSDepTime IS NOT NULL AND CRSArrTime IS NOT NULL)
SELECT a.Dest AS airport, a.UniqueCarrier, printf('%04d%02d', a.Year, a.Month) AS month_key, count(*) AS connections,
       count(*) FILTER (a.Cancelled = 1 OR b.Cancelled = 1 OR a.Diverted = 1
         OR b.dep - a.arr - coalesce(a.ArrDelay, 0) + coalesce(b.DepDelay, 0) < 30) AS missed,
       missed / connections AS missed_share
FROM f a JOIN f b ON a.Year = b.Year AND a.Month = b.Month AND a.DayofMonth = b.DayofMonth
  AND a.UniqueCarrier = b.UniqueCarrier AND a.Dest = b.Origin AND b.Dest <> a.Origin
  AND b.dep - a.arr BETWEEN 30 AND 180 AND a.arr > a.dep
GROUP BY ALL"""

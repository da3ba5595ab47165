"""Audits of the flight source and of every load.

They test candidate keys, count distinct keys, find repeated and restated
records, set aside records that cannot be keyed and compare loaded row
keys with what the source promises.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import day_key, flight_id
from contrail.operators import (compare_counts, distinct_counts,
                                duplicate_keys, join_small)
from contrail.plans import flights as fl

FLIGHT_KEY = list(schemas.FLIGHT_KEY)
CONTENT = list(schemas.CONTENT_COLUMNS)


def daily_flight_counts(records: DataFrame) -> DataFrame:
    """Per day: records, flights loaded after latest-wins, set aside, collapsed.

    The distinct flights of a day are counted in two aggregation levels
    (day and flight, then day), each merging partially per task, so a busy
    day is never gathered whole.
    """
    keyed = fl.keyable(records)
    per_flight = (records.select(day_key().alias("day_key"),
                                 F.when(keyed, flight_id()).alias("flight_id"),
                                 F.when(keyed, 0).otherwise(1).alias("aside"))
                  .groupBy("day_key", "flight_id")
                  .agg(F.count(F.lit(1)).alias("records"), F.sum("aside").alias("set_aside")))
    per_day = (per_flight.groupBy("day_key")
               .agg(F.sum("records").alias("records"),
                    F.count("flight_id").alias("loaded"),
                    F.sum("set_aside").alias("set_aside")))
    return per_day.select(
        "day_key", F.col("records").cast("long").alias("records"),
        F.col("loaded").cast("long").alias("loaded"),
        F.col("set_aside").cast("long").alias("set_aside"),
        (F.col("records") - F.col("set_aside") - F.col("loaded")).cast("long").alias("collapsed"))


def candidate_key_repeats(records: DataFrame,
                          key: Sequence[str] = ("Year", "Month", "DayofMonth", "FlightNum")
                          ) -> DataFrame:
    """Values of a candidate key held by more than one record, with counts."""
    return duplicate_keys(records, list(key), "n")


def distinct_keys(records: DataFrame) -> DataFrame:
    """Distinct days, routes and flight keys across all source files."""
    return distinct_counts(records, {
        "day": ["Year", "Month", "DayofMonth"],
        "route": ["Origin", "Dest"],
        "flight": FLIGHT_KEY,
    })


def restated_flights(records: DataFrame) -> DataFrame:
    """Flight keys recorded with two or more different contents.

    Versions are counted by grouping on every content column (nulls equal
    to nulls) and then on the flight key.  Nearly all records differ, so they
    are moved once, by flight key, which serves both levels.
    ``last_seq`` is the record the load keeps.
    """
    keyed = records.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FLIGHT_KEY]))
    versions = (keyed.repartition(*FLIGHT_KEY).groupBy(*CONTENT)
                .agg(F.count(F.lit(1)).alias("records"),
                     F.min("src_seq").alias("first_seq"), F.max("src_seq").alias("last_seq")))
    return (versions.groupBy(*FLIGHT_KEY)
            .agg(F.sum("records").cast("long").alias("records"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"))
            .filter(F.col("versions") >= 2))


def repeated_records(records: DataFrame) -> DataFrame:
    """Groups of records identical in every content column (two or more).

    Nearly all records differ, so they are moved before they are grouped.
    """
    return (records.repartition(*FLIGHT_KEY).groupBy(*CONTENT)
            .agg(F.min("src_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_seq", *FLIGHT_KEY, "copies"))


def late_filed(records: DataFrame) -> DataFrame:
    """Records found in a file of a later year than the flight's own date."""
    file_year = F.substring("src_file", 1, 4).try_cast("int")
    return (records.filter(F.col("Year") < file_year)
            .select("src_seq", "src_file", "src_line", *FLIGHT_KEY))


def quarantine(records: DataFrame) -> DataFrame:
    """Records the flights load leaves out, with the null key parts as reason."""
    return fl.set_aside(records)


def _usage(records: DataFrame, column: str) -> DataFrame:
    return (records.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("code")).agg(F.count(F.lit(1)).alias("records")))


def unknown_airport_codes(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Origin and destination codes with no airport of exactly that code.

    Codes are counted per role first, so the anti-join sees one row per
    code rather than one per record.
    """
    used = (_usage(records, "Origin").withColumn("role", F.lit("Origin"))
            .unionByName(_usage(records, "Dest").withColumn("role", F.lit("Dest"))))
    known = airports.select(F.col("iata").alias("code"))
    return join_small(used, known, "code", "left_anti").select("code", "role", "records")


def unknown_carriers(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """Carrier codes of flights with no row in the carrier list."""
    known = carriers.select("code")
    return join_small(_usage(records, "UniqueCarrier"), known, "code", "left_anti")


def unknown_tails(records: DataFrame, planes: DataFrame) -> DataFrame:
    """Tail numbers of flights with no row in the aircraft list."""
    used = (records.filter(F.col("TailNum").isNotNull())
            .groupBy("TailNum", "UniqueCarrier").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("TailNum")
            .agg(F.sum("n").cast("long").alias("records"),
                 F.count("UniqueCarrier").alias("carriers")))
    known = planes.select(F.col("tailnum").alias("TailNum"))
    return join_small(used, known, "TailNum", "left_anti")


def flight_key_collisions(records: DataFrame) -> DataFrame:
    """Day and flight id strings built from two or more different components.

    Nearly all records have strings of their own, so they are moved by these once,
    and only then grouped by components and by strings.
    """
    components = ["UniqueCarrier", "FlightNum", "Origin", "Dest"]
    parts = (fl.keyed_records(records).select(*fl.KEY, *components).repartition(*fl.KEY)
             .groupBy(*fl.KEY, *components).agg(F.count(F.lit(1)).alias("n")))
    return (parts.groupBy(*fl.KEY)
            .agg(F.count(F.lit(1)).alias("components"),
                 F.sum("n").cast("long").alias("records"))
            .filter(F.col("components") >= 2))


def count_matching(records: DataFrame, year: int, month: int, day: int,
                   flightnum: int | None = None) -> DataFrame:
    """Source records on a date (and flight number); one row, zero if none."""
    cond = (F.col("Year") == year) & (F.col("Month") == month) & (F.col("DayofMonth") == day)
    if flightnum is not None:
        cond = cond & (F.col("FlightNum") == flightnum)
    return records.filter(cond).agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(year).cast("int").alias("Year"), F.lit(month).cast("int").alias("Month"),
        F.lit(day).cast("int").alias("DayofMonth"),
        F.lit(flightnum).cast("int").alias("FlightNum"), "records")


def busiest_date(records: DataFrame) -> tuple[int, int, int] | None:
    """The date with the most records, ties to the earliest."""
    row = (records.groupBy("Year", "Month", "DayofMonth").count()
           .orderBy(F.col("count").desc(), "Year", "Month", "DayofMonth").first())
    return (row[0], row[1], row[2]) if row else None


def busiest_origin(records: DataFrame) -> str | None:
    """The most frequent non-null origin, ties to the smaller code."""
    row = (records.filter(F.col("Origin").isNotNull()).groupBy("Origin").count()
           .orderBy(F.col("count").desc(), "Origin").first())
    return row[0] if row else None


def busiest_route(records: DataFrame) -> tuple[str, str] | None:
    """The (origin, destination) pair with the most records, ties to the smaller."""
    row = (records.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
           .groupBy("Origin", "Dest").count()
           .orderBy(F.col("count").desc(), "Origin", "Dest").first())
    return (row[0], row[1]) if row else None


def reconcile(airport_lines: DataFrame, airports: DataFrame, records: DataFrame,
              flights: DataFrame, route_cells: DataFrame) -> DataFrame:
    """Expected and loaded row keys of the airports, flights and routes tables."""
    expected = (
        airport_lines.agg((F.count(F.lit(1)) - 1).alias("expected"))
        .withColumn("table_name", F.lit("airports"))
        .unionByName(records.agg(F.count_distinct("Year", "Month", "DayofMonth").alias("expected"))
                     .withColumn("table_name", F.lit("flights")))
        .unionByName(records.agg(F.count_distinct("Origin", "Dest").alias("expected"))
                     .withColumn("table_name", F.lit("routes"))))
    loaded = (
        airports.agg(F.count(F.lit(1)).alias("loaded")).withColumn("table_name", F.lit("airports"))
        .unionByName(flights.agg(F.count_distinct("day_key").alias("loaded"))
                     .withColumn("table_name", F.lit("flights")))
        .unionByName(route_cells.agg(F.count_distinct("row_key").alias("loaded"))
                     .withColumn("table_name", F.lit("routes"))))
    return compare_counts(expected, loaded)


# Expected-result SQL (DuckDB, over the source tables as views) used to test the
# audit jobs.
_CONTENT_SQL = ", ".join(CONTENT)
_KEY_SQL = ", ".join(FLIGHT_KEY)
_KEYED_SQL = "UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL"
_DAY_SQL = "printf('%04d%02d%02d', Year, Month, DayofMonth)"
_FID_SQL = "UniqueCarrier || CAST(FlightNum AS VARCHAR) || Origin || Dest"

DAILY_FLIGHT_COUNTS_SQL = f"""
SELECT day_key, records, loaded, set_aside, records - set_aside - loaded AS collapsed FROM (
  SELECT {_DAY_SQL} AS day_key, count(*) AS records,
         count(DISTINCT CASE WHEN {_KEYED_SQL} THEN {_FID_SQL} END) AS loaded,
         count(*) FILTER (WHERE NOT ({_KEYED_SQL})) AS set_aside
  FROM flight_records GROUP BY ALL)"""

DUPLICATE_DATE_NUMBER_SQL = """
SELECT Year, Month, DayofMonth, FlightNum, count(*) AS n FROM flight_records
GROUP BY ALL HAVING count(*) > 1"""

DISTINCT_KEY_COUNT_SQL = f"""
SELECT 'day' AS key_name, count(*) AS distinct_values FROM (SELECT DISTINCT Year, Month, DayofMonth FROM flight_records)
UNION ALL
SELECT 'route', count(*) FROM (SELECT DISTINCT Origin, Dest FROM flight_records
                               WHERE Origin IS NOT NULL AND Dest IS NOT NULL)
UNION ALL
SELECT 'flight', count(*) FROM (SELECT DISTINCT {_KEY_SQL} FROM flight_records WHERE {_KEYED_SQL})"""

RESTATED_FLIGHTS_SQL = f"""
WITH v AS (SELECT {_CONTENT_SQL}, count(*) AS c, min(src_seq) AS f, max(src_seq) AS l
           FROM flight_records WHERE {_KEYED_SQL} GROUP BY ALL)
SELECT {_KEY_SQL}, sum(c) AS records, count(*) AS versions, min(f) AS first_seq, max(l) AS last_seq
FROM v GROUP BY {_KEY_SQL} HAVING count(*) >= 2"""

REPEATED_RECORDS_SQL = f"""
SELECT min(src_seq) AS first_seq, {_KEY_SQL}, count(*) AS copies FROM flight_records
GROUP BY {_CONTENT_SQL} HAVING count(*) >= 2"""

LATE_FILED_SQL = f"""
SELECT src_seq, src_file, src_line, {_KEY_SQL} FROM flight_records
WHERE Year < CAST(substr(src_file, 1, 4) AS INT)"""

QUARANTINE_SQL = """
SELECT src_seq, src_file, src_line,
       concat_ws(',', CASE WHEN UniqueCarrier IS NULL THEN 'UniqueCarrier' END,
                      CASE WHEN Origin IS NULL THEN 'Origin' END,
                      CASE WHEN Dest IS NULL THEN 'Dest' END) AS reason
FROM flight_records WHERE UniqueCarrier IS NULL OR Origin IS NULL OR Dest IS NULL"""


def unknown_airport_codes_sql(airports_sql: str) -> str:
    return f"""
WITH a AS ({airports_sql}),
used AS (SELECT Origin AS code, 'Origin' AS role, count(*) AS records FROM flight_records
         WHERE Origin IS NOT NULL GROUP BY ALL
         UNION ALL
         SELECT Dest, 'Dest', count(*) FROM flight_records WHERE Dest IS NOT NULL GROUP BY ALL)
SELECT * FROM used WHERE code NOT IN (SELECT iata FROM a WHERE iata IS NOT NULL)"""


UNKNOWN_CARRIERS_SQL = """
SELECT UniqueCarrier AS code, count(*) AS records FROM flight_records
WHERE UniqueCarrier IS NOT NULL AND UniqueCarrier NOT IN (SELECT code FROM carriers) GROUP BY ALL"""

UNKNOWN_TAILS_SQL = """
SELECT TailNum, count(*) AS records, count(DISTINCT UniqueCarrier) AS carriers FROM flight_records
WHERE TailNum IS NOT NULL AND TailNum NOT IN (SELECT tailnum FROM plane_data) GROUP BY ALL"""

FLIGHT_KEY_COLLISIONS_SQL = f"""
SELECT {_DAY_SQL} AS day_key, {_FID_SQL} AS flight_id,
       count(DISTINCT (UniqueCarrier, FlightNum, Origin, Dest)) AS components, count(*) AS records
FROM flight_records WHERE {_KEYED_SQL} GROUP BY ALL
HAVING count(DISTINCT (UniqueCarrier, FlightNum, Origin, Dest)) >= 2"""

BUSIEST_DATE_COUNT_SQL = """
SELECT Year, Month, DayofMonth, CAST(NULL AS INT) AS FlightNum, count(*) AS records
FROM flight_records GROUP BY ALL ORDER BY records DESC, Year, Month, DayofMonth LIMIT 1"""


def reconcile_sql(airports_sql: str, route_cells_sql: str, flights_sql: str) -> str:
    return f"""
WITH e AS (
  SELECT 'airports' AS table_name, count(*) - 1 AS expected FROM airport_lines
  UNION ALL SELECT 'flights', count(*) FROM (SELECT DISTINCT Year, Month, DayofMonth FROM flight_records)
  UNION ALL SELECT 'routes', count(*) FROM (SELECT DISTINCT Origin, Dest FROM flight_records
                                            WHERE Origin IS NOT NULL AND Dest IS NOT NULL)),
l AS (
  SELECT 'airports' AS table_name, count(*) AS loaded FROM ({airports_sql})
  UNION ALL SELECT 'flights', count(DISTINCT day_key) FROM ({flights_sql})
  UNION ALL SELECT 'routes', count(DISTINCT row_key) FROM ({route_cells_sql}))
SELECT table_name, expected, loaded, expected = loaded AS ok FROM e JOIN l USING (table_name)"""


def monthly_carrier_delays(records: DataFrame) -> DataFrame:
    """Per month and carrier: flights and mean departure and arrival delays."""
    return (records.filter(F.col("UniqueCarrier").isNotNull())
            .groupBy(F.format_string("%04d%02d", "Year", "Month").alias("month_key"), "UniqueCarrier")
            .agg(F.count(F.lit(1)).alias("flights"), F.avg("DepDelay").alias("Avg_delay_dep"),
                 F.avg("ArrDelay").alias("Avg_delay_arr")))


def airport_traffic(records: DataFrame, airports: DataFrame) -> DataFrame:
    """Per airport code: departures, arrivals, routes, carriers and name.

    Each record counts once as a departure of its origin and once as an
    arrival at its destination.  The roles are counted per code, role,
    other end and carrier first (a partial aggregation), then per code.
    """
    roles = (records.select(F.col("Origin").alias("code"), F.lit("out").alias("role"),
                            F.col("Dest").alias("other"), "UniqueCarrier")
             .unionByName(records.select(F.col("Dest").alias("code"), F.lit("in").alias("role"),
                                         F.col("Origin").alias("other"), "UniqueCarrier"))
             .filter(F.col("code").isNotNull())
             .groupBy("code", "role", "other", "UniqueCarrier").agg(F.count(F.lit(1)).alias("n")))
    per_code = (roles.groupBy("code")
                .agg(F.sum(F.when(F.col("role") == "out", F.col("n")).otherwise(0)).cast("long").alias("departures"),
                     F.sum(F.when(F.col("role") == "in", F.col("n")).otherwise(0)).cast("long").alias("arrivals"),
                     F.count_distinct("role", "other").alias("routes"),
                     F.count_distinct("UniqueCarrier").alias("carriers")))
    names = airports.select(F.col("iata").alias("code"), "airport")
    return (join_small(per_code, names, "code", "left")
            .select("code", "airport", "departures", "arrivals", "routes", "carriers"))


def arr_delay_outliers(records: DataFrame, min_rows: int = 30, z: float = 3.0) -> DataFrame:
    """Records whose arrival delay is more than ``z`` deviations above their group's mean.

    Groups are route and carrier with at least ``min_rows`` arrival delays;
    their mean and population deviation come from one aggregation, and the
    per-group figures (one row per route and carrier) are joined back.
    """
    group = ["Origin", "Dest", "UniqueCarrier"]
    rows = records.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
                          & F.col("UniqueCarrier").isNotNull() & F.col("ArrDelay").isNotNull())
    stats = (rows.groupBy(*group)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("ArrDelay").alias("_m"),
                  F.stddev_pop("ArrDelay").alias("_s"))
             .filter((F.col("_n") >= min_rows) & (F.col("_s") > 0)))
    return (join_small(rows.select("src_seq", *group, "ArrDelay"), stats, group, "inner")
            .filter(F.col("ArrDelay") > F.col("_m") + F.lit(z) * F.col("_s"))
            .select("src_seq", *group, "ArrDelay",
                    ((F.col("ArrDelay") - F.col("_m")) / F.col("_s")).alias("z")))


MONTHLY_CARRIER_DELAYS_SQL = """
SELECT printf('%04d%02d', Year, Month) AS month_key, UniqueCarrier, count(*) AS flights,
       avg(DepDelay) AS Avg_delay_dep, avg(ArrDelay) AS Avg_delay_arr
FROM flight_records WHERE UniqueCarrier IS NOT NULL GROUP BY ALL"""


def airport_traffic_sql(airports_sql: str) -> str:
    return f"""
WITH roles AS (
  SELECT Origin AS code, 'out' AS role, Dest AS other, UniqueCarrier FROM flight_records
  UNION ALL
  SELECT Dest, 'in', Origin, UniqueCarrier FROM flight_records),
per AS (
  SELECT code, count(*) FILTER (WHERE role = 'out') AS departures,
         count(*) FILTER (WHERE role = 'in') AS arrivals,
         count(DISTINCT CASE WHEN other IS NOT NULL THEN role || '|' || other END) AS routes,
         count(DISTINCT UniqueCarrier) AS carriers
  FROM roles WHERE code IS NOT NULL GROUP BY code)
SELECT per.code, a.airport, departures, arrivals, routes, carriers
FROM per LEFT JOIN ({airports_sql}) a ON a.iata = per.code"""


ARR_DELAY_OUTLIERS_SQL = """
WITH r AS (SELECT * FROM flight_records WHERE Origin IS NOT NULL AND Dest IS NOT NULL
           AND UniqueCarrier IS NOT NULL AND ArrDelay IS NOT NULL),
g AS (SELECT Origin, Dest, UniqueCarrier, avg(ArrDelay) AS m, stddev_pop(ArrDelay) AS s
      FROM r GROUP BY ALL HAVING count(*) >= 30 AND stddev_pop(ArrDelay) > 0)
SELECT r.src_seq, r.Origin, r.Dest, r.UniqueCarrier, r.ArrDelay, (r.ArrDelay - g.m) / g.s AS z
FROM r JOIN g USING (Origin, Dest, UniqueCarrier) WHERE r.ArrDelay > g.m + 3 * g.s"""


DELAY_CAUSES = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]


def delay_cause_minutes(records: DataFrame) -> DataFrame:
    """Per carrier and month: delayed flights and the minutes of delay by cause.

    Causes are recorded only for flights arriving 15 or more minutes late;
    ``delayed`` counts those flights and each cause column sums its minutes.
    """
    delayed = records.filter(F.col("UniqueCarrier").isNotNull() & (F.col("ArrDelay") >= 15))
    return (delayed.groupBy(F.format_string("%04d%02d", "Year", "Month").alias("month_key"),
                            "UniqueCarrier")
            .agg(F.count(F.lit(1)).alias("delayed"),
                 *[F.sum(c).cast("long").alias(c) for c in DELAY_CAUSES]))


def airport_taxi_times(records: DataFrame) -> DataFrame:
    """Per airport: mean taxi-out of its departures and taxi-in of its arrivals."""
    out = (records.filter(F.col("Origin").isNotNull()).groupBy(F.col("Origin").alias("code"))
           .agg(F.count("TaxiOut").alias("departures_timed"), F.avg("TaxiOut").alias("avg_taxi_out")))
    inn = (records.filter(F.col("Dest").isNotNull()).groupBy(F.col("Dest").alias("code"))
           .agg(F.count("TaxiIn").alias("arrivals_timed"), F.avg("TaxiIn").alias("avg_taxi_in")))
    return out.join(inn, "code", "full").select(
        "code", F.coalesce("departures_timed", F.lit(0)).alias("departures_timed"), "avg_taxi_out",
        F.coalesce("arrivals_timed", F.lit(0)).alias("arrivals_timed"), "avg_taxi_in")


DELAY_CAUSE_MINUTES_SQL = """
SELECT printf('%04d%02d', Year, Month) AS month_key, UniqueCarrier, count(*) AS delayed,
       sum(CarrierDelay) AS CarrierDelay, sum(WeatherDelay) AS WeatherDelay, sum(NASDelay) AS NASDelay,
       sum(SecurityDelay) AS SecurityDelay, sum(LateAircraftDelay) AS LateAircraftDelay
FROM flight_records WHERE UniqueCarrier IS NOT NULL AND ArrDelay >= 15 GROUP BY ALL"""

AIRPORT_TAXI_TIMES_SQL = """
WITH o AS (SELECT Origin AS code, count(TaxiOut) AS departures_timed, avg(TaxiOut) AS avg_taxi_out
           FROM flight_records WHERE Origin IS NOT NULL GROUP BY 1),
i AS (SELECT Dest AS code, count(TaxiIn) AS arrivals_timed, avg(TaxiIn) AS avg_taxi_in
      FROM flight_records WHERE Dest IS NOT NULL GROUP BY 1)
SELECT coalesce(o.code, i.code) AS code, coalesce(departures_timed, 0) AS departures_timed, avg_taxi_out,
       coalesce(arrivals_timed, 0) AS arrivals_timed, avg_taxi_in
FROM o FULL JOIN i ON o.code = i.code"""


def carrier_on_time_rate(records: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Per month and carrier: scheduled, cancelled, diverted, flown and on-time flights.

    A flown flight is neither cancelled nor diverted and has an arrival
    delay; it is on time when that delay is under ``late_minutes``.
    ``on_time_rate`` is on-time over flown, null when nothing flew.
    """
    flown = (F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & F.col("ArrDelay").isNotNull()
    counted = (records.filter(F.col("UniqueCarrier").isNotNull())
               .groupBy(F.format_string("%04d%02d", "Year", "Month").alias("month_key"), "UniqueCarrier")
               .agg(F.count(F.lit(1)).alias("scheduled"),
                    F.count(F.when(F.col("Cancelled") == 1, 1)).alias("cancelled"),
                    F.count(F.when(F.col("Diverted") == 1, 1)).alias("diverted"),
                    F.count(F.when(flown, 1)).alias("flown"),
                    F.count(F.when(flown & (F.col("ArrDelay") < late_minutes), 1)).alias("on_time")))
    return counted.withColumn("on_time_rate", F.try_divide(F.col("on_time"), F.col("flown")).cast("double"))


def cancellation_codes(records: DataFrame) -> DataFrame:
    """Per month, carrier and cancellation code: cancelled flights and their share.

    ``share`` is over all of the carrier's scheduled flights that month;
    cancelled records without a code appear with a null code.
    """
    month = F.format_string("%04d%02d", "Year", "Month").alias("month_key")
    per_code = (records.filter(F.col("UniqueCarrier").isNotNull())
                .groupBy(month, "UniqueCarrier", "CancellationCode")
                .agg(F.count(F.lit(1)).alias("records"), F.sum("Cancelled").alias("cancelled")))
    scheduled = Window.partitionBy("month_key", "UniqueCarrier")
    return (per_code.withColumn("scheduled", F.sum("records").over(scheduled))
            .filter(F.col("cancelled") > 0)
            .select("month_key", "UniqueCarrier", "CancellationCode",
                    F.col("cancelled").cast("long").alias("cancelled"),
                    F.col("scheduled").cast("long").alias("scheduled"),
                    (F.col("cancelled") / F.col("scheduled")).cast("double").alias("share")))


CARRIER_ON_TIME_RATE_SQL = """
SELECT *, CASE WHEN flown > 0 THEN on_time / flown END AS on_time_rate FROM (
  SELECT printf('%04d%02d', Year, Month) AS month_key, UniqueCarrier, count(*) AS scheduled,
         count(*) FILTER (WHERE Cancelled = 1) AS cancelled, count(*) FILTER (WHERE Diverted = 1) AS diverted,
         count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL) AS flown,
         count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay < 15) AS on_time
  FROM flight_records WHERE UniqueCarrier IS NOT NULL GROUP BY ALL)"""

CANCELLATION_CODES_SQL = """
WITH s AS (SELECT printf('%04d%02d', Year, Month) AS month_key, UniqueCarrier, count(*) AS scheduled
           FROM flight_records WHERE UniqueCarrier IS NOT NULL GROUP BY ALL),
c AS (SELECT printf('%04d%02d', Year, Month) AS month_key, UniqueCarrier, CancellationCode,
             count(*) AS cancelled
      FROM flight_records WHERE UniqueCarrier IS NOT NULL AND Cancelled = 1 GROUP BY ALL)
SELECT c.month_key, c.UniqueCarrier, c.CancellationCode, c.cancelled, s.scheduled,
       c.cancelled / s.scheduled AS share
FROM c JOIN s ON c.month_key = s.month_key AND c.UniqueCarrier = s.UniqueCarrier"""


def airport_hourly_congestion(records: DataFrame) -> DataFrame:
    """Per origin airport and scheduled departure hour: departures, mean taxi-out and delay.

    The hour is the scheduled departure time's hour (``CRSDepTime`` as
    ``hhmm``, 24 read as 0).  Means skip nulls, so cancelled flights count
    as departures but not in the means.
    """
    hour = F.pmod((F.col("CRSDepTime") / 100).cast("int"), F.lit(24))
    return (records.filter(F.col("Origin").isNotNull() & F.col("CRSDepTime").isNotNull())
            .groupBy(F.col("Origin").alias("code"), hour.alias("dep_hour"))
            .agg(F.count(F.lit(1)).alias("departures"), F.avg("TaxiOut").alias("avg_taxi_out"),
                 F.avg("DepDelay").alias("avg_dep_delay")))


AIRPORT_HOURLY_CONGESTION_SQL = """
SELECT Origin AS code, CAST(((CRSDepTime // 100) % 24 + 24) % 24 AS INT) AS dep_hour, count(*) AS departures,
       avg(TaxiOut) AS avg_taxi_out, avg(DepDelay) AS avg_dep_delay
FROM flight_records WHERE Origin IS NOT NULL AND CRSDepTime IS NOT NULL GROUP BY ALL"""

"""The route report and its parts.

For every directed route (origin, destination) the report ranks the
carriers by number of flights and gives each carrier's mean departure and
arrival delay, its most used aircraft and the route's mean air time.
Every raw record counts: repeats, restatements and cancelled flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import pack_json, route_key, strip_outer, zero_pad
from contrail.operators import join_small, most_frequent, with_seq
from contrail.operators.frequency import top_value_agg

ROUTE = ["Origin", "Dest"]
ROUTE_CARRIER = ["Origin", "Dest", "UniqueCarrier"]

REPORT_COLUMNS = ["route_key", "Origin", "Dest", "rank", "UniqueCarrier",
                  "Avg_delay_dep", "Avg_delay_arr", "N_routes", "TailNum",
                  "N_routes_airplane", "Avg_duration"]

# A rank would collide with the route's summary cell at this qualifier.
SUMMARY_QUALIFIER = "99999"


def routed(records: DataFrame) -> DataFrame:
    """Records with both origin and destination, the input of every route figure."""
    return records.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())


def _mean(total: str, count: str):
    return F.try_divide(F.col(total), F.col(count)).cast("double")


def tail_counts(records: DataFrame) -> DataFrame:
    """Partial sums per route, carrier and tail number.

    One row per ``(Origin, Dest, UniqueCarrier, TailNum)`` with the record
    count and the sum and non-null count of each measure.  The grouping
    merges partially in every task, so a route holding a large share of
    the records is reduced before it is shuffled.  The result is then
    hash-partitioned on the route alone, which every later step of the
    report (carrier totals, route windows) reuses without another shuffle.
    """
    return (routed(records)
            .groupBy("Origin", "Dest", "UniqueCarrier", "TailNum")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum("AirTime").alias("air_sum"), F.count("AirTime").alias("air_n"),
                 F.sum("DepDelay").alias("dep_sum"), F.count("DepDelay").alias("dep_n"),
                 F.sum("ArrDelay").alias("arr_sum"), F.count("ArrDelay").alias("arr_n"))
            .repartition(*ROUTE))


def carrier_totals(tails: DataFrame) -> DataFrame:
    """Per route and carrier (null carrier included): totals and top tail."""
    return (tails.groupBy(*ROUTE_CARRIER)
            .agg(F.sum("n").alias("N_routes"),
                 F.sum("air_sum").alias("air_sum"), F.sum("air_n").alias("air_n"),
                 F.sum("dep_sum").alias("dep_sum"), F.sum("dep_n").alias("dep_n"),
                 F.sum("arr_sum").alias("arr_sum"), F.sum("arr_n").alias("arr_n"),
                 top_value_agg("TailNum", "n").alias("_top")))


def report_from_tails(tails: DataFrame) -> DataFrame:
    """The route report from :func:`tail_counts` output."""
    route = Window.partitionBy(*ROUTE)
    carriers = (carrier_totals(tails)
                .withColumn("Avg_duration", F.try_divide(F.sum("air_sum").over(route),
                                                         F.sum("air_n").over(route)).cast("double"))
                .filter(F.col("UniqueCarrier").isNotNull()))
    ranked = carriers.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*ROUTE).orderBy(
            F.col("N_routes").desc(), F.col("UniqueCarrier").asc())).cast("long"))
    return ranked.select(
        route_key().alias("route_key"), "Origin", "Dest", "rank", "UniqueCarrier",
        _mean("dep_sum", "dep_n").alias("Avg_delay_dep"),
        _mean("arr_sum", "arr_n").alias("Avg_delay_arr"),
        F.col("N_routes").cast("long").alias("N_routes"),
        F.col("_top.v").alias("TailNum"),
        (-F.col("_top.neg")).cast("long").alias("N_routes_airplane"),
        "Avg_duration")


def route_report(records: DataFrame) -> DataFrame:
    """The route report over all records with an origin and a destination.

    One row per route and non-null carrier.  ``rank`` numbers a route's
    carriers from 1 by flights descending, ties to the smaller carrier
    code.  ``TailNum`` is the carrier's most used non-null tail on the
    route (ties to the smaller), with its count.  Means skip nulls and are
    null when nothing is left.  ``Avg_duration`` is the route's mean air
    time over all its records, null carriers included.

    Plan: one partial aggregation shuffled by route, carrier and tail, one
    shuffle of those sums by route, then carrier totals and both route
    windows inside that partitioning.  No join.
    """
    return report_from_tails(tail_counts(records))


def route_avg_duration(records: DataFrame) -> DataFrame:
    """Mean air time per directed route over all its records."""
    return (routed(records).groupBy(*ROUTE)
            .agg(F.avg("AirTime").alias("Avg_duration"))
            .select(route_key().alias("route_key"), "Origin", "Dest", "Avg_duration"))


def carrier_avg_delays(records: DataFrame) -> DataFrame:
    """Mean departure and arrival delay per route and non-null carrier."""
    return (routed(records).filter(F.col("UniqueCarrier").isNotNull())
            .groupBy(*ROUTE_CARRIER)
            .agg(F.avg("DepDelay").alias("Avg_delay_dep"),
                 F.avg("ArrDelay").alias("Avg_delay_arr")))


def carrier_counts(records: DataFrame) -> DataFrame:
    """Flights per route and non-null carrier (``N_routes``)."""
    return (routed(records).filter(F.col("UniqueCarrier").isNotNull())
            .groupBy(*ROUTE_CARRIER).agg(F.count(F.lit(1)).alias("N_routes")))


def carrier_frequency(records: DataFrame) -> DataFrame:
    """Flights per route and carrier, numbered by route then count descending."""
    counts = carrier_counts(records)
    return with_seq(counts, ["Origin", "Dest", F.col("N_routes").desc(), "UniqueCarrier"]).select(
        *ROUTE_CARRIER, "N_routes", "seq")


def rank_carriers(records: DataFrame) -> DataFrame:
    """Each route's carriers numbered 1..n by flights, ties to the smaller code."""
    w = Window.partitionBy(*ROUTE).orderBy(F.col("N_routes").desc(), F.col("UniqueCarrier"))
    return (carrier_counts(records)
            .withColumn("rank", F.row_number().over(w).cast("long")))


def most_used_aircraft(records: DataFrame) -> DataFrame:
    """Most used non-null tail per route and carrier, with its flights."""
    counts = (routed(records)
              .filter(F.col("UniqueCarrier").isNotNull() & F.col("TailNum").isNotNull())
              .groupBy("Origin", "Dest", "UniqueCarrier", "TailNum")
              .agg(F.count(F.lit(1)).alias("n")))
    return most_frequent(counts, ROUTE_CARRIER, "TailNum", "n",
                         out_count="N_routes_airplane")


def model_counts(tails: DataFrame, planes: DataFrame) -> DataFrame:
    """Flights per route, carrier and aircraft model.

    Tail counts are joined to the aircraft list (broadcast when small),
    so the join sees one row per route, carrier and tail rather than one
    per record.
    """
    models = planes.select(F.col("tailnum").alias("TailNum"), "model")
    return (join_small(tails.filter(F.col("UniqueCarrier").isNotNull()), models, "TailNum", "left")
            .groupBy(*ROUTE_CARRIER, "model").agg(F.sum("n").alias("n")))


def most_used_model(records: DataFrame, planes: DataFrame) -> DataFrame:
    """Most used aircraft model per route and non-null carrier.

    Every route and carrier has a row; model and count are null when no
    record of the group has a tail with a known model.
    """
    return most_frequent(model_counts(tail_counts(records), planes), ROUTE_CARRIER,
                         "model", "n", out_count="N_routes_model")


def carrier_names(carriers: DataFrame) -> DataFrame:
    """Carrier code to name, outer whitespace removed from the name."""
    return carriers.select(F.col("code").alias("UniqueCarrier"),
                           strip_outer("description").alias("carrier_name"))


def route_report_named(records: DataFrame, carriers: DataFrame) -> DataFrame:
    """The route report with each carrier's name; the list adds no rows."""
    report = route_report(records)
    return join_small(report, carrier_names(carriers), "UniqueCarrier", "left").select(
        *REPORT_COLUMNS, "carrier_name")


def route_report_full(records: DataFrame, carriers: DataFrame, planes: DataFrame) -> DataFrame:
    """Route report with carrier names and the most used aircraft model.

    The tail counts are computed once and feed both the report and the
    model counts.
    """
    tails = tail_counts(records)
    report = report_from_tails(tails)
    models = most_frequent(model_counts(tails, planes), ROUTE_CARRIER, "model", "n",
                           out_count="N_routes_model")
    named = join_small(report, carrier_names(carriers), "UniqueCarrier", "left")
    return named.join(models, ROUTE_CARRIER, "left").select(
        *REPORT_COLUMNS, "carrier_name", "model", "N_routes_model")


def route_report_for_month(records: DataFrame, month: str) -> DataFrame:
    """The route report over the records of one month ``YYYYMM``."""
    if len(month) != 6 or not month.isdigit():
        raise ValueError(f"month must be YYYYMM, got {month!r}")
    year, mon = int(month[:4]), int(month[4:])
    return route_report(records.filter((F.col("Year") == year) & (F.col("Month") == mon)))


def carrier_route_share(records: DataFrame) -> DataFrame:
    """Each carrier's share of its route's flights (non-null carriers only)."""
    route = Window.partitionBy(*ROUTE)
    counts = carrier_counts(records).repartition(*ROUTE)
    return (counts.withColumn("route_flights", F.sum("N_routes").over(route))
            .withColumn("share", (F.col("N_routes") / F.col("route_flights")).cast("double"))
            .select(*ROUTE_CARRIER, "N_routes", "route_flights", "share"))


def attach_route_duration(carriers: DataFrame, durations: DataFrame) -> DataFrame:
    """Put each route's mean duration on its carrier rows (many to one)."""
    return carriers.join(durations.select("Origin", "Dest", "Avg_duration"), ROUTE, "left")


def attach_carrier_stats(carriers: DataFrame, counts: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add flights and top aircraft per route and carrier; carriers without a
    known aircraft keep their row with null aircraft figures."""
    return (carriers.join(counts, ROUTE_CARRIER, "left")
            .join(aircraft, ROUTE_CARRIER, "left"))


def route_report_joined(records: DataFrame) -> DataFrame:
    """The route report as four aggregates joined together.

    It gives the same rows as :func:`route_report`, which computes them
    in one pass without joins; this form serves as a cross-check.
    """
    joined = attach_carrier_stats(
        attach_route_duration(carrier_avg_delays(records), route_avg_duration(records)),
        carrier_counts(records), most_used_aircraft(records))
    w = Window.partitionBy(*ROUTE).orderBy(F.col("N_routes").desc(), F.col("UniqueCarrier"))
    return joined.withColumn("rank", F.row_number().over(w).cast("long")).select(
        route_key().alias("route_key"), "Origin", "Dest", "rank", "UniqueCarrier", "Avg_delay_dep",
        "Avg_delay_arr", "N_routes", "TailNum", "N_routes_airplane", "Avg_duration")


def get_route(report: DataFrame, origin: str, dest: str) -> DataFrame:
    """The report rows of one directed route, by rank.

    The route filter is pushed below the report's aggregations to the
    scan, so only that route's records are read.
    """
    return (report.filter((F.col("Origin") == origin) & (F.col("Dest") == dest))
            .orderBy("rank"))


def busiest(report: DataFrame) -> tuple[str, str]:
    """The route with the most flights in a report, ties to the smaller codes; two empty codes if there is none."""
    row = (report.groupBy(*ROUTE).agg(F.sum("N_routes").alias("n")).orderBy(F.col("n").desc(), *ROUTE).first())
    return (row.Origin, row.Dest) if row else ("", "")


def airport_route_summary(report: DataFrame, origin: str) -> DataFrame:
    """Every destination served from ``origin`` with flights, carriers and top carrier."""
    return (report.filter(F.col("Origin") == origin)
            .groupBy("Origin", "Dest")
            .agg(F.first("Avg_duration").alias("Avg_duration"),
                 F.sum("N_routes").cast("long").alias("flights"),
                 F.count(F.lit(1)).alias("carriers"),
                 F.min(F.when(F.col("rank") == 1, F.col("UniqueCarrier"))).alias("top_carrier")))


def route_cells(report: DataFrame) -> DataFrame:
    """The routes table in cell form, family ``C``.

    Per report row a cell at the zero-padded rank holding the carrier's
    figures as JSON; per route one summary cell ``99999`` with the mean
    duration.  A rank reaching 99999 fails the job rather than overwrite
    the summary cell.
    """
    guarded_rank = F.when(F.col("rank") >= int(SUMMARY_QUALIFIER),
                          F.raise_error(F.lit("route rank reaches the summary qualifier 99999"))
                          ).otherwise(F.col("rank"))
    ranked = report.select(
        F.col("route_key").alias("row_key"), F.lit("C").alias("family"),
        zero_pad(guarded_rank).alias("qualifier"),
        pack_json("UniqueCarrier", ("AvgDelayDep", "Avg_delay_dep"),
                  ("AvgDelayArr", "Avg_delay_arr"), ("Nroutes", "N_routes"),
                  "TailNum", ("NroutesAirplane", "N_routes_airplane")).alias("value"))
    summary = (report.filter(F.col("rank") == 1).select(
        F.col("route_key").alias("row_key"), F.lit("C").alias("family"),
        F.lit(SUMMARY_QUALIFIER).alias("qualifier"),
        pack_json(("Route_avg_duration", "Avg_duration")).alias("value")))
    return ranked.unionByName(summary)


# Expected-result SQL (DuckDB, over the source tables as views) used to test the
# route jobs: the report built the plain way, four aggregates then joins.
_ROUTED_SQL = "routed AS (SELECT * FROM flight_records WHERE Origin IS NOT NULL AND Dest IS NOT NULL)"

_TOP_TAIL_SQL = """
tails AS (SELECT Origin, Dest, UniqueCarrier, TailNum, count(*) AS n FROM routed
          WHERE UniqueCarrier IS NOT NULL AND TailNum IS NOT NULL GROUP BY ALL),
top_tail AS (SELECT Origin, Dest, UniqueCarrier, TailNum, n AS N_routes_airplane FROM (
    SELECT *, row_number() OVER (PARTITION BY Origin, Dest, UniqueCarrier
                                 ORDER BY n DESC, TailNum) AS rn FROM tails) WHERE rn = 1)"""


def _report_sql(source: str = "flight_records", extra: str = "") -> str:
    return f"""
WITH routed AS (SELECT * FROM {source} WHERE Origin IS NOT NULL AND Dest IS NOT NULL {extra}),
duration AS (SELECT Origin, Dest, avg(AirTime) AS Avg_duration FROM routed GROUP BY ALL),
carriers AS (SELECT Origin, Dest, UniqueCarrier, count(*) AS N_routes,
                    avg(DepDelay) AS Avg_delay_dep, avg(ArrDelay) AS Avg_delay_arr
             FROM routed WHERE UniqueCarrier IS NOT NULL GROUP BY ALL),
{_TOP_TAIL_SQL}
SELECT c.Origin || c.Dest AS route_key, c.Origin, c.Dest,
       row_number() OVER (PARTITION BY c.Origin, c.Dest ORDER BY c.N_routes DESC, c.UniqueCarrier) AS rank,
       c.UniqueCarrier, c.Avg_delay_dep, c.Avg_delay_arr, c.N_routes,
       t.TailNum, t.N_routes_airplane, d.Avg_duration
FROM carriers c JOIN duration d ON c.Origin = d.Origin AND c.Dest = d.Dest
LEFT JOIN top_tail t ON c.Origin = t.Origin AND c.Dest = t.Dest AND c.UniqueCarrier = t.UniqueCarrier"""


ROUTE_REPORT_SQL = _report_sql()

ROUTE_REPORT_FOR_DECEMBER_2021_SQL = _report_sql(extra="AND Year = 2021 AND Month = 12")

ROUTE_AVG_DURATION_SQL = """
SELECT Origin || Dest AS route_key, Origin, Dest, avg(AirTime) AS Avg_duration
FROM flight_records WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY ALL"""

CARRIER_AVG_DELAYS_SQL = """
SELECT Origin, Dest, UniqueCarrier, avg(DepDelay) AS Avg_delay_dep, avg(ArrDelay) AS Avg_delay_arr
FROM flight_records
WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY ALL"""

CARRIER_FREQUENCY_SQL = """
SELECT *, row_number() OVER (ORDER BY Origin, Dest, N_routes DESC, UniqueCarrier) AS seq FROM (
  SELECT Origin, Dest, UniqueCarrier, count(*) AS N_routes FROM flight_records
  WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY ALL)"""

RANK_CARRIERS_SQL = """
SELECT *, row_number() OVER (PARTITION BY Origin, Dest ORDER BY N_routes DESC, UniqueCarrier) AS rank
FROM (SELECT Origin, Dest, UniqueCarrier, count(*) AS N_routes FROM flight_records
      WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY ALL)"""

MOST_USED_AIRCRAFT_SQL = f"""
WITH {_ROUTED_SQL}, {_TOP_TAIL_SQL}
SELECT * FROM top_tail"""

MOST_USED_MODEL_SQL = """
WITH routed AS (SELECT r.Origin, r.Dest, r.UniqueCarrier, p.model FROM flight_records r
                LEFT JOIN plane_data p ON r.TailNum = p.tailnum
                WHERE r.Origin IS NOT NULL AND r.Dest IS NOT NULL AND r.UniqueCarrier IS NOT NULL),
groups AS (SELECT DISTINCT Origin, Dest, UniqueCarrier FROM routed),
models AS (SELECT Origin, Dest, UniqueCarrier, model, count(*) AS n FROM routed
           WHERE model IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Origin, Dest, UniqueCarrier
                                                   ORDER BY n DESC, model) AS rn FROM models) WHERE rn = 1)
SELECT g.Origin, g.Dest, g.UniqueCarrier, t.model, t.n AS N_routes_model
FROM groups g LEFT JOIN top t
  ON g.Origin = t.Origin AND g.Dest = t.Dest AND g.UniqueCarrier = t.UniqueCarrier"""

ROUTE_REPORT_NAMED_SQL = f"""
WITH report AS ({ROUTE_REPORT_SQL})
SELECT report.*, trim(c.description, ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS carrier_name
FROM report LEFT JOIN carriers c ON report.UniqueCarrier = c.code"""

ROUTE_REPORT_FULL_SQL = f"""
WITH named AS ({ROUTE_REPORT_NAMED_SQL}), models AS ({MOST_USED_MODEL_SQL})
SELECT named.*, m.model, m.N_routes_model FROM named LEFT JOIN models m
  ON named.Origin = m.Origin AND named.Dest = m.Dest AND named.UniqueCarrier = m.UniqueCarrier"""

ROUTE_REPORT_DEDUPLICATED_SQL = _report_sql("""(
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY Year, Month, DayofMonth, UniqueCarrier, FlightNum, Origin, Dest
      ORDER BY src_seq DESC) AS keep_rn FROM flight_records
    WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL) WHERE keep_rn = 1)""")

CARRIER_ROUTE_SHARE_SQL = """
SELECT Origin, Dest, UniqueCarrier, N_routes, sum(N_routes) OVER (PARTITION BY Origin, Dest) AS route_flights,
       N_routes / sum(N_routes) OVER (PARTITION BY Origin, Dest) AS share
FROM (SELECT Origin, Dest, UniqueCarrier, count(*) AS N_routes FROM flight_records
      WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND UniqueCarrier IS NOT NULL GROUP BY ALL)"""

_BUSIEST_ROUTE_SQL = """(SELECT Origin, Dest FROM flight_records WHERE Origin IS NOT NULL AND Dest IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, Origin, Dest LIMIT 1)"""

GET_BUSIEST_ROUTE_SQL = f"""
WITH report AS ({ROUTE_REPORT_SQL})
SELECT report.* FROM report JOIN {_BUSIEST_ROUTE_SQL} b ON report.Origin = b.Origin AND report.Dest = b.Dest"""

_BUSIEST_ORIGIN_SQL = """(SELECT Origin FROM flight_records WHERE Origin IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, Origin LIMIT 1)"""

BUSIEST_AIRPORT_ROUTE_SUMMARY_SQL = f"""
WITH report AS ({ROUTE_REPORT_SQL})
SELECT Origin, Dest, any_value(Avg_duration) AS Avg_duration, sum(N_routes) AS flights,
       count(*) AS carriers, min(CASE WHEN rank = 1 THEN UniqueCarrier END) AS top_carrier
FROM report WHERE Origin = {_BUSIEST_ORIGIN_SQL} GROUP BY ALL"""


def _cells_sql(report: str) -> str:
    return f"""
WITH report AS ({report}),
cells AS (
  SELECT route_key AS row_key, 'C' AS family, lpad(CAST(rank AS VARCHAR), 5, '0') AS qualifier,
         json_object('UniqueCarrier', UniqueCarrier, 'AvgDelayDep', Avg_delay_dep,
                     'AvgDelayArr', Avg_delay_arr, 'Nroutes', N_routes, 'TailNum', TailNum,
                     'NroutesAirplane', N_routes_airplane)::VARCHAR AS value FROM report
  UNION ALL
  SELECT DISTINCT route_key, 'C', '99999', json_object('Route_avg_duration', Avg_duration)::VARCHAR
  FROM report)
SELECT *, row_number() OVER (ORDER BY row_key, qualifier) AS seq FROM cells"""


LOAD_ROUTES_SQL = _cells_sql(ROUTE_REPORT_SQL)

BUSIEST_ROUTE_CELLS_SQL = f"""
SELECT row_key, family, qualifier, value, row_number() OVER (ORDER BY qualifier) AS seq
FROM ({LOAD_ROUTES_SQL}) WHERE row_key = (SELECT Origin || Dest FROM {_BUSIEST_ROUTE_SQL})"""


def route_delay_trend(records: DataFrame) -> DataFrame:
    """Per route and month: flights, mean arrival delay and its change over a year.

    Months are aggregated first (one row per route and month, merged
    partially per task); the year-earlier month is then joined on that
    small table.  ``change`` is null when the route has no delays in the
    same month of the year before.
    """
    monthly = (routed(records)
               .groupBy("Origin", "Dest", "Year", "Month")
               .agg(F.count(F.lit(1)).alias("flights"), F.avg("ArrDelay").alias("Avg_delay_arr")))
    earlier = monthly.select("Origin", "Dest", (F.col("Year") + 1).alias("Year"), "Month",
                             F.col("Avg_delay_arr").alias("_prev"))
    return (monthly.join(earlier, ["Origin", "Dest", "Year", "Month"], "left")
            .select(route_key().alias("route_key"), "Origin", "Dest",
                    F.format_string("%04d%02d", "Year", "Month").alias("month_key"), "flights",
                    "Avg_delay_arr", (F.col("Avg_delay_arr") - F.col("_prev")).alias("change")))


ROUTE_DELAY_TREND_SQL = """
WITH m AS (SELECT Origin, Dest, Year, Month, count(*) AS flights, avg(ArrDelay) AS Avg_delay_arr
           FROM flight_records WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY ALL)
SELECT m.Origin || m.Dest AS route_key, m.Origin, m.Dest, printf('%04d%02d', m.Year, m.Month) AS month_key,
       m.flights, m.Avg_delay_arr, m.Avg_delay_arr - p.Avg_delay_arr AS change
FROM m LEFT JOIN m p ON p.Origin = m.Origin AND p.Dest = m.Dest AND p.Year = m.Year - 1 AND p.Month = m.Month"""

"""Ready-to-run jobs: each takes a Spark session and a folder of source tables.

A job reads the airline sources in ``source_dir`` (Parquet tables named
``flight_records``, ``flight_amendments``, ``airport_lines``,
``airport_patches``, ``carriers`` and ``plane_data``), or the tables loaded
from them, and returns its result as a DataFrame.  Loads store their
tables below the session's shared folder (``spark.checkpoint.dir``).
Optional arguments are the job's parameters; their defaults are derived
from the data where a fixed value would not fit every source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import latest, with_seq
from contrail.operators.key_search import smallest_keys
from contrail.plans import airports as ap
from contrail.plans import amendments as am
from contrail.plans import approx as apx
from contrail.plans import audits as au
from contrail.plans import drift
from contrail.plans import flights as fl
from contrail.plans import journeys
from contrail.plans import loads
from contrail.plans import models as md
from contrail.plans import network as nw
from contrail.plans import operations as op
from contrail.plans import publish as pb
from contrail.plans import repairs
from contrail.plans import resume as rs
from contrail.plans import routes as rt
from contrail.plans import waits
from contrail.plans.store import store_for
from contrail.session import fresh_dir
from contrail.tables import flights as stored_flights
from contrail.tables import history
from contrail.tables import routes as stored_routes
from contrail.tables import sketches
from contrail.tables.versions import version_number

# ---------------------------------------------------------------- routes


def route_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every route's carriers ranked by flights, with delays, top tail and mean duration."""
    return rt.route_report(store_for(spark, source_dir).records())


def route_avg_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean air time per directed route."""
    return rt.route_avg_duration(store_for(spark, source_dir).records())


def carrier_avg_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean departure and arrival delay per route and carrier."""
    return rt.carrier_avg_delays(store_for(spark, source_dir).records())


def carrier_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights per route and carrier, numbered by route then count descending."""
    return rt.carrier_frequency(store_for(spark, source_dir).records())


def most_used_aircraft(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most used tail number per route and carrier."""
    return rt.most_used_aircraft(store_for(spark, source_dir).records())


def rank_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers of each route numbered 1..n by flights."""
    return rt.rank_carriers(store_for(spark, source_dir).records())


def route_report_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """The route report with airline names."""
    s = store_for(spark, source_dir)
    return rt.route_report_named(s.records(), s.carriers())


def most_used_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most used aircraft model per route and carrier."""
    s = store_for(spark, source_dir)
    return rt.most_used_model(s.records(), s.planes())


def route_report_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """The route report with airline names and most used aircraft models."""
    s = store_for(spark, source_dir)
    return rt.route_report_full(s.records(), s.carriers(), s.planes())


def route_report_for_month(spark: SparkSession, source_dir: str,
                           month: str = "202112") -> DataFrame:
    """The route report over one month's flights."""
    return rt.route_report_for_month(store_for(spark, source_dir).records(), month)


def route_report_deduplicated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The route report over the latest record of each flight key."""
    records = store_for(spark, source_dir).records()
    keyed = records.filter(F.col("UniqueCarrier").isNotNull() & F.col("Origin").isNotNull()
                           & F.col("Dest").isNotNull())
    kept = latest(keyed, list(au.FLIGHT_KEY), ["src_seq"])
    return rt.route_report(kept)


def carrier_route_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each carrier's share of the flights on its routes."""
    return rt.carrier_route_share(store_for(spark, source_dir).records())


def get_route(spark: SparkSession, source_dir: str, origin: str | None = None,
              dest: str | None = None, table: str | None = None) -> DataFrame:
    """One route's ranked carriers; default the route with the most records.

    They come from the published routes table named ``table``, or else from the sources.
    """
    if table:
        return rt.get_route(spark.table(table), *((origin, dest) if origin and dest else rt.busiest(spark.table(table))))
    records = store_for(spark, source_dir).records()
    if origin is None or dest is None:
        origin, dest = au.busiest_route(records) or ("", "")
    return rt.get_route(rt.route_report(records), origin, dest)


def airport_route_summary(spark: SparkSession, source_dir: str,
                          origin: str | None = None) -> DataFrame:
    """Destinations served from one airport; default the busiest origin."""
    records = store_for(spark, source_dir).records()
    if origin is None:
        origin = au.busiest_origin(records) or ""
    return rt.airport_route_summary(rt.route_report(records), origin)


def load_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The routes table in cell form, numbered in key order."""
    return with_seq(store_for(spark, source_dir).route_cells(), ["row_key", "qualifier"])


def routes_cell_lookup(spark: SparkSession, source_dir: str,
                       route_key: str | None = None) -> DataFrame:
    """One route's cells in qualifier order; default the route with the most records."""
    records = store_for(spark, source_dir).records()
    if route_key is None:
        o, d = au.busiest_route(records) or ("", "")
        route_key = o + d
    wanted = records.filter(F.concat("Origin", "Dest") == route_key)
    return with_seq(rt.route_cells(rt.route_report(wanted)), ["row_key", "qualifier"])

# ---------------------------------------------------------------- flights


def load_flights_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored flights-by-day table."""
    return store_for(spark, source_dir).stored_flights()


def load_flights_tall(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored draft-layout flights table, one row per flight key."""
    return store_for(spark, source_dir).flights_tall()


def flights_by_day(spark: SparkSession, source_dir: str, day: str | None = None,
                   table: str | None = None) -> DataFrame:
    """All flights of one day; default the day with the most flights.

    They come from the published flights table named ``table``, or else from
    the day's source records.
    """
    records = store_for(spark, source_dir).records()
    if day is None:
        day = fl.busiest_day(records) or ""
    flights = spark.table(table) if table else fl.latest_flights(fl.records_of_day(records, day))
    return fl.flights_by_day(flights, day)


def flights_by_month(spark: SparkSession, source_dir: str, month: str = "202112",
                     table: str | None = None) -> DataFrame:
    """All flights of one month, from a published table or from the month's source records."""
    if table:
        return fl.flights_by_month(spark.table(table), month)
    records = fl.records_of_month(store_for(spark, source_dir).records(), month)
    return fl.flights_by_month(fl.latest_flights(records), month)


def scan_limit(spark: SparkSession, source_dir: str, n: int = 1, table: str | None = None) -> DataFrame:
    """Every flight of the first ``n`` days in key order, from a published table or the sources."""
    if table:
        return fl.first_stored_days(spark.table(table), n)
    return fl.first_days(store_for(spark, source_dir).records(), n)


def airport_departures_by_day(spark: SparkSession, source_dir: str, origin: str | None = None,
                              day: str | None = None) -> DataFrame:
    """Departures from one airport on one day."""
    records = store_for(spark, source_dir).records()
    if origin is None:
        origin = au.busiest_origin(records) or ""
    if day is None:
        day = fl.busiest_day(records) or ""
    return fl.departures_by_day(fl.latest_flights(fl.records_of_day(records, day)), origin, day)


def flights_cell_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flights table as JSON cells."""
    return fl.flight_cells(store_for(spark, source_dir).flights())


def day_flight_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide day rows: a map of each day's flights."""
    keyed = fl.keyed_records(store_for(spark, source_dir).records())
    return fl.day_rows(fl.last_written(keyed, fl.COLUMNS, together=["day_key"]))


def trial_load_sample(spark: SparkSession, source_dir: str, n: int = 10_000) -> DataFrame:
    """Flights-by-day rows built from the first ``n`` records of each file."""
    records = store_for(spark, source_dir).records()
    return fl.latest_flights(fl.first_records_per_file(records, n))

# ---------------------------------------------------------------- airports


def load_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored airports table."""
    return store_for(spark, source_dir).stored_airports()


def get_airport(spark: SparkSession, source_dir: str, code: str | None = None,
                table: str | None = None) -> DataFrame:
    """One airport by code, from a published table or the sources; default the smallest code."""
    airports = spark.table(table) if table else store_for(spark, source_dir).airports()
    return ap.get_airport(airports, code if code is not None else (ap.smallest_code(airports) or ""))


def get_airport_columns(spark: SparkSession, source_dir: str, code: str | None = None,
                        attributes: Sequence[str] = ("city", "lat", "long"), table: str | None = None) -> DataFrame:
    """Chosen attributes of one airport, from a published table or the sources."""
    airports = spark.table(table) if table else store_for(spark, source_dir).airports()
    code = code if code is not None else (ap.smallest_code(airports) or "")
    return ap.get_airport_columns(airports, code, list(attributes))


def malformed_airport_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Airport lines whose field count is not seven, with repair status."""
    s = store_for(spark, source_dir)
    return ap.malformed_lines(s.airport_lines(), s.airport_patches())


def airport_lines_by_number(spark: SparkSession, source_dir: str,
                            lines: Sequence[int] | None = None) -> DataFrame:
    """Raw airport lines by number; default every malformed line."""
    s = store_for(spark, source_dir)
    wanted = lines if lines is not None else ap.malformed_lines(s.airport_lines(), s.airport_patches())
    return ap.lines_by_number(s.airport_lines(), wanted)


def regex_drilldown(spark: SparkSession, source_dir: str,
                    pattern: str = ",.*,.*,.*,.*,.*,.*,") -> DataFrame:
    """Raw airport lines matching a pattern (default: seven or more commas)."""
    return ap.lines_matching(store_for(spark, source_dir).airport_lines(), pattern)


def airports_cell_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airports table as text cells."""
    return ap.airport_cells(store_for(spark, source_dir).airports())

# ---------------------------------------------------------------- audits


def daily_flight_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: records, loaded flights, set aside and collapsed."""
    return au.daily_flight_counts(store_for(spark, source_dir).records())


def duplicate_keys(spark: SparkSession, source_dir: str,
                   key: Sequence[str] = ("Year", "Month", "DayofMonth", "FlightNum")) -> DataFrame:
    """Values of a candidate key held by more than one record."""
    return au.candidate_key_repeats(store_for(spark, source_dir).records(), key)


def distinct_key_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct days, routes and flight keys."""
    return au.distinct_keys(store_for(spark, source_dir).records())


def restated_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights recorded more than once with different values."""
    return au.restated_flights(store_for(spark, source_dir).records())


def repeated_flight_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical records."""
    return au.repeated_records(store_for(spark, source_dir).records())


def late_filed_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records filed in a later year's file."""
    return au.late_filed(store_for(spark, source_dir).records())


def quarantine_flights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored quarantine table: records that cannot be keyed."""
    return store_for(spark, source_dir).read("quarantine").select(
        "src_seq", "src_file", "src_line", "reason")


def unknown_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight airport codes missing from the airports table."""
    s = store_for(spark, source_dir)
    return au.unknown_airport_codes(s.records(), s.airports())


def unknown_carriers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight carrier codes missing from the carrier list."""
    s = store_for(spark, source_dir)
    return au.unknown_carriers(s.records(), s.carriers())


def unknown_tails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight tail numbers missing from the aircraft list."""
    s = store_for(spark, source_dir)
    return au.unknown_tails(s.records(), s.planes())


def flight_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day and flight id strings built from different components."""
    return au.flight_key_collisions(store_for(spark, source_dir).records())


def count_matching(spark: SparkSession, source_dir: str, year: int | None = None,
                   month: int | None = None, day: int | None = None,
                   flightnum: int | None = None) -> DataFrame:
    """Records on a date (and flight number); default the busiest date."""
    records = store_for(spark, source_dir).records()
    if year is None or month is None or day is None:
        year, month, day = au.busiest_date(records) or (0, 0, 0)
    return au.count_matching(records, year, month, day, flightnum)


def reconcile_counts(spark: SparkSession, source_dir: str, namespace: str | None = None) -> DataFrame:
    """Loaded row keys of each table against the source's counts.

    With ``namespace``, the tables published there are counted as they are; without, the
    tables are loaded first.
    """
    s = store_for(spark, source_dir)
    if namespace:
        airports, flights, routes = (spark.table(f"{namespace}.{t}") for t in ("airports", "flights", "routes"))
        return au.reconcile(s.airport_lines(), airports, s.records(), flights,
                            routes.select(F.col("route_key").alias("row_key")))
    return au.reconcile(s.airport_lines(), s.stored_airports(), s.records(), s.stored_flights(), s.route_cells())

# ---------------------------------------------------------------- network


def reachable_airports(spark: SparkSession, source_dir: str, origin: str | None = None) -> DataFrame:
    """Airports reachable from one airport; default the busiest origin."""
    records = store_for(spark, source_dir).records()
    if origin is None:
        origin = au.busiest_origin(records) or ""
    return nw.reachable_airports(records, origin)


def route_min_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest legs between every ordered pair of airports."""
    return nw.route_min_stops(store_for(spark, source_dir).records())


def airport_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """PageRank of the airports, weighted by flights."""
    return nw.airport_rank(store_for(spark, source_dir).records())


def airport_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected parts of the route network, ignoring direction."""
    return nw.airport_components(store_for(spark, source_dir).records())


def quickest_journeys(spark: SparkSession, source_dir: str, day: str | None = None,
                      change_minutes: int = journeys.CHANGE_MINUTES) -> DataFrame:
    """The quickest journey of one day between all pairs of airports; default the day with the most flights."""
    records = store_for(spark, source_dir).records()
    if day is None:
        day = fl.busiest_day(records) or ""
    return journeys.quickest_journeys(records, day, change_minutes)

# ---------------------------------------------------------------- approximations


def approx_distinct_flights_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct flights per day."""
    return apx.approx_distinct_flights_per_day(store_for(spark, source_dir).records())


def approx_route_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per route."""
    return apx.approx_route_delay_quantiles(store_for(spark, source_dir).records())


def approx_top_tails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aircraft flying at least 0.5% of the flights with a known tail."""
    return apx.heavy_tails(store_for(spark, source_dir).records())


def sampled_route_duration(spark: SparkSession, source_dir: str, rate: float = 0.1) -> DataFrame:
    """Route mean air time estimated from a sample, for routes of 10,000+ flights."""
    return apx.sampled_route_duration(store_for(spark, source_dir).records(), rate)


def approx_carrier_distinct_tails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct aircraft per carrier."""
    return apx.approx_carrier_distinct_tails(store_for(spark, source_dir).records())

# ---------------------------------------------------------------- models


def arr_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out flights with their predicted arrival delay."""
    return md.arr_delay_model(store_for(spark, source_dir).records())


def cancellation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out flights with their predicted probability of cancellation."""
    return md.cancellation_model(store_for(spark, source_dir).records())


def route_delay_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes grouped by delay profile."""
    return md.route_delay_clusters(store_for(spark, source_dir).records())

# ---------------------------------------------------------------- table maintenance


def upsert_flight_amendments(spark: SparkSession, source_dir: str,
                             table: str = "airline_amended.flights") -> DataFrame:
    """The flights table with the amendments merged in.

    The table is loaded first.  The merge writes the amended months only and then
    makes them current in one step.
    """
    s = store_for(spark, source_dir)
    stored_flights.create(spark, table, s.records())
    stored_flights.merge(spark, table, s.amendments())
    return spark.table(table).select(*am.COLUMNS)


def add_yearly_files(spark: SparkSession, source_dir: str, stored: str = "2021",
                     namespace: str = "airline_years") -> DataFrame:
    """Add yearly files to the flights and routes tables that hold earlier ones.

    The files whose names start with ``stored`` are loaded first.  All others are then
    added: their months are merged into the stored flights, and their sums to the stored
    routes.  Returns the flights, each kept, replaced or added.
    """
    records = store_for(spark, source_dir).records()
    flights, routes = f"{namespace}.flights", f"{namespace}.route_sums"
    first = records.filter(F.col("src_file").startswith(stored))
    stored_flights.create(spark, flights, first)
    stored_routes.add_files(spark, routes, first, keep=False)
    loaded = version_number(spark, flights)
    stored_flights.merge(spark, flights, stored_routes.new_files(spark, routes, records))
    stored_routes.add_files(spark, routes, records)
    return stored_flights.changes(spark, flights, loaded)


def publish_tables(spark: SparkSession, source_dir: str, namespace: str = "airline") -> DataFrame:
    """Rebuild airports, flights and routes in a namespace and list its tables.

    The loads write straight into a new version folder of the namespace;
    each table is then dropped and created again over its folder.
    """
    s = store_for(spark, source_dir)
    folder = pb.version_folder(spark, namespace)
    paths = loads.load_airports(s.airport_lines(), s.airport_patches(), folder)
    paths.update(loads.load_flights(s.records(), folder))
    paths["routes"] = f"{folder}/routes"
    loads.write_route_report(rt.route_report(s.records()), paths["routes"])
    pb.register(spark, namespace, "airports", paths["airports"], ap.read_airports(
        spark, paths["airports"]).schema)
    pb.register(spark, namespace, "flights", paths["flights"],
                fl.read_flights(spark, paths["flights"]).schema, ["month_key"])
    pb.register(spark, namespace, "routes", paths["routes"],
                spark.read.parquet(paths["routes"]).schema)
    return pb.list_tables(spark, namespace)


def reload_routes(spark: SparkSession, source_dir: str, namespace: str = "airline_reload") -> DataFrame:
    """Load the routes table from the first year's files, then reload it from all."""
    records = store_for(spark, source_dir).records()
    first_year = records.filter(F.col("src_file").startswith("2021"))
    for part in (first_year, records):
        pb.publish(spark, rt.route_cells(rt.route_report(part)), namespace, "route_cells",
                   sort_by=["row_key", "qualifier"])
    return with_seq(spark.table(f"{namespace}.route_cells"), ["row_key", "qualifier"])


def resume_flights_load(spark: SparkSession, source_dir: str, batch_lines: int = 10_000,
                        stop_after: int = 2) -> DataFrame:
    """A flights load interrupted after ``stop_after`` batches and then resumed."""
    records = store_for(spark, source_dir).records()
    folder = fresh_dir(spark, "resumable-load")
    try:
        rs.load(records, folder, batch_lines, stop_after=stop_after)
    except rs.LoadStopped:
        pass
    return rs.load(records, folder, batch_lines)


def monthly_carrier_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and carrier: flights and mean delays."""
    return au.monthly_carrier_delays(store_for(spark, source_dir).records())


def airport_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport: departures, arrivals, routes, carriers and name."""
    s = store_for(spark, source_dir)
    return au.airport_traffic(s.records(), s.airports())


def arr_delay_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records with an arrival delay far above their route and carrier's usual."""
    return au.arr_delay_outliers(store_for(spark, source_dir).records())


def delay_cause_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and month: delayed flights and delay minutes by cause."""
    return au.delay_cause_minutes(store_for(spark, source_dir).records())


def airport_taxi_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport: mean taxi-out and taxi-in times."""
    return au.airport_taxi_times(store_for(spark, source_dir).records())


def carrier_on_time_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and carrier: on-time share of flown flights."""
    return au.carrier_on_time_rate(store_for(spark, source_dir).records())


def cancellation_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, carrier and reason code: cancelled flights and their share."""
    return au.cancellation_codes(store_for(spark, source_dir).records())


def route_delay_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route and month: mean arrival delay and its change over a year."""
    return rt.route_delay_trend(store_for(spark, source_dir).records())


def aircraft_rotations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each aircraft's legs of a day in order, with ground time and continuity."""
    return fl.aircraft_rotations(store_for(spark, source_dir).flights())


def aircraft_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per aircraft and month: days flown, legs, block minutes and continuity."""
    return fl.aircraft_utilisation(store_for(spark, source_dir).flights())


def airport_hourly_congestion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport and scheduled hour: departures, mean taxi-out and departure delay."""
    return au.airport_hourly_congestion(store_for(spark, source_dir).records())

# ---------------------------------------------------------------- operations


def route_on_time_ranking(spark: SparkSession, source_dir: str, min_flown: int = 10) -> DataFrame:
    """Per route and month: carriers ranked by on-time rate."""
    return op.route_on_time_ranking(store_for(spark, source_dir).records(), min_flown)


def delay_by_aircraft_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flights, cancellations and mean delays by aircraft age."""
    s = store_for(spark, source_dir)
    return op.delay_by_aircraft_age(s.records(), s.planes())


def tail_swaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier and day: flights flown by another aircraft than planned.

    The flights are written first, split by ``swapped``, so the swapped ones can
    be read with both tail numbers; the rates are counted from what was written.
    """
    s = store_for(spark, source_dir)
    path = fresh_dir(spark, "tail-swaps")
    flown = op.planned_and_flown(s.records(), s.aircraft_plan())
    flown.write.partitionBy("swapped").parquet(path)
    return op.tail_swap_rates(spark.read.schema(flown.schema).parquet(path))


def amendment_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per amended route and carrier: mean delay and duration before and after."""
    s = store_for(spark, source_dir)
    return op.amendment_impact(s.records(), s.amendments())


def reconstructed_timetable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scheduled times of every flight number and the periods they held."""
    return op.reconstructed_timetable(store_for(spark, source_dir).records())


def delay_cascades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chains of late flights of one aircraft and day."""
    return op.delay_cascades(store_for(spark, source_dir).records())


def missed_connections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per airport, carrier and month: scheduled connections and those that broke."""
    return op.missed_connections(store_for(spark, source_dir).records())


def published_day_board(spark: SparkSession, source_dir: str, day: str | None = None,
                        namespace: str = "airline_board") -> DataFrame:
    """Publish the tables, then answer one day's board from a session that did not build them."""
    publish_tables(spark, source_dir, namespace)
    return pb.day_board(spark.newSession(), namespace, day)


def published_route_board(spark: SparkSession, source_dir: str, origin: str | None = None, dest: str | None = None,
                          namespace: str = "airline_route_board") -> DataFrame:
    """Publish the tables, then look up a route and its way back from a session that did not build them."""
    publish_tables(spark, source_dir, namespace)
    return pb.route_board(spark.newSession(), namespace, origin, dest)


def carrier_delay_vs_rivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per carrier: mean arrival delay, and its distance from the rivals' on the same routes and months."""
    return waits.carrier_delay_vs_rivals(store_for(spark, source_dir).records())


def cancelled_flight_waits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cancelled flight with the next flown one on its route and the wait for it."""
    return waits.cancelled_flight_waits(store_for(spark, source_dir).records())

# ---------------------------------------------------------------- new deliveries


def propose_airport_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The likeliest reading of every malformed line of the airports file."""
    s = store_for(spark, source_dir)
    return repairs.propose_airport_repairs(s.airport_lines(), s.airport_patches())


def yearly_file_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source file and column: missing values, and values that no earlier file had."""
    return drift.yearly_file_drift(store_for(spark, source_dir).records())


def flight_key_search(spark: SparkSession, source_dir: str, columns: Sequence[str] = (
        "Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum", "Origin", "Dest", "TailNum", "CRSDepTime",
        "CRSArrTime")) -> DataFrame:
    """Every smallest set of ``columns`` that identifies a flight."""
    keys = smallest_keys(op.newest_records(store_for(spark, source_dir).records()), columns)
    return spark.createDataFrame([(",".join(k), len(k)) for k in keys], "key_columns string, n_columns int")


def flight_version_history(spark: SparkSession, source_dir: str, table: str = "airline_history.flights") -> DataFrame:
    """Every version of each flight with the period it held, stored as a table."""
    s = store_for(spark, source_dir)
    history.store(spark, table, s.records(), s.amendments())
    return spark.table(table).select(*history.COLUMNS)


def distinct_key_sketches(spark: SparkSession, source_dir: str, table: str = "airline_sketches.keys") -> DataFrame:
    """Estimated distinct days, routes and flights over all files, from sketches stored per file."""
    sketches.add_files(spark, table, store_for(spark, source_dir).records(), keep=False)
    return sketches.distinct_keys(spark, table)

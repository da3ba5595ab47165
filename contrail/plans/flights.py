"""The flights-by-day table: one row per day and flight, latest write winning.

Row key is the day (``YYYYMMDD``); within a day each flight is identified
by carrier, number, origin and destination joined without separators.
The table is stored tall, partitioned by month and sorted by day and
flight, so a day or month lookup reads only its own partition.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import (day_key, flight_id, flight_key, month_key,
                                pack_json)
from contrail.operators import latest, with_seq

KEY = ["day_key", "flight_id"]
COLUMNS = list(schemas.FLIGHTS_BY_DAY)
KEY_PARTS = ["UniqueCarrier", "Origin", "Dest"]

#: Values that stand in the tail number field when the aircraft is not known.
UNKNOWN_TAILS = ("", "0", "000000", "UNKNOW")


def keyable(records: DataFrame):
    """Condition: the record has a carrier, an origin and a destination."""
    return (F.col("UniqueCarrier").isNotNull() & F.col("Origin").isNotNull()
            & F.col("Dest").isNotNull())


def with_keys(df: DataFrame) -> DataFrame:
    """Add ``day_key``, ``month_key`` and ``flight_id``."""
    return (df.withColumn("day_key", day_key())
              .withColumn("month_key", month_key("day_key"))
              .withColumn("flight_id", flight_id()))


def set_aside(records: DataFrame) -> DataFrame:
    """Records that cannot be keyed, with the names of their null key parts."""
    reason = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in KEY_PARTS])
    return (records.filter(~keyable(records))
            .select(*[c for c in schemas.POSITION_COLUMNS if c in records.columns], reason.alias("reason")))


def keyed_records(records: DataFrame) -> DataFrame:
    """The records that can be keyed, with their keys."""
    return with_keys(records.filter(keyable(records)))


def latest_flights(records: DataFrame, order: str = "src_seq") -> DataFrame:
    """Latest-wins flights: one row per day and flight id.

    Records without a carrier, origin or destination are left out (see
    :func:`set_aside`); among the records of one day and flight id the
    one with the highest ``src_seq`` (the last written) wins.  Repeated
    and restated records collapse; cancelled flights stay.
    """
    keyed = with_keys(records.filter(keyable(records)))
    return latest(keyed, KEY, [order]).select(*COLUMNS)


def latest_flights_with_seq(records: DataFrame) -> DataFrame:
    """As :func:`latest_flights`, keeping the winning ``src_seq``."""
    keyed = with_keys(records.filter(keyable(records)))
    return latest(keyed, KEY, ["src_seq"]).select(*COLUMNS, "src_seq")


def write_flights(flights: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the flights table partitioned by month, sorted by day and flight.

    Rows are range-partitioned on the key, so each task writes a
    contiguous key range (a busy day is split over several tasks) and
    each month folder gets a few sorted files.  The month leads the sort,
    as the writer would otherwise sort again by month alone.
    """
    (flights.repartitionByRange("day_key", "flight_id")
            .sortWithinPartitions("month_key", "day_key", "flight_id")
            .write.mode(mode).partitionBy("month_key").parquet(path))


def last_written(keyed: DataFrame, columns: Sequence[str], order: Sequence[str] = ("src_seq",),
                 together: Sequence[str] = KEY) -> DataFrame:
    """The last written row per day and flight, laid out by ranges of ``together`` (the key or its first column).

    ``keyed`` are records with their keys (see :func:`with_keys`); ``order`` says which was
    written last.  The rows are moved once and not sorted before, so a task's memory does not
    depend on how much of a source file it reads.
    """
    flight = Window.partitionBy("month_key", *KEY).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return (keyed.select(*dict.fromkeys([*columns, *order])).repartitionByRange(*together)
            .withColumn("_place", F.row_number().over(flight)).filter("_place = 1").select(*columns))


def write_latest(keyed: DataFrame, path: str, order: Sequence[str] = ("src_seq",), extra: Sequence[str] = (),
                 derived: Mapping[str, Column] | None = None) -> None:
    """Store the last written row per day and flight, partitioned by month, sorted by day and flight.

    ``keyed`` and ``order`` are those of :func:`last_written`; ``extra`` columns, and ``derived`` ones
    made from the others, are stored too.  One shuffle by ranges of the key
    brings a flight's rows together and lays out the table, and one sort serves both.
    """
    (last_written(keyed, [*COLUMNS, *extra], order).withColumns(dict(derived or {}))
     .sortWithinPartitions("month_key", *KEY)
     .write.mode("overwrite").partitionBy("month_key").parquet(path))


FLIGHTS_SCHEMA = "month_key string, day_key string, flight_id string, UniqueCarrier string, " \
                 "DepTime int, ArrTime int, FlightNum int, Origin string, Dest string, " \
                 "TailNum string, Distance int"


def read_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored flights table; ``month_key`` stays text."""
    return spark.read.schema(FLIGHTS_SCHEMA).parquet(path).select(*COLUMNS)


_DAY = re.compile(r"\d{8}")
_MONTH = re.compile(r"\d{6}")

LOOKUP_COLUMNS = ["seq", "day_key", "flight_id", "UniqueCarrier", *schemas.FLIGHT_DETAIL]


def flights_by_day(flights: DataFrame, day: str) -> DataFrame:
    """All flights of one day, numbered in flight id order.

    The month and day filters reach the Parquet scan, so only that
    month's partition is read.  A malformed day gives no rows.
    """
    if not isinstance(day, str) or not _DAY.fullmatch(day):
        return with_seq(flights.filter(F.lit(False)), KEY).select(*LOOKUP_COLUMNS)
    rows = flights.filter((F.col("month_key") == day[:6]) & (F.col("day_key") == day))
    return with_seq(rows, KEY).select(*LOOKUP_COLUMNS)


def flights_by_month(flights: DataFrame, month: str) -> DataFrame:
    """All flights of one month ``YYYYMM``, numbered by day then flight id."""
    if not isinstance(month, str) or not _MONTH.fullmatch(month):
        raise ValueError(f"month must be YYYYMM, got {month!r}")
    return with_seq(flights.filter(F.col("month_key") == month), KEY).select(*LOOKUP_COLUMNS)


def departures_by_day(flights: DataFrame, origin: str, day: str) -> DataFrame:
    """Departures from one airport on one day, by departure time (nulls last)."""
    if not isinstance(day, str) or not _DAY.fullmatch(day):
        rows = flights.filter(F.lit(False))
    else:
        rows = flights.filter((F.col("month_key") == day[:6]) & (F.col("day_key") == day)
                              & (F.col("Origin") == origin))
    return with_seq(rows, [F.col("DepTime").asc_nulls_last(), "flight_id"]).select(*LOOKUP_COLUMNS)


DATE = ["Year", "Month", "DayofMonth"]


def records_of_day(records: DataFrame, day: str) -> DataFrame:
    """The source records of one day; the date filter reaches the scan.

    The date is part of a flight's key, so the day's flights follow from these
    records alone.  A malformed day gives no rows.
    """
    if not isinstance(day, str) or not _DAY.fullmatch(day):
        return records.filter(F.lit(False))
    return records.filter((F.col("Year") == int(day[:4])) & (F.col("Month") == int(day[4:6]))
                          & (F.col("DayofMonth") == int(day[6:])))


def records_of_month(records: DataFrame, month: str) -> DataFrame:
    """The source records of one month ``YYYYMM``."""
    if not isinstance(month, str) or not _MONTH.fullmatch(month):
        raise ValueError(f"month must be YYYYMM, got {month!r}")
    return records.filter((F.col("Year") == int(month[:4])) & (F.col("Month") == int(month[4:])))


def first_days(records: DataFrame, n: int) -> DataFrame:
    """Every flight of the first ``n`` days in the records, numbered by day and flight.

    The limit counts row keys (days), not flights.  The n-th day is found
    first, over the dates alone, and then bounds the scan.
    """
    last = None
    if n > 0:
        days = records.filter(keyable(records)).select(*DATE).distinct().orderBy(*DATE).limit(n)
        last = days.agg(F.max(F.struct(*DATE))).first()[0]
    if last is None:
        return with_seq(latest_flights(records.filter(F.lit(False))), KEY).select(*LOOKUP_COLUMNS)
    y, m, d = (F.col(c) for c in DATE)
    upto = (y < last[0]) | ((y == last[0]) & ((m < last[1]) | ((m == last[1]) & (d <= last[2]))))
    return with_seq(latest_flights(records.filter(upto)), KEY).select(*LOOKUP_COLUMNS)


def first_stored_days(flights: DataFrame, n: int) -> DataFrame:
    """Every flight of the first ``n`` days of a stored flights table, numbered by day and flight."""
    last = flights.select("day_key").distinct().orderBy("day_key").limit(n).agg(F.max("day_key")).first()[0] or ""
    upto = (F.col("month_key") <= last[:6]) & (F.col("day_key") <= last)
    return with_seq(flights.filter(upto), KEY).select(*LOOKUP_COLUMNS)


def busiest_day(records: DataFrame) -> str | None:
    """The day key with the most flights, ties to the smaller."""
    row = (records.filter(keyable(records)).groupBy(*DATE).agg(F.count_distinct(flight_id()).alias("n"))
           .orderBy(F.col("n").desc(), *DATE).select(day_key()).first())
    return row[0] if row else None


def flight_cells(flights: DataFrame) -> DataFrame:
    """The flights table in cell form, family ``F``, numbered in key order.

    One cell per day and flight: row key the day, qualifier the flight
    id, value the seven detail fields as JSON (nulls written out).
    """
    cells = flights.select(
        F.col("day_key").alias("row_key"), F.lit("F").alias("family"),
        F.col("flight_id").alias("qualifier"),
        pack_json(*schemas.FLIGHT_DETAIL).alias("value"))
    return with_seq(cells, ["row_key", "qualifier"])


def day_rows(flights: DataFrame) -> DataFrame:
    """Wide day rows: per day a map from flight id to its detail fields.

    Each day's map is built from that day's rows only, once the table is
    latest-wins (one entry per flight id).  A day's row holds the whole
    day by definition, so the size of one row grows with the busiest day.
    """
    entry = F.struct(F.col("flight_id"), F.struct(*schemas.FLIGHT_DETAIL))
    return (flights.groupBy("day_key")
            .agg(F.first("month_key").alias("month_key"),
                 F.count(F.lit(1)).alias("n_flights"),
                 F.map_from_entries(F.collect_list(entry)).alias("flights")))


def tall_flights(records: DataFrame) -> DataFrame:
    """The draft layout: one row per flight under ``day_key + flight_id``."""
    flights = latest_flights(records)
    return flights.select(flight_key().alias("flight_key"), *TALL_COLUMNS[1:])


def write_tall(tall: DataFrame, path: str) -> None:
    """Store the draft layout partitioned by month and sorted by flight key."""
    (tall.repartitionByRange("flight_key").sortWithinPartitions("month_key", "flight_key")
         .write.mode("overwrite").partitionBy("month_key").parquet(path))


def _minutes(hhmm: str):
    return (F.col(hhmm) / 100).cast("int") * 60 + F.col(hhmm) % 100


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's legs of a day in departure order, linked to the leg before.

    Over flights with a known aircraft and a departure time: the previous
    leg's flight id, destination and arrival time, the ground minutes
    between that arrival and this departure (clock difference, so an
    overnight gap is negative), and ``continues``, whether this leg leaves
    from where the previous one landed.  Placeholder tail numbers name no
    aircraft and are left out, so a window never holds more than what one
    aircraft flies in a day.
    """
    tail = F.trim("TailNum")
    legs = flights.withColumn("TailNum", tail).filter(~tail.isin(*UNKNOWN_TAILS) & F.col("DepTime").isNotNull())
    day = Window.partitionBy("TailNum", "day_key").orderBy("DepTime", "flight_id")
    linked = legs.withColumns({f"prev_{c}": F.lag(c).over(day) for c in ("flight_id", "Dest", "ArrTime")})
    return linked.select(
        "day_key", "TailNum", "flight_id", "UniqueCarrier", "Origin", "Dest", "DepTime", "ArrTime",
        "prev_flight_id", "prev_Dest", "prev_ArrTime",
        (_minutes("DepTime") - _minutes("prev_ArrTime")).alias("ground_minutes"),
        (F.col("Origin") == F.col("prev_Dest")).alias("continues"))


def aircraft_utilisation(flights: DataFrame) -> DataFrame:
    """Per tail number and month: days flown, legs, block minutes and continuity.

    Built on :func:`aircraft_rotations`.  Block minutes are arrival minus
    departure clock time, wrapped past midnight; ``continuing_share`` is
    the share of legs with a previous leg that leave from where it landed.
    """
    legs = aircraft_rotations(flights)
    block = F.when(F.col("ArrTime").isNotNull(),
                   F.pmod(_minutes("ArrTime") - _minutes("DepTime"), F.lit(1440)))
    per_day = (legs.groupBy("TailNum", F.substring("day_key", 1, 6).alias("month_key"), "day_key")
               .agg(F.count(F.lit(1)).alias("legs"), F.sum(block).alias("block"),
                    F.count("prev_flight_id").alias("linked"),
                    F.count(F.when(F.col("continues"), 1)).alias("continuing")))
    return (per_day.groupBy("TailNum", "month_key")
            .agg(F.count(F.lit(1)).alias("days_flown"),
                 F.sum("legs").cast("long").alias("legs"),
                 F.sum("block").cast("long").alias("block_minutes"),
                 F.try_divide(F.sum("continuing"), F.sum("linked")).cast("double")
                 .alias("continuing_share")))


TALL_COLUMNS = ["flight_key", "month_key", "day_key", "flight_id", "UniqueCarrier",
                *schemas.FLIGHT_DETAIL]


def read_tall(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored draft-layout table; ``month_key`` stays text."""
    return spark.read.schema("flight_key string, " + FLIGHTS_SCHEMA).parquet(path).select(
        *TALL_COLUMNS)


LINES_PER_BLOCK = 10_000


def first_records_per_file(records: DataFrame, n: int) -> DataFrame:
    """The ``n`` records with the smallest line number in each source file.

    Records are counted per block of line numbers first; only the blocks that
    hold a file's first ``n`` records are then ranked, so a large file is never
    shuffled whole.
    """
    block = F.floor(F.col("src_line") / LINES_PER_BLOCK)
    before = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    needed = (records.groupBy("src_file", block.alias("_block")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .filter(F.col("_before") < n).groupBy("src_file").agg(F.max("_block").alias("_last")))
    w = Window.partitionBy("src_file").orderBy("src_line", "src_seq")
    return (records.join(needed, "src_file").filter(block <= F.col("_last"))
            .withColumn("_file_rn", F.row_number().over(w)).filter(F.col("_file_rn") <= n)
            .select(*records.columns))


# Expected-result SQL (DuckDB, over the source tables as views) used to test the
# flights jobs.
LATEST_FLIGHTS_SQL = """
WITH keyed AS (
  SELECT *, printf('%04d%02d%02d', Year, Month, DayofMonth) AS day_key,
         UniqueCarrier || CAST(FlightNum AS VARCHAR) || Origin || Dest AS flight_id
  FROM flight_records
  WHERE UniqueCarrier IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day_key, flight_id
                                                      ORDER BY src_seq DESC) AS keep_rn
                          FROM keyed) WHERE keep_rn = 1)
SELECT substr(day_key, 1, 6) AS month_key, day_key, flight_id, UniqueCarrier,
       DepTime, ArrTime, FlightNum, Origin, Dest, TailNum, Distance FROM latest"""

_BUSIEST_DAY_SQL = f"""(SELECT day_key FROM ({LATEST_FLIGHTS_SQL}) GROUP BY day_key
  ORDER BY count(*) DESC, day_key LIMIT 1)"""

_LOOKUP = ("day_key, flight_id, UniqueCarrier, DepTime, ArrTime, FlightNum, Origin, Dest, "
           "TailNum, Distance")

BUSIEST_DAY_FLIGHTS_SQL = f"""
SELECT row_number() OVER (ORDER BY flight_id) AS seq, {_LOOKUP}
FROM ({LATEST_FLIGHTS_SQL}) WHERE day_key = {_BUSIEST_DAY_SQL}"""

DECEMBER_2021_FLIGHTS_SQL = f"""
SELECT row_number() OVER (ORDER BY day_key, flight_id) AS seq, {_LOOKUP}
FROM ({LATEST_FLIGHTS_SQL}) WHERE month_key = '202112'"""

FIRST_DAY_FLIGHTS_SQL = f"""
WITH f AS ({LATEST_FLIGHTS_SQL})
SELECT row_number() OVER (ORDER BY day_key, flight_id) AS seq, {_LOOKUP}
FROM f WHERE day_key IN (SELECT DISTINCT day_key FROM f ORDER BY day_key LIMIT 1)"""

BUSIEST_ORIGIN_DEPARTURES_SQL = f"""
SELECT row_number() OVER (ORDER BY DepTime ASC NULLS LAST, flight_id) AS seq, {_LOOKUP}
FROM ({LATEST_FLIGHTS_SQL})
WHERE day_key = {_BUSIEST_DAY_SQL}
  AND Origin = (SELECT Origin FROM flight_records WHERE Origin IS NOT NULL GROUP BY Origin
                ORDER BY count(*) DESC, Origin LIMIT 1)"""

FLIGHT_CELLS_SQL = f"""
SELECT day_key AS row_key, 'F' AS family, flight_id AS qualifier,
       json_object('DepTime', DepTime, 'ArrTime', ArrTime, 'FlightNum', FlightNum,
                   'Origin', Origin, 'Dest', Dest, 'TailNum', TailNum,
                   'Distance', Distance)::VARCHAR AS value,
       row_number() OVER (ORDER BY day_key, flight_id) AS seq
FROM ({LATEST_FLIGHTS_SQL})"""

TALL_FLIGHTS_SQL = f"""
SELECT day_key || flight_id AS flight_key, month_key, day_key, flight_id, UniqueCarrier,
       DepTime, ArrTime, FlightNum, Origin, Dest, TailNum, Distance
FROM ({LATEST_FLIGHTS_SQL})"""

TRIAL_LOAD_SQL = LATEST_FLIGHTS_SQL.replace(
    "FROM flight_records\n",
    "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src_file ORDER BY src_line, src_seq)"
    " AS file_rn FROM flight_records) WHERE file_rn <= 10000)\n")

DAY_ROW_SIZES_SQL = f"""
SELECT day_key, any_value(month_key) AS month_key, count(*) AS n_flights
FROM ({LATEST_FLIGHTS_SQL}) GROUP BY day_key"""

AIRCRAFT_ROTATIONS_SQL = f"""
SELECT day_key, trim(TailNum) AS TailNum, flight_id, UniqueCarrier, Origin, Dest, DepTime, ArrTime,
       lag(flight_id) OVER w AS prev_flight_id, lag(Dest) OVER w AS prev_Dest,
       lag(ArrTime) OVER w AS prev_ArrTime,
       (DepTime // 100 * 60 + DepTime % 100)
         - (lag(ArrTime) OVER w // 100 * 60 + lag(ArrTime) OVER w % 100) AS ground_minutes,
       Origin = lag(Dest) OVER w AS continues
FROM ({LATEST_FLIGHTS_SQL}) WHERE trim(TailNum) NOT IN {UNKNOWN_TAILS} AND DepTime IS NOT NULL
WINDOW w AS (PARTITION BY trim(TailNum), day_key ORDER BY DepTime, flight_id)"""

AIRCRAFT_UTILISATION_SQL = f"""
SELECT TailNum, substr(day_key, 1, 6) AS month_key, count(DISTINCT day_key) AS days_flown,
       count(*) AS legs,
       sum(CASE WHEN ArrTime IS NOT NULL THEN (((ArrTime // 100 * 60 + ArrTime % 100)
             - (DepTime // 100 * 60 + DepTime % 100)) % 1440 + 1440) % 1440 END) AS block_minutes,
       CASE WHEN count(prev_flight_id) > 0
            THEN count(*) FILTER (WHERE continues) / count(prev_flight_id) END AS continuing_share
FROM ({AIRCRAFT_ROTATIONS_SQL}) GROUP BY ALL"""

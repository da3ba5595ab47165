"""Declared schemas of the airline sources.

Every reader binds columns by name with these types, so a source with
extra columns or another column order still reads correctly.
"""

from pyspark.sql import types as T

_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FLIGHT_RECORDS = _struct([
    ("src_seq", _L), ("src_file", _S), ("src_line", _L),
    ("Year", _I), ("Month", _I), ("DayofMonth", _I), ("DayOfWeek", _I),
    ("DepTime", _I), ("CRSDepTime", _I), ("ArrTime", _I), ("CRSArrTime", _I),
    ("UniqueCarrier", _S), ("FlightNum", _I), ("TailNum", _S),
    ("ActualElapsedTime", _I), ("CRSElapsedTime", _I), ("AirTime", _I),
    ("ArrDelay", _I), ("DepDelay", _I), ("Origin", _S), ("Dest", _S),
    ("Distance", _I), ("TaxiIn", _I), ("TaxiOut", _I),
    ("Cancelled", _I), ("CancellationCode", _S), ("Diverted", _I),
    ("CarrierDelay", _I), ("WeatherDelay", _I), ("NASDelay", _I),
    ("SecurityDelay", _I), ("LateAircraftDelay", _I),
])

# Columns that say where a record sat in the source files, not what it says.
POSITION_COLUMNS = ("src_seq", "src_file", "src_line")

CONTENT_COLUMNS = tuple(f.name for f in FLIGHT_RECORDS.fields
                        if f.name not in POSITION_COLUMNS)

FLIGHT_AMENDMENTS = _struct([
    ("amend_id", _L), ("amended_at", T.TimestampType()),
    ("Year", _I), ("Month", _I), ("DayofMonth", _I),
    ("UniqueCarrier", _S), ("Origin", _S), ("Dest", _S), ("FlightNum", _I),
    ("DepTime", _I), ("ArrTime", _I), ("TailNum", _S), ("Distance", _I),
    ("AirTime", _I), ("DepDelay", _I), ("ArrDelay", _I), ("Cancelled", _I),
])

AIRCRAFT_PLAN = _struct([
    ("plan_id", _L), ("Year", _I), ("Month", _I), ("DayofMonth", _I),
    ("UniqueCarrier", _S), ("Origin", _S), ("Dest", _S), ("FlightNum", _I),
    ("PlannedTailNum", _S),
])

AIRPORT_LINES = _struct([("line_no", _L), ("line", _S)])

AIRPORT_FIELDS = ("iata", "airport", "city", "state", "country", "lat", "long")

AIRPORTS = _struct([(n, _S) for n in AIRPORT_FIELDS])

AIRPORT_PATCHES = _struct([("line_no", _L)] + [(n, _S) for n in AIRPORT_FIELDS])

CARRIERS = _struct([("code", _S), ("description", _S)])

PLANE_DATA = _struct([
    ("tailnum", _S), ("type", _S), ("manufacturer", _S), ("issue_date", _S),
    ("model", _S), ("status", _S), ("aircraft_type", _S), ("engine_type", _S),
    ("year", _S),
])

# The seven detail fields stored for every flight of a day.
FLIGHT_DETAIL = ("DepTime", "ArrTime", "FlightNum", "Origin", "Dest",
                 "TailNum", "Distance")

# The flights-by-day table: one row per day and flight.
FLIGHTS_BY_DAY = ("month_key", "day_key", "flight_id", "UniqueCarrier") + FLIGHT_DETAIL

# The natural key of a flight in the source files.
FLIGHT_KEY = ("Year", "Month", "DayofMonth", "UniqueCarrier", "FlightNum",
              "Origin", "Dest")

CELL_COLUMNS = ("row_key", "family", "qualifier", "value")

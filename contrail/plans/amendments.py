"""The flights-by-day table with the amendments feed merged in, as one batch.

Each amendment names a flight by its source key and carries new values.
Per day and flight id the amendment made last wins (latest
``amended_at``, ties to the larger ``amend_id``); it replaces the stored
row whole, or is inserted when the yearly files lacked the flight.  To merge feeds
into a stored table one after the other, see :mod:`contrail.tables.flights`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import latest, upsert
from contrail.plans import flights as fl

KEY = fl.KEY
COLUMNS = fl.COLUMNS + ["amended_at"]


def winning_amendments(amendments: DataFrame) -> DataFrame:
    """The last-made amendment per day and flight id, in table layout.

    Repeated deliveries of one amendment are identical, so they tie and
    collapse in the same step; no separate de-duplication is needed.
    """
    keyed = fl.with_keys(amendments.filter(fl.keyable(amendments)))
    return latest(keyed, KEY, ["amended_at", "amend_id"]).select(*COLUMNS)


def _months(amendments: DataFrame) -> DataFrame:
    """The months that amendments touch; one row per month, so few by construction."""
    return F.broadcast(amendments.filter(fl.keyable(amendments))
                       .select(F.format_string("%04d%02d", "Year", "Month").alias("month_key"))
                       .distinct())


def amended_months(flights: DataFrame, amendments: DataFrame) -> DataFrame:
    """Every flight of the touched months, with the amendments merged in."""
    touched = flights.join(_months(amendments), "month_key", "left_semi")
    return upsert(touched.select(*COLUMNS), winning_amendments(amendments), KEY)


def apply_amendments(flights: DataFrame, amendments: DataFrame) -> DataFrame:
    """All flights with the amendments merged in; untouched months are not shuffled."""
    base = flights.withColumn("amended_at", F.lit(None).cast("timestamp"))
    untouched = base.join(_months(amendments), "month_key", "left_anti")
    return amended_months(base, amendments).unionByName(untouched.select(*COLUMNS))


_MADE = ["amended", "amended_at", "amend_id"]


def _candidates(flights: DataFrame, amendments: DataFrame) -> DataFrame:
    """Flights and amendments in one layout, with what decides between them."""
    stored = flights.withColumns({"amended": F.lit(False), "amended_at": F.lit(None).cast("timestamp"),
                                  "amend_id": F.lit(None).cast("bigint")})
    new = fl.keyed_records(amendments).withColumn("amended", F.lit(True))
    return stored.select(*fl.COLUMNS, *_MADE).unionByName(new.select(*fl.COLUMNS, *_MADE))


def write_amended(flights: DataFrame, amendments: DataFrame, path: str) -> None:
    """Store all flights with the amendments merged in, by month, sorted by day and flight.

    The same rows as :func:`apply_amendments`.  Flights and amendments are moved once,
    together, and the winner is chosen where it is stored.
    """
    fl.write_latest(_candidates(flights, amendments), path, order=_MADE, extra=["amended_at"])


AMENDED_SCHEMA = fl.FLIGHTS_SCHEMA + ", amended_at timestamp"


def read_amended(spark, path: str) -> DataFrame:
    return spark.read.schema(AMENDED_SCHEMA).parquet(path).select(*COLUMNS)


# Expected-result SQL (DuckDB, over the source tables as views) used to test the
# merge: latest flights, winning amendments, then a full outer merge.
UPSERT_AMENDMENTS_SQL = f"""
WITH base AS ({fl.LATEST_FLIGHTS_SQL}),
am AS (
  SELECT *, printf('%04d%02d%02d', Year, Month, DayofMonth) AS day_key,
         UniqueCarrier || CAST(FlightNum AS VARCHAR) || Origin || Dest AS flight_id
  FROM flight_amendments),
win AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day_key, flight_id
                                                   ORDER BY amended_at DESC, amend_id DESC) AS rn
                       FROM am) WHERE rn = 1)
SELECT substr(w.day_key, 1, 6) AS month_key, w.day_key, w.flight_id, w.UniqueCarrier, w.DepTime,
       w.ArrTime, w.FlightNum, w.Origin, w.Dest, w.TailNum, w.Distance, w.amended_at
FROM win w
UNION ALL
SELECT b.*, CAST(NULL AS TIMESTAMP) AS amended_at FROM base b
WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.day_key = b.day_key AND w.flight_id = b.flight_id)"""

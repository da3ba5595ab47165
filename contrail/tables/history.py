"""Every version of each flight, so that the flights table can be read as of any moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans import flights as fl
from contrail.tables.versions import switch, write_partitions

VALUES = fl.COLUMNS[3:]
COLUMNS = [*fl.KEY, "version", "amend_id", "valid_from", "valid_to", *VALUES]


def _given(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """Every row that gives a flight its values: all records, and each amendment once."""
    first = fl.keyed_records(records).withColumns({"amend_id": F.lit(None).cast("bigint"),
                                                   "valid_from": F.lit(None).cast("timestamp"), "_amended": F.lit(False)})
    once = amendments.filter(fl.keyable(amendments)).dropDuplicates(["amend_id"])
    later = fl.with_keys(once).withColumns({"src_seq": F.lit(None).cast("bigint"), "valid_from": F.col("amended_at"),
                                            "_amended": F.lit(True)})
    columns = [*fl.COLUMNS, "src_seq", "amend_id", "valid_from", "_amended"]
    return first.select(*columns).unionByName(later.select(*columns))


def _numbered(given: DataFrame) -> DataFrame:
    """The versions among the given rows: of a flight's records only the last written is one."""
    order = [F.col(c).asc_nulls_first() for c in ("_amended", "valid_from", "amend_id", "src_seq")]
    flight = Window.partitionBy("month_key", *fl.KEY).orderBy(*order)
    last = given.withColumn("_rewritten", ~F.lead("_amended", 1, True).over(flight)).filter("NOT _rewritten")
    return last.withColumns({"version": F.row_number().over(flight).cast("long"),
                             "valid_to": F.lead("valid_from").over(flight)}).select("month_key", *COLUMNS)


def flight_versions(records: DataFrame, amendments: DataFrame) -> DataFrame:
    """One row per flight and version, with the period in which it held.

    The yearly files' row comes first and has no start; each amendment follows in the
    order the amendments were made, whether or not it changes a value.  Repeated
    deliveries count once.  The newest version has no end.
    """
    return _numbered(_given(records, amendments))


def store(spark: SparkSession, table: str, records: DataFrame, amendments: DataFrame) -> None:
    """Store the versions of :func:`flight_versions` by month, in place of any table of that name."""
    folder = write_partitions(spark, table, _given(records, amendments), "month_key", fl.KEY, _numbered)
    switch(spark, table, flight_versions(records, amendments), folder, "month_key", keep=False)


def as_of(versions: DataFrame, moment) -> DataFrame:
    """The flights table as it was at a moment: per flight the version that held then."""
    at = F.lit(moment).cast("timestamp")
    held = (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.filter(held)


# Expected-result SQL (DuckDB, over the source tables as views).
FLIGHT_VERSIONS_SQL = f"""
WITH later AS (
  SELECT DISTINCT printf('%04d%02d%02d', Year, Month, DayofMonth) AS day_key,
         UniqueCarrier || CAST(FlightNum AS VARCHAR) || Origin || Dest AS flight_id,
         amend_id, amended_at AS valid_from, {", ".join(VALUES)} FROM flight_amendments),
every AS (SELECT day_key, flight_id, NULL::BIGINT AS amend_id, NULL::TIMESTAMP AS valid_from, {", ".join(VALUES)}
          FROM ({fl.LATEST_FLIGHTS_SQL}) UNION ALL FROM later)
SELECT day_key, flight_id, row_number() OVER w AS version, amend_id, valid_from,
       lead(valid_from) OVER w AS valid_to, {", ".join(VALUES)} FROM every
WINDOW w AS (PARTITION BY day_key, flight_id ORDER BY valid_from NULLS FIRST, amend_id NULLS FIRST)"""

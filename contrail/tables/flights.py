"""The stored flights-by-day table, kept current by yearly files and amendments.

Every stored flight remembers where its values come from: the place of its source
record, or the amendment that replaced them.  What arrives is compared with what is
stored, so the result does not depend on the order of deliveries, and a delivery that
is repeated changes nothing.  Only the months that a delivery names are read and
written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans import flights as fl
from contrail.tables.versions import switch, version_number, write_partitions

# An amendment beats the yearly files' record; among amendments the one made last wins.
ORDER = ["amended_at", "amend_id", "src_seq"]
COLUMNS = [*fl.COLUMNS, "src_seq", "amended_at", "amend_id", "since", "version"]
_TYPES = {"src_seq": "bigint", "amended_at": "timestamp", "amend_id": "bigint"}


def _delivered(rows: DataFrame, number: int) -> DataFrame:
    """The rows of one delivery as version ``number`` stores them; rows that cannot be keyed are left out."""
    missing = {c: F.lit(None).cast(t) for c, t in _TYPES.items() if c not in rows.columns}
    return fl.keyed_records(rows).withColumns({**missing, "since": F.lit(number), "version": F.lit(number)}).select(*COLUMNS)


def _winners(rows: DataFrame) -> DataFrame:
    """The winning row per flight, with the version in which the flight first appeared."""
    best = (Window.partitionBy("month_key", *fl.KEY)
            .orderBy(*[F.col(c).desc_nulls_last() for c in ORDER], "version"))  # of equals, the stored one stays
    every = best.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (rows.withColumns({"since": F.min("since").over(every), "_place": F.row_number().over(best)})
            .filter("_place = 1").select(*COLUMNS))


def create(spark: SparkSession, table: str, records: DataFrame) -> None:
    """Store the flights of ``records`` as ``table``, in place of any table of that name."""
    rows = _delivered(records, version_number(spark, table) + 1)
    folder = write_partitions(spark, table, rows, "month_key", fl.KEY, _winners)
    switch(spark, table, rows, folder, "month_key", keep=False)


def merge(spark: SparkSession, table: str, delivery: DataFrame) -> bool:
    """Merge source records or amendments into the stored table; false if they change nothing.

    ``version`` is the table version that brought a flight's values, ``since`` the one
    in which the flight first appeared.
    """
    number = version_number(spark, table) + 1
    months = [r[0] for r in delivery.filter(fl.keyable(delivery)).select(
        F.format_string("%04d%02d", "Year", "Month")).distinct().collect()]
    rows = spark.table(table).filter(F.col("month_key").isin(months)).unionByName(_delivered(delivery, number))
    folder = write_partitions(spark, table, rows, "month_key", fl.KEY, _winners)
    if spark.read.schema(rows.schema).parquet(folder).filter(F.col("version") == number).isEmpty():
        return False
    switch(spark, table, rows, folder, "month_key")
    return True


def changes(spark: SparkSession, table: str, after: int) -> DataFrame:
    """The flights, and what has happened to each after version ``after``: kept, replaced or added."""
    change = (F.when(F.col("since") > after, "added").when(F.col("version") > after, "replaced").otherwise("kept"))
    return spark.table(table).select(*fl.COLUMNS, change.alias("change"))


# Expected-result SQL (DuckDB, over the source tables as views): what happens to the flights
# of the files of 2021 when all others are added.
_OLD = "(FROM flight_records WHERE src_file LIKE '2021%')"
ADDED_FILES_SQL = f"""
WITH old AS ({fl.LATEST_FLIGHTS_SQL.replace("FROM flight_records", f"FROM {_OLD}")}),
won AS ({fl.LATEST_FLIGHTS_SQL.replace("SELECT substr(", "SELECT src_file, substr(")})
SELECT won.* EXCLUDE (src_file), CASE WHEN src_file LIKE '2021%' THEN 'kept' WHEN old.day_key IS NULL THEN 'added'
       ELSE 'replaced' END AS change
FROM won LEFT JOIN old ON won.day_key = old.day_key AND won.flight_id = old.flight_id"""

"""Publishing tables in a catalog namespace, replaced whole.

A table's rows are written completely to a new folder first; only then is
the catalog entry dropped and created again over that folder, so a reader
sees the old table, briefly no table, or the new table, but never a
half-written one, and no cell of an earlier version survives.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail import schemas
from contrail.operators import join_small
from contrail.plans import routes as rt
from contrail.session import shared_dir


def namespace_location(spark: SparkSession, namespace: str) -> str:
    """Create the namespace in the shared folder if absent; return its location."""
    if not spark.catalog.databaseExists(namespace):
        loc = f"{shared_dir(spark)}/contrail/catalog/{namespace}.db"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{loc}'")
    return spark.catalog.getDatabase(namespace).locationUri.rstrip("/")


def version_folder(spark: SparkSession, namespace: str) -> str:
    """A new, unused folder in the namespace for one build of its tables."""
    return f"{namespace_location(spark, namespace)}/v-{uuid.uuid4().hex[:12]}"


def register(spark: SparkSession, namespace: str, name: str, path: str,
             schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Point table ``namespace.name`` at a completely written folder.

    Any existing table of that name is dropped first; its files are left
    where they are.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                        for f in schema.fields if f.name not in partition_by)
    parts = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                      for f in schema.fields if f.name in partition_by)
    table = f"{namespace}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    ddl = f"CREATE TABLE {table} ({columns}{', ' + parts if parts else ''}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(partition_by)})"
    spark.sql(f"{ddl} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def publish(spark: SparkSession, df: DataFrame, namespace: str, name: str,
            partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> str:
    """Write ``df`` as table ``namespace.name``, replacing any existing table.

    Rows are range-partitioned and sorted on ``sort_by`` and partitioned
    into folders by ``partition_by``.  Returns the new data folder.
    """
    path = f"{version_folder(spark, namespace)}/{name}"
    out = df
    if sort_by:
        out = out.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    writer = out.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    register(spark, namespace, name, path, df.schema, partition_by)
    return path


def list_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """The namespace's tables with their row counts."""
    names = sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)
    counts = [spark.table(f"{namespace}.{n}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "rows") for n in names]
    if not counts:
        return spark.createDataFrame([], "table_name string, rows bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def day_board(spark: SparkSession, namespace: str, day: str | None = None) -> DataFrame:
    """One day's flights with airport names and what is usual for their route and carrier.

    Everything comes from the published tables ``airports``, ``flights`` and
    ``routes``; the day defaults to the one with the most flights, ties to the
    smaller.  An unknown day gives no rows.
    """
    flights, airports, routes = (spark.table(f"{namespace}.{t}") for t in ("flights", "airports", "routes"))
    if day is None:
        busiest = flights.groupBy("day_key").count().orderBy(F.col("count").desc(), "day_key").first()
        day = busiest[0] if busiest else ""
    board = flights.filter((F.col("month_key") == day[:6]) & (F.col("day_key") == day))
    for code, name in (("Origin", "origin_airport"), ("Dest", "dest_airport")):
        board = join_small(board, airports.select(F.col("iata").alias(code), F.col("airport").alias(name)), code)
    usual = routes.select("Origin", "Dest", "UniqueCarrier", F.col("rank").alias("carrier_rank"),
                          "Avg_delay_arr", "Avg_duration")
    return (join_small(board, usual, ["Origin", "Dest", "UniqueCarrier"])
            .select("day_key", "flight_id", "UniqueCarrier", *schemas.FLIGHT_DETAIL, "origin_airport", "dest_airport",
                    "carrier_rank", "Avg_delay_arr", "Avg_duration"))


def route_board(spark: SparkSession, namespace: str, origin: str | None = None, dest: str | None = None) -> DataFrame:
    """A route and its way back: ranked carriers, airport details and the last day each carrier flew.

    Everything comes from the published tables ``airports``, ``flights`` and ``routes``.  The
    pair defaults to the one with the most flights, ties to the smaller codes.  An unknown
    pair gives no rows.
    """
    flights, airports, routes = (spark.table(f"{namespace}.{t}") for t in ("flights", "airports", "routes"))
    if origin is None or dest is None:
        origin, dest = rt.busiest(routes)
    pair = ((F.col("Origin") == origin) & (F.col("Dest") == dest)) | ((F.col("Origin") == dest) & (F.col("Dest") == origin))
    board = routes.filter(pair)
    places = airports.filter(F.col("iata").isin(origin, dest))
    for code, name in (("Origin", "origin"), ("Dest", "dest")):
        board = join_small(board, places.select(F.col("iata").alias(code), F.col("airport").alias(f"{name}_airport"),
                                                F.col("city").alias(f"{name}_city")), code)
    last = flights.filter(pair).groupBy("Origin", "Dest", "UniqueCarrier").agg(F.max("day_key").alias("last_day"))
    return join_small(board, last, ["Origin", "Dest", "UniqueCarrier"]).select(
        *routes.columns, "origin_airport", "origin_city", "dest_airport", "dest_city", "last_day")

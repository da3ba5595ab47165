"""Streaming jobs over landing folders of flight records and amendments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import day_key, flight_id
from contrail.plans import amendments as am
from contrail.plans import flights as fl
from contrail.plans import routes as rt
from contrail.tables import flights as stored_flights

BATCH = "_batch"


def record_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Flight records arriving as Parquet files under ``landing`` (a path or glob)."""
    return (spark.readStream.schema(schemas.FLIGHT_RECORDS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def amendment_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Amendments arriving as Parquet files under ``landing``."""
    return (spark.readStream.schema(schemas.FLIGHT_AMENDMENTS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def run_batches(stream: DataFrame, folder: str,
                outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Run ``stream`` over everything available, one output folder per batch.

    Each entry of ``outputs`` turns a micro-batch into rows written to
    ``folder/<name>/_batch=<id>``, replacing that folder if the batch is
    replayed after a restart.  Progress lives in ``folder/checkpoint``.
    Each output reads the batch's files, so a large batch is not held in memory.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        for name, make in outputs.items():
            make(batch).write.mode("overwrite").parquet(f"{folder}/{name}/{BATCH}={batch_id}")

    query = (stream.writeStream.foreachBatch(write)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def batches_of(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """All batch outputs of one name, with their batch id."""
    return spark.read.schema(f"{schema}, {BATCH} bigint").parquet(f"{folder}/{name}")


# ------------------------------------------------------------ flights by day

_FLIGHT_SEQ_SCHEMA = fl.FLIGHTS_SCHEMA + ", src_seq bigint"
_ASIDE_SCHEMA = "src_seq bigint, src_file string, src_line bigint, reason string"


def flights_by_day(stream: DataFrame, folder: str) -> DataFrame:
    """Keep the flights-by-day table from a record stream; return it at the end.

    Each batch stages its keyed rows (with ``src_seq``) and its
    records that cannot be keyed.  The table merges all staged rows by
    latest ``src_seq``, so a record beaten in a later batch never
    reappears and a late record replaces the earlier entry.  The merged
    table is stored by month.
    """
    needed = dict.fromkeys([*schemas.POSITION_COLUMNS, *schemas.FLIGHT_KEY, *schemas.FLIGHT_DETAIL])
    run_batches(stream.select(*needed), folder, {
        "flights": lambda b: fl.keyed_records(b).select(*fl.COLUMNS, "src_seq"),
        "set_aside": fl.set_aside,
    })
    spark = stream.sparkSession
    fl.write_latest(batches_of(spark, folder, "flights", _FLIGHT_SEQ_SCHEMA), f"{folder}/table")
    return fl.read_flights(spark, f"{folder}/table")


def keep_flights(stream: DataFrame, table: str, folder: str) -> None:
    """Merge everything available in a record or amendment stream into a stored flights table.

    Each batch reads and writes only the months it names, and becomes visible in one
    step.  A later run goes on where this one ended, by the checkpoint in ``folder``, and
    does not read merged batches again; a batch that is replayed changes nothing.  The
    table is created by the first batch if there is none.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        put = stored_flights.merge if spark.catalog.tableExists(table) else stored_flights.create
        put(spark, table, batch)
        batch.unpersist()

    (stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def set_aside_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records the streaming flights load could not key."""
    return batches_of(spark, folder, "set_aside", _ASIDE_SCHEMA).drop(BATCH)

# ------------------------------------------------------------ route report


_TAIL_SCHEMA = ("Origin string, Dest string, UniqueCarrier string, TailNum string, n bigint, "
                "air_sum bigint, air_n bigint, dep_sum bigint, dep_n bigint, arr_sum bigint, arr_n bigint")


def route_report(stream: DataFrame, folder: str) -> DataFrame:
    """Maintain the route report from sums that are stored with every batch.

    A batch adds its own sums per route, carrier and tail; a replayed batch
    replaces them.  The report follows from the sums of all batches, so no
    group has to stay in memory between batches, however many there are.
    """
    group = ["Origin", "Dest", "UniqueCarrier", "TailNum"]
    values = {"air": "AirTime", "dep": "DepDelay", "arr": "ArrDelay"}

    def tails(batch: DataFrame) -> DataFrame:
        sums = [f(c).alias(f"{name}_{kind}") for name, c in values.items() for kind, f in (("sum", F.sum), ("n", F.count))]
        return batch.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *sums)

    run_batches(rt.routed(stream).select(*group, *values.values()), folder, {"tails": tails})
    stored = batches_of(stream.sparkSession, folder, "tails", _TAIL_SCHEMA).drop(BATCH)
    merged = stored.groupBy(*group).agg(*[F.sum(c).alias(c) for c in stored.columns if c not in group])
    return rt.report_from_tails(merged.repartition(*rt.ROUTE))

# ------------------------------------------------------------ running audits


def reconcile_counts(stream: DataFrame, folder: str) -> DataFrame:
    """Per source file: records, distinct days, first and last line received.

    Each batch stores its counts per file and day, and a replayed batch replaces them.
    Days are made into text once they are counted.
    """
    group = ["src_file", "day_key"]
    run_batches(stream.select("src_file", *fl.DATE, "src_line"), folder, {
        "days": lambda b: b.groupBy("src_file", *fl.DATE)
        .agg(F.count(F.lit(1)).alias("records"), F.min("src_line").alias("first_line"), F.max("src_line").alias("last_line"))
        .select("src_file", day_key().alias("day_key"), "records", "first_line", "last_line")})
    stored = batches_of(stream.sparkSession, folder, "days",
                        "src_file string, day_key string, records bigint, first_line bigint, last_line bigint")
    per_day = stored.groupBy(*group).agg(F.sum("records").alias("records"), F.min("first_line").alias("first_line"),
                                         F.max("last_line").alias("last_line"))
    return (per_day.groupBy("src_file")
            .agg(F.sum("records").cast("long").alias("records"),
                 F.count(F.lit(1)).alias("day_keys"),
                 F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")))


def daily_counts(stream: DataFrame, folder: str) -> DataFrame:
    """Per day: records and distinct flights, late records counted on their own day.

    Each batch stores its records per day and flight, and a replayed batch
    replaces them.  Nothing is dropped for its age, so a record filed a year
    late still updates its day, and no flight has to stay in memory.
    """
    keys = stream.select(day_key().alias("day_key"), F.when(fl.keyable(stream), flight_id()).alias("flight_id"))
    run_batches(keys, folder, {
        "flights": lambda b: b.groupBy("day_key", "flight_id").agg(F.count(F.lit(1)).alias("records"))})
    stored = batches_of(stream.sparkSession, folder, "flights", "day_key string, flight_id string, records bigint")
    per_flight = stored.groupBy("day_key", "flight_id").agg(F.sum("records").alias("records"))
    return (per_flight.groupBy("day_key")
            .agg(F.sum("records").cast("long").alias("records"),
                 F.count("flight_id").alias("flights")))

# ------------------------------------------------------------ amendments


_AMENDMENT_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                              for f in schemas.FLIGHT_AMENDMENTS.fields)


def amendment_upsert(stream: DataFrame, flights: DataFrame, folder: str) -> DataFrame:
    """Apply an amendment stream to the flights table; return the merged table.

    Batches stage the amendments they receive.  The winner per flight is
    chosen over all staged amendments by ``amended_at`` then ``amend_id``,
    so delivery order and repeated deliveries do not matter.
    """
    run_batches(stream, folder, {"amendments": lambda b: b})
    spark = stream.sparkSession
    staged = batches_of(spark, folder, "amendments", _AMENDMENT_SCHEMA).drop(BATCH)
    am.write_amended(flights, staged, f"{folder}/table")
    return am.read_amended(spark, f"{folder}/table")

"""A flights load that can stop part-way and resume without loss or repeats.

The records are loaded in batches: each source file, optionally cut into
blocks of lines.  One Spark job stages the keyed rows of a run of batches in
a folder named after the first (overwritten if the job runs again) and then
records each batch in a commit log, so the number of jobs is bounded however
many batches there are.  A restart skips committed batches.  The final
table merges all staged batches by latest ``src_seq``, so a record that
wins in a later batch replaces one committed earlier, across runs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from contrail.plans import flights as fl


#: Batches that one job stages at least, and the most jobs of a run.
JOB_BATCHES, MAX_JOBS = 100, 16


class LoadStopped(RuntimeError):
    """The load stopped after committing the requested number of batches."""


def _name(batch: tuple[str, int]) -> str:
    return f"{batch[0]}-{batch[1]:08d}"


def batches(records: DataFrame, batch_lines: int | None) -> list[tuple[str, int]]:
    """The batches in load order: ``(src_file, block)``, one per block of lines.

    One row per batch comes back, so the list is as long as the number of
    batches, not of records.
    """
    block = F.lit(0) if not batch_lines else F.floor(F.col("src_line") / batch_lines)
    rows = (records.select("src_file", block.cast("long").alias("block")).distinct()
            .orderBy("src_file", "block").collect())
    return [(r.src_file, r.block) for r in rows]


def _rows_of(records: DataFrame, some: list[tuple[str, int]], batch_lines: int | None) -> DataFrame:
    """The records of some batches; the bounds per file reach the scan."""
    blocks: dict[str, list[int]] = {}
    for src_file, block in some:
        blocks.setdefault(src_file, []).append(block)
    cond = F.lit(False)
    for src_file, found in blocks.items():
        wanted = F.col("src_file") == src_file
        if batch_lines:
            wanted &= ((F.col("src_line") >= min(found) * batch_lines) & (F.col("src_line") < (max(found) + 1) * batch_lines)
                       & F.floor(F.col("src_line") / batch_lines).isin(found))
        cond |= wanted
    return records.filter(cond)


def committed(spark: SparkSession, folder: str) -> set[str]:
    """Batch ids recorded in the commit log of ``folder``."""
    try:
        return {r[0] for r in spark.read.parquet(f"{folder}/commits").collect()}
    except AnalysisException:
        return set()


def load(records: DataFrame, folder: str, batch_lines: int | None = None,
         stop_after: int | None = None) -> DataFrame:
    """Run (or resume) the load into ``folder``; return the final table.

    ``stop_after`` stops the run after that many newly committed batches,
    raising :class:`LoadStopped`, as an interruption would.
    """
    spark = records.sparkSession
    done = committed(spark, folder)
    todo = [b for b in batches(records, batch_lines) if _name(b) not in done]
    now = todo[:stop_after]
    size = max(JOB_BATCHES, math.ceil(len(todo) / MAX_JOBS))
    for some in (now[i:i + size] for i in range(0, len(now), size)):
        rows = fl.keyed_records(_rows_of(records, some, batch_lines)).select(*fl.COLUMNS, "src_seq")
        rows.write.mode("overwrite").parquet(f"{folder}/staged/{_name(some[0])}")
        (spark.createDataFrame([(_name(b),) for b in some], "batch string").coalesce(1)
              .write.mode("append").parquet(f"{folder}/commits"))
    if len(now) < len(todo):
        raise LoadStopped(f"stopped after {len(now)} batches")
    staged = spark.read.schema(f"{fl.FLIGHTS_SCHEMA}, src_seq bigint").parquet(f"{folder}/staged/*")
    fl.write_latest(staged, f"{folder}/flights")
    return fl.read_flights(spark, f"{folder}/flights")

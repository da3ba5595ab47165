"""Global 1-based positions without gathering rows into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import cut_lineage


def _asc(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_seq(df: DataFrame, order: Sequence, name: str = "seq",
             partitions: int | None = None) -> DataFrame:
    """Add ``name``: each row's 1-based position in ``order``.

    A window ``row_number()`` with no partition would move every row to
    one task.  Instead the rows are range-partitioned on ``order`` (which
    splits a busy key range across tasks), sorted within partitions and
    tagged with their partition and an id that grows within it.  The tagged
    rows are checkpointed so every later read sees the same partitions;
    per-partition counts (one row per partition, so a table whose size is
    bounded by the partition count) give each partition's starting offset,
    which is broadcast back.  ``order`` should be unique for a
    deterministic numbering.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [_asc(c) for c in order]
    tagged = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_seq_part", F.spark_partition_id())
                .withColumn("_seq_row", F.monotonically_increasing_id()))
    tagged = cut_lineage(tagged)
    starts = (tagged.groupBy("_seq_part")
              .agg(F.count(F.lit(1)).alias("_seq_n"), F.min("_seq_row").alias("_seq_first"))
              .withColumn("_seq_start", F.coalesce(
                  F.sum("_seq_n").over(Window.orderBy("_seq_part")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    out = (tagged.join(F.broadcast(starts), "_seq_part")
           .withColumn(name, F.col("_seq_row") - F.col("_seq_first") + F.col("_seq_start") + 1))
    return out.drop("_seq_part", "_seq_row", "_seq_n", "_seq_first", "_seq_start")

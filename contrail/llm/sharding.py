"""Sharding: every shard gets the corpus's mixture of sources.

Rows are shuffled by a seeded hash and ranked within their source.  The rank
as a fraction of the source's rows spreads each source evenly over [0, 1);
sorting all rows by that fraction interleaves the sources in proportion, and
equal cuts of the sorted rows give shards that match the mixture, with row
counts at most one apart.  Only ids and sizes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.positions import bucket_count, running_totals, shuffled


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", source_col: str = "source",
                  text_col: str = "text", seed: int = 17) -> DataFrame:
    """One row per document: id, source, size, ``text_crc32``, shard and slot.

    ``size`` is the text's UTF-8 bytes plus 8 for its length (null texts count
    as empty).  A null source is a source of its own.  Slots number a shard's
    rows from 0.  Repeated rows get slots of their own; which of two equal rows
    gets which makes no difference.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit("")).alias("stratum"),
        (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = rows.withColumn("place", shuffled(seed, "id"))
    buckets = bucket_count(docs)
    ranked = running_totals(rows, ["stratum"], "place", ["id", "text_crc32", "size"], {"rank": F.lit(1)}, buckets)
    strata = docs.groupBy(F.coalesce(F.concat(F.lit("s"), F.col(source_col).cast("string")), F.lit(""))
                          .alias("stratum")).agg(F.count(F.lit(1)).alias("rows"))
    spread = (ranked.join(strata, "stratum")
              .withColumn("fraction", (F.col("rank") + 0.5) / F.col("rows")))
    total = docs.count()
    placed = running_totals(spread, [], "fraction", ["place", "stratum", "rank"], {"position": F.lit(1)}, buckets)
    shard = F.floor(F.col("position") * shards / F.lit(max(total, 1)))
    # Whole-number form of the cut, exact at any size: shard k starts at ceil(k * total / shards).
    first = F.floor((F.col("shard") * total + (shards - 1)) / shards)
    return (placed.withColumn("shard", shard.cast("int"))
            .select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "text_crc32", "shard",
                    (F.col("position") - first).cast("long").alias("slot")))

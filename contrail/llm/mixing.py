"""Mixing sources to target weights with a low-discrepancy schedule.

Each source is a stream of words in a seeded shuffled order, cut into blocks
of equally many words.  Golden-ratio points, mapped through the cumulative
shares of the sources, say which source each slot of the mix reads; the n-th
slot of a source reads its n-th block, starting over when the source ends.
Any stretch of the mix thus comes close to the target shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.positions import ROWS_PER_BUCKET, bucket_count, running_totals, shuffled
from contrail.session import cut_lineage

WORDS_PER_BLOCK = 512
#: Neighbouring Fibonacci numbers: i * STEP / LATTICE mod 1 are golden-ratio points in whole numbers.
LATTICE, STEP = 1_836_311_903, 1_134_903_170
CELLS = 4096


def word_count(text: Column | str) -> Column:
    """Words between ASCII white space; 0 for null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Number the sources and set each one's target.

    ``sizes`` has ``source`` and ``source_size``.  Sources in code-point order
    (null last) take ``weights`` in turn and split ``share`` of all words by
    weight; a target stops at ``epochs`` times its source's size and the
    excess goes to the others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    limit, weight = F.col("limit"), F.col("weight")
    fill = Window.orderBy(limit / weight, "source_no")
    numbered = (sizes.withColumn("source_no", F.row_number().over(ordered))
                .withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                                   F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1))
                .withColumn("limit", F.col("source_size") * float(epochs)))
    # Fill up in order of limit / weight: once one source keeps below its limit, all later ones do.
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(Window.partitionBy()) * float(share)
              - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum(weight).over(fill.rowsBetween(0, Window.unboundedFollowing)))
    return (numbered.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * weight <= limit, F.col("level")))
                        .over(Window.partitionBy()))
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * weight, limit)))
            .select("source", "source_no", "source_size", "target"))


def schedule(targets: DataFrame, block: int) -> DataFrame:
    """The mix as slots: ``source_no``, the block to read, how many of its
    words, and the slot's place in the mix."""
    words, size = F.round("target").cast("long"), F.col("source_size")
    per_pass = F.ceil(size / block)
    need = (targets.filter((size > 0) & (F.round("target") > 0)).withColumn("words", words)
            .withColumn("passes", F.floor(F.col("words") / size)).withColumn("per_pass", per_pass)
            .withColumn("rest", F.col("words") - F.col("passes") * size)
            .withColumn("slots", F.col("passes") * F.col("per_pass") + F.ceil(F.col("rest") / block)))
    total = need.agg(F.sum("slots")).first()[0] or 0
    upto = Window.orderBy("source_no")
    shares = (need.withColumn("high", F.sum("slots").over(upto) / F.lit(float(max(total, 1))))
              .withColumn("low", F.col("high") - F.col("slots") / F.lit(float(max(total, 1)))))
    cells = shares.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    points = (need.sparkSession.range(total)
              .withColumn("point", F.pmod(F.pmod("id", F.lit(LATTICE)) * STEP, F.lit(LATTICE)) / F.lit(float(LATTICE)))
              .withColumn("cell", F.floor(F.col("point") * CELLS)).withColumn("place", F.col("id") / max(total, 1))
              .join(cells, "cell").filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))))
    ranked = running_totals(points.select("id", "place", "source_no"), ["source_no"], "place", ["id"],
                            {"rank": F.lit(1)}, total // ROWS_PER_BUCKET + 1)
    ranked = cut_lineage(ranked.select("source_no", "rank", F.col("id").alias("slot")))
    # The points give a source a few slots more or less than it needs: drop the former, append the latter.
    had = ranked.groupBy("source_no").agg(F.count(F.lit(1)).alias("had"))
    short = (need.join(had, "source_no", "left").withColumn("had", F.coalesce("had", F.lit(0)))
             .filter(F.col("had") < F.col("slots"))
             .select("source_no", F.explode(F.sequence(F.col("had"), F.col("slots") - 1)).alias("rank"),
                     F.lit(total).cast("long").alias("slot")))
    return (ranked.unionByName(short)
            .join(need.select("source_no", "slots", "passes", "per_pass", "rest"), "source_no")
            .filter(F.col("rank") < F.col("slots"))
            .select("source_no", "slot", F.pmod("rank", "per_pass").alias("block"),
                    F.when(F.floor(F.col("rank") / F.col("per_pass")) < F.col("passes"), F.lit(None))
                    .otherwise(F.col("rest")).cast("long").alias("stop")))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, epochs: float = 2.0,
        id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
        block: int = WORDS_PER_BLOCK, seed: int = 23) -> DataFrame:
    """How much of each document the mix takes.

    One row per document: id, ``size`` (words), ``source_size``, ``target``
    (its source's), ``taken`` (words the mix reads, repeats counted) and
    ``copies`` (how often the mix reads the document's first word).  Null and
    empty texts have size 0 and are never taken; a null source is a source of
    its own, last in order.  Repeated rows count as documents of their own.
    """
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                                   word_count(F.col(text_col).cast("string")).alias("size")))
    targets = cut_lineage(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights, share, epochs))
    placed = (rows.withColumnRenamed("source", "_source")
              .join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("_source")
              .withColumn("place", shuffled(seed, "id")))
    placed = running_totals(placed, ["source_no"], "place", ["id", "size"],
                            {"start": F.col("size"), "row_no": F.lit(1)}, bucket_count(rows))
    end = F.col("start") + F.col("size")
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(
        F.floor(F.col("start") / block), F.floor((end - 1) / block)))))
    slots = schedule(targets, block)
    first = F.greatest(F.col("start"), F.col("block") * block)
    last = F.least(end, (F.col("block") + 1) * block, F.coalesce("stop", end))
    read = F.when(F.col("slot").isNotNull(), F.greatest(last - first, F.lit(0))).otherwise(F.lit(0))
    opens = (F.floor(F.col("start") / block) == F.col("block")) & (read > 0)
    return (pieces.join(slots, ["source_no", "block"], "left")
            .groupBy("source_no", "row_no", "id", "size", "source_size", "target")
            .agg(F.sum(read).cast("long").alias("taken"), F.sum(F.when(opens, 1).otherwise(0)).cast("int").alias("copies"))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken", "copies"))

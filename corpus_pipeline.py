"""The corpus pipeline: from raw documents to token ids.

Five stages, each over all that the one before it kept: quality rules, removal
of near-duplicates, removal of repeated passages, mixing of the sources, and
BPE encoding.  Every stage's result is written as Parquet and read back as the
next stage's input, so a lost executor costs at most one stage.

All stages treat a null text as empty, keep columns they do not know, and give no rows
for an empty table.  Documents that share an id, a null one included, are kept or
dropped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import bpe, mixing, near_dedup, quality_rules, suffix_dedup
from contrail.llm.jobs import tokenizer
from contrail.session import fresh_dir


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is among ``chosen``; a null id matches a null id."""
    docs, ids = docs.alias("docs"), chosen.select("doc_id").alias("ids")
    return docs.join(ids, F.col("docs.doc_id").eqNullSafe(F.col("ids.doc_id")), "left_semi")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules or the basic limits reject.

    Empty texts are too short and go; copies of one text are judged alike."""
    rules = quality_rules.learn_rules(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _only(docs, quality_rules.judge(quality_rules.text_statistics(docs), rules).filter("kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without words have no duplicates and stay."""
    return _only(docs, near_dedup.near_duplicates(docs).filter("kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing left go."""
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = suffix_dedup.remove_repeats(docs, carry=rest, whole_characters=True)
    return (cut.filter(F.length("kept") > 0).withColumn("text", F.col("kept").cast("string"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    A null source is one of its own; each document is taken twice at most."""
    copies = mixing.mix(docs).groupBy("doc_id").agg(F.max("copies").alias("copies")).filter("copies > 0").alias("mix")
    joined = docs.alias("docs").join(copies, F.col("docs.doc_id").eqNullSafe(F.col("mix.doc_id")))
    whole = F.struct(*[F.col(f"docs.`{c}`") for c in docs.columns])
    return joined.select(F.explode(F.array_repeat(whole, F.col("mix.copies").cast("int"))).alias("doc")).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, tokenizer(), carry=["lang", "source"])


STAGES = [("quality rules", keep_good), ("near-duplicates", keep_one_of_each), ("repeated passages", cut_repeats),
          ("source mix", mix_to_weights), ("BPE encoding", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

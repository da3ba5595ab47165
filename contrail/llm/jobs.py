"""Corpus jobs: each takes a Spark session and a folder with the tables
``documents``, ``labels``, ``pages`` and ``embeddings``, and returns its result as a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import (bpe, collocations, fingerprints, license_scan, mixing, near_dedup, quality_rules, sharding,
                          suffix_dedup, token_counts, toxicity, url_filters, whitening)

#: Host and path prefixes with their verdicts; the longest that fits wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 24
#: Documents with more tokens do not fit the context of the models trained here.
TOKEN_LIMIT = 2048


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer() -> str:
    """The word BPE tokenizer from the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    docs = _read(spark, folder, "documents")
    rules = quality_rules.learn_rules(docs, _read(spark, folder, "labels"))
    return quality_rules.judge(quality_rules.text_statistics(docs), rules)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return url_filters.judge_urls(_read(spark, folder, "pages"), URL_RULES)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as sizes and a digest."""
    cut = suffix_dedup.remove_repeats(_read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that every document is, and the licence notices it holds."""
    return license_scan.scan_licenses(_read(spark, folder, "documents"))


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a half-overwritten version, compared."""
    return fingerprints.fingerprint_edits(_read(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the decoded text."""
    model = tokenizer()
    coded = bpe.decode(bpe.encode(_read(spark, folder, "documents"), model), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix(_read(spark, folder, "documents"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one that stays."""
    return near_dedup.near_duplicates(_read(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; all shards hold the same mix of sources."""
    return (sharding.assign_shards(_read(spark, folder, "documents"), SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    Rows whose crc32 of the id leaves 1 when divided by 3 are held out."""
    docs, held_out = _read(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    lexicon = toxicity.learn_lexicon(docs, _read(spark, folder, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it is too long for a model."""
    counts = token_counts.count_tokens(_read(spark, folder, "documents"), tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together far more often than by chance."""
    return collocations.mine_collocations(_read(spark, folder, "documents"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened components, one row each."""
    rows = whitening.whiten(_read(spark, folder, "embeddings"))
    return rows.select("vec_id", F.posexplode("whitened").alias("component", "whitened"), "n", "deviation",
                       "explained", "identity_error").select(
        "vec_id", (F.col("component") + 1).alias("component"), "n", "deviation", "whitened",
        F.col("explained")[F.col("component")].alias("explained"), "identity_error")

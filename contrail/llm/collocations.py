"""Phrases whose words occur together far more often than by chance.

To count every phrase of up to ``longest`` words is to count all suffixes of the
corpus, each cut after that many words.  Their tree does not fit in one place, so it
is partitioned by how suffixes begin:

1. First words are counted in a fixed number of buckets, and buckets are packed into
   groups that fit a memory budget.  A bucket above the budget is split further, by
   whole suffixes.
2. Scan tasks send each distinct suffix once, with its count, to its group.
3. Each group builds its subtree on its own: suffixes in order, where every run with
   a common beginning is a node and the sum of its leaves is the phrase's count.
4. The few counts of nodes that were split are added up, and phrases are scored with
   the counts of their parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm import texts
from contrail.llm.blocks import by_number
from contrail.operators import join_small
from contrail.session import fresh_dir

BUCKETS = 1 << 16
GROUP_SUFFIXES = 250_000
CHUNK_BYTES = 1 << 20
RANK_PARTS = 64
UNKNOWN = "und"

BREAK = np.zeros(256, bool)  # ends a piece; phrases do not reach across
BREAK[[*b".,;:!?\x0A\x0B\x0C\x0D"]] = True
BLANK = BREAK.copy()
BLANK[[9, 32]] = True
SPACE = pa.scalar(" ", pa.large_string())


class Suffixes:
    """The suffixes of a run of words: the distinct words, and per suffix its words' numbers (0: none)."""

    def __init__(self, words: pa.Array, joined: np.ndarray, count: int, longest: int):
        coded = words.dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
        self.words = coded.dictionary
        self.marks = np.array([0, *map(crc32, self.words.cast(pa.large_binary()).to_pylist())], np.uint64)
        self.columns, goes_on = [codes[:count]], np.ones(count, bool)
        for i in range(1, longest):
            following = np.zeros(count, np.int64)
            goes_on &= joined[i - 1:i - 1 + count]
            at = np.flatnonzero(goes_on)
            following[at] = codes[at + i]
            self.columns.append(following)

    def buckets(self, first: np.ndarray) -> np.ndarray:
        return (texts.mix(self.marks[first]) % np.uint64(BUCKETS)).astype(np.int64)


def _suffixes(batch: pa.RecordBatch, longest: int) -> Iterator[tuple[str, Suffixes]]:
    """All suffixes of a batch's texts, by language and in runs of bounded length."""
    most = (1 << 62 // longest) - 2 * longest  # so that a suffix's numbers fit one 64-bit key
    langs = batch.column(0).dictionary_encode()
    for lang, rows in by_number(langs.indices.to_numpy(zero_copy_only=False)):
        for _, _, data, offsets in texts.chunks(batch.column(1).take(pa.array(rows)), CHUNK_BYTES):
            inside = ~BLANK[data]
            starts, ends, first = texts.spans(inside, offsets)
            piece = np.cumsum(BREAK[data], dtype=np.int32)[starts] if len(starts) else starts
            joined = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
            joined[first[1:][first[1:] > 0] - 1] = False
            places = np.concatenate([[0], np.cumsum(ends - starts)])
            words = pa.Array.from_buffers(pa.large_string(), len(starts), [
                None, pa.py_buffer(places), pa.py_buffer(texts.LOWER[data[inside]])])
            for a in range(0, len(words), most):
                count = min(most, len(words) - a)
                reach = np.append(joined[a:a + count + longest], np.zeros(longest, bool))
                yield langs.dictionary[lang].as_py(), Suffixes(words[a:a + count + longest], reach, count, longest)


def _plan(counts: dict[int, int], budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Per bucket its first group and over how many groups it is split."""
    sizes = np.zeros(BUCKETS, np.int64)
    sizes[list(counts)] = list(counts.values())
    split = np.maximum(-(-sizes // budget), 1)
    light = split == 1
    packed = np.cumsum(np.where(light, sizes, 0)) // budget
    own = np.cumsum(np.where(light, 0, split)) - split + packed[-1] + 1
    return np.where(light, packed, own), split


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 3, least: int = 10,
                  budget: int = GROUP_SUFFIXES) -> DataFrame:
    """How often every phrase of up to ``longest`` words occurs, per language.

    Returns ``lang``, ``phrase`` (words joined by one space), ``size`` (words in it) and
    ``total`` for phrases with a total of ``least`` or more; the row of size 0 holds the
    language's number of words.  See ``mine_collocations`` for words and languages.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, found in _suffixes(batch, longest):
                sizes += np.bincount(found.buckets(found.columns[0]), minlength=BUCKETS)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used])], ["bucket", "total"])

    weights = source.mapInArrow(weigh, "bucket long, total long").groupBy("bucket").agg(F.sum("total"))
    group_of, split = _plan({r[0]: r[1] for r in weights.collect()}, budget)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, found in _suffixes(batch, longest):
                base, keys = len(found.words) + 1, found.columns[0]
                for column in found.columns[1:]:
                    keys = keys * base + column
                keys, totals = np.unique(keys, return_counts=True)
                columns = []
                for _ in range(longest):
                    columns.insert(0, keys % base)
                    keys = keys // base
                whole = np.zeros(len(totals), np.uint64)
                for column in columns:
                    whole = texts.mix(whole * texts.BASE + found.marks[column])
                bucket = found.buckets(columns[0])
                group = group_of[bucket] + (whole % split[bucket].astype(np.uint64)).astype(np.int64)
                group = np.where(split[bucket] > 1, -group - 1, group)  # below 0: other groups hold parts of its nodes
                words = [found.words.take(pa.array(c - 1, mask=c == 0)) for c in columns]
                phrase = pc.binary_join_element_wise(*words, SPACE, null_handling="skip")
                yield pa.RecordBatch.from_arrays([pa.array(group), pa.array([lang] * len(group), pa.string()),
                                                  phrase.cast(pa.string()), pa.array(totals)],
                                                 ["group", "lang", "phrase", "total"])

    def subtree(leaves: pa.Table) -> pa.Table:
        whole = leaves.column("group")[0].as_py() >= 0
        langs = leaves.column("lang").combine_chunks().dictionary_encode()
        words = pc.split_pattern(leaves.column("phrase").combine_chunks().cast(pa.large_string()), " ")
        sizes = words.value_lengths().to_numpy(zero_copy_only=False)
        codes = np.zeros((longest + 1, len(sizes)), np.int64)
        codes[0] = langs.indices.to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(sizes)), sizes)
        column = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        codes[column + 1, row] = words.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False) + 1
        order = np.lexsort(codes[::-1])
        codes, totals = codes[:, order], leaves.column("total").to_numpy()[order]
        fresh, out = np.zeros(len(order), bool), []
        fresh[:1] = True
        for size in range(longest + 1):
            fresh[1:] |= codes[size, 1:] != codes[size, :-1]
            nodes = np.flatnonzero(fresh)
            total = np.add.reduceat(totals, nodes)
            keep = (total >= (least if size and (whole or size == longest) else 1)) & ((codes[size, nodes] > 0) | (size == 0))
            at = pa.array(order[nodes[keep]])
            phrase = pc.binary_join(pc.list_slice(words.take(at), 0, size), SPACE) if size else pa.array([""] * len(at))
            out.append(pa.table({"lang": langs.take(at).cast(pa.string()), "phrase": phrase.cast(pa.string()),
                                 "size": pa.array([size] * len(at), pa.int32()), "total": pa.array(total[keep], pa.int64())}))
        return pa.concat_tables(out)

    nodes = (source.mapInArrow(deal, "group long, lang string, phrase string, total long").groupBy("group")
             .applyInArrow(subtree, "lang string, phrase string, size int, total long"))
    return (nodes.groupBy("lang", "phrase", "size").agg(F.sum("total").alias("total"))
            .filter((F.col("size") == 0) | (F.col("total") >= least)))


# Whole numbers throughout; the products may pass 64 bits.
_SCORE = """(1000000BD * (cast(a as decimal(15, 0)) * cast(a as decimal(15, 0))))
            div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)))"""


def _words(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("_words", first, count), " ")


def mine_collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", longest: int = 3,
                      least: int = 10, top: int = 2000, budget: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    A to Z are lower-cased.  The characters ``.,;:!?`` and line ends cut a text into
    pieces, spaces and tabs a piece into words; phrases lie within a piece.  A phrase of
    2 to ``longest`` words counts from ``least`` occurrences on.  Cut in two after some
    word, it scores a million times its squared count over the product of its parts'
    counts, rounded down; its lowest score holds, and of equal ones the earliest cut.  A
    phrase goes if a longer one that counts holds it and occurs at least half as often.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its
    parts'), ``n`` (the language's words) and ``score``.  Equal scores are ranked by
    count, then by phrase.  Null and empty texts have no words; a null language is named
    ``und``.  Repeated rows count again, other columns are ignored, and an empty table
    gives no rows.
    """
    spark, path = docs.sparkSession, fresh_dir(docs.sparkSession, "phrases")
    count_phrases(docs, lang_col, text_col, longest, least, budget).write.parquet(path)
    phrases = spark.read.parquet(path)
    long = phrases.filter("size > 1").withColumn("_words", F.split("phrase", " "))

    cuts = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "size", F.col("total").alias("a"), "k", _words(1, F.col("k")).alias("head"),
        _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    for part, name in (("head", "l"), ("tail", "r")):
        known = phrases.filter(F.col("size").between(1, longest - 1))
        cuts = join_small(cuts, known.select("lang", F.col("phrase").alias(part), F.col("total").alias(name)),
                          ["lang", part], "inner")
    scored = (cuts.withColumn("score", F.expr(_SCORE)).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")))

    inner = (long.filter("size > 2").select("lang", "total", "_words", "size",
                                            F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("_n"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("_n") + 1)).alias("_at"))
             .groupBy("lang", _words(F.col("_at"), F.col("_n")).alias("phrase")).agg(F.max("total").alias("_longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .filter(F.coalesce(100 * F.col("_longer") < 50 * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score"))

    # The best of each part of a language first, so that no task sorts a whole language.
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    for by in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*best)).cast("long")).filter(
            F.col("rank") <= top)
    words = phrases.filter("size = 0").select("lang", F.col("total").alias("n"))
    return join_small(kept, words, "lang", "inner").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

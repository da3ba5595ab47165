"""URL filters: exact list membership from a cascade of Bloom filters.

The first filter holds the listed keys, the second those keys of the corpus
that the first lets through by mistake, the third the listed keys that the
second lets through, and so on until no mistake is left.  Over the keys the
cascade was built for, which are all keys of the corpus, it answers exactly.
Its size follows the list, not the corpus, so it is broadcast and pages are
judged without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import mix
from contrail.session import cut_lineage

#: Sites known for advertising, gambling, adult content and spam, which move between domains.
BLOCKED_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url))).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^([^?#]*)", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every list entry that could fit a URL, longest first: the host and its parent
    domains, each with the path's prefixes of the given lengths, and the labels of the
    host, with a space in front that tells them from domains."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)),
                      lambda p: p.isNotNull())
    keys = F.concat(F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p)))),
                    F.transform(labels, lambda x: F.concat(F.lit(" "), x)))
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("key"))))
    return F.when(host != "", F.transform(ranked, lambda x: x["key"])).otherwise(F.array().cast("array<string>"))


@dataclass
class Bloom:
    """A Bloom filter over pairs of 64-bit hashes."""

    level: int
    bits: int
    hashes: int
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        rows = [mix(a + np.uint64(self.level * 64 + i + 1) * (b | np.uint64(1))) % np.uint64(self.bits)
                for i in range(self.hashes)]
        return np.stack(rows)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.places(a, b)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def listed(cascade: Sequence[Bloom], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which keys the cascade lists: the number of filters a key passes is odd."""
    live, out = np.ones(len(a), bool), np.zeros(len(a), bool)
    for bloom in cascade:
        live[live] = bloom.holds(a[live], b[live])
        out[live] = ~out[live]
    return out


def _hashed(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _fill(bloom: Bloom, keys: DataFrame) -> Bloom:
    """Set the bits of ``keys``; tasks send words of the filter, merged by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(bloom.bits // 64 + 1, np.uint64)
        for batch in batches:
            at = bloom.places(_hashed(batch.column(0)), _hashed(batch.column(1))).ravel()
            np.bitwise_or.at(words, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        used = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(words[used].view(np.int64))], ["word", "bits"])

    found = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    bloom.words = np.zeros(bloom.bits // 64 + 1, np.uint64)
    bloom.words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bloom


def _passing(bloom: Bloom, keys: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(bloom.holds(_hashed(batch.column(0)), _hashed(batch.column(1)))))

    return cut_lineage(keys.mapInArrow(run, "a long, b long"))


def build_cascade(listed_keys: DataFrame, universe: DataFrame) -> list[Bloom]:
    """A cascade that answers exactly for all of ``universe``.

    Both have columns ``a`` and ``b``, two hashes of a key.  The first filter's
    error rate shrinks as the corpus outgrows the list, so that the mistakes to
    correct stay fewer than the listed keys and the cascade is bounded by them.
    """
    inside = cut_lineage(listed_keys.distinct())
    outside = universe.join(inside, ["a", "b"], "left_anti")
    n_in, n_out, cascade = inside.count(), outside.count(), []
    while n_in:
        rate = min(0.5, n_in / (math.sqrt(2) * n_out)) if not cascade and n_out else 0.5
        bits = max(64, math.ceil(-n_in * math.log(rate) / math.log(2) ** 2))
        bloom = _fill(Bloom(len(cascade), bits, max(1, round(-math.log2(rate)))), inside)
        cascade.append(bloom)
        inside, outside = _passing(bloom, outside), inside
        n_in = inside.count()
    return cascade


def judge_urls(pages: DataFrame, rules: Mapping[str, str], blocked_sites: Sequence[str] = BLOCKED_SITES,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Host, path, fitting rule and verdict of every URL.

    ``rules`` maps a host and path prefix, such as ``example.com/de/``, to
    ``block`` or ``allow``.  A rule fits its host and all subdomains if the
    path starts with the rule's; the longest wins.  Without a rule, a URL is
    blocked if a label of its host is among ``blocked_sites``, under whichever
    domain, and allowed otherwise, as are null URLs and URLs without a host.
    """
    spark = pages.sparkSession
    lists = {"block": [r for r, v in rules.items() if v == "block"],
             "allow": [r for r, v in rules.items() if v == "allow"], "site": [f" {x}" for x in blocked_sites]}
    lengths = sorted({0, *(len(r) - r.index("/") for r in rules if "/" in r)})
    host, path = url_parts(F.col(url_col).cast("string"))
    parts = (pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
             .withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths))
             .withColumn("a", F.transform("keys", lambda k: F.xxhash64(k)))
             .withColumn("b", F.transform("keys", lambda k: F.xxhash64(F.lit(1), k))))
    universe = cut_lineage(parts.select(F.explode(F.arrays_zip("a", "b")).alias("k")).select("k.a", "k.b").distinct())
    cascades = {}
    for name, keys in lists.items():
        table = spark.createDataFrame([(k,) for k in keys], "k string")
        cascades[name] = build_cascade(table.select(F.xxhash64("k").alias("a"), F.xxhash64(F.lit(1), "k").alias("b")),
                                       universe)
    shared = spark.sparkContext.broadcast(cascades)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_hashed(batch.column(c).flatten()) for c in ("a", "b"))
            sizes = batch.column("a").value_lengths().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            out = [batch.column(c) for c in ("id", "host", "path", "keys")]
            for name in lists:
                hit = np.flatnonzero(listed(shared.value[name], a, b))[::-1]
                first = np.zeros(len(sizes), np.int64)
                first[row[hit]] = place[hit] + 1  # the longest key is written last
                out.append(pa.array(first))
            yield pa.RecordBatch.from_arrays(out, ["id", "host", "path", "keys", *lists])

    kind = pages.schema[id_col].dataType.simpleString()
    found = parts.mapInArrow(run, f"id {kind}, host string, path string, keys array<string>, "
                                  "block long, allow long, site long")
    best = F.least(*(F.when(F.col(c) > 0, F.col(c)) for c in ("block", "allow")))
    return (found.withColumn("best", best)
            .select(F.col("id").alias(id_col), "host", "path",
                    F.when(F.col("best").isNotNull(), F.get("keys", F.col("best") - 1)).alias("rule"),
                    F.when(F.col("best").isNotNull(), F.when(F.col("best") == F.col("block"), "block").otherwise("allow"))
                    .when(F.col("site") > 0, "block").otherwise("allow").alias("verdict")))

"""Near-duplicate removal: SuperMinHash signatures, banding, full verification.

Every text is a set of word shingles.  SuperMinHash gives each element one
value per signature slot through a permutation of the slots, which lowers the
variance of the estimate, and stops once no slot can improve.  Texts with equal
sets collapse to one.  Texts that agree on a whole band of slots are candidates;
their signatures join them into clusters with a wide margin below the threshold,
and inside a cluster the links are confirmed on the full sets.  Groups are the
connected parts of the confirmed links, found by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import texts
from contrail.llm.union_find import linked_groups
from contrail.operators.joins import join_small
from contrail.session import cut_lineage

SHINGLE = 5
#: Bands of slots.  A pair of similarity 0.75 misses all bands twice in a million, and
#: sets of three or four shingles about three times in ten thousand.
BANDS, ROWS = 48, 5
SLOTS = 241  # a prime above BANDS * ROWS, so that steps of any size visit every slot
#: Slots of which one byte each is kept to compare signatures, and five standard
#: errors of that estimate, by which clusters stay below the threshold.
COMPARED, MARGIN = 120, 0.2
GROUP = 2000
CHUNK_BYTES = 1 << 20


def shingles(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct hashed shingles of each text of a chunk, and where each text's start."""
    for _, _, data, offsets in texts.chunks(column, CHUNK_BYTES):
        data = texts.LOWER[data]
        starts, ends, first = texts.words(data, offsets)
        hashes = texts.span_hashes(texts.running_sums(data), starts, ends)
        windows, at = texts.word_windows(hashes, first, SHINGLE, True)
        cut = np.searchsorted(at, first)
        sets = [texts.distinct(windows[a:b]) for a, b in zip(cut[:-1], cut[1:])]
        yield np.concatenate([windows[:0], *sets]), np.cumsum([0, *map(len, sets)])


def super_min_hash(elements: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` values per set; empty sets keep the largest value.

    In round j every element offers ``j + random`` to the next slot of its own
    permutation.  A set is done when all its slots hold values below j + 1.
    """
    n = len(first) - 1
    out = np.full(n * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    base = np.repeat(np.arange(n) * SLOTS, np.diff(first))
    step = ((elements >> np.uint64(20)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    slot = (elements % np.uint64(SLOTS)).astype(np.int64)
    for j in range(SLOTS):
        value = (texts.mix(elements + texts.powers(SLOTS + 1)[j + 1]) >> np.uint64(32)) | np.uint64(j << 32)
        np.minimum.at(out, base + slot, value)
        live = (out.reshape(n, SLOTS).max(axis=1) >> np.uint64(32)) > j
        keep = live[base // SLOTS]
        if not keep.any():
            break
        if not keep.all():
            elements, base, step, slot = elements[keep], base[keep], step[keep], slot[keep]
        slot = slot + step
        slot[slot >= SLOTS] -= SLOTS
    return out.reshape(n, SLOTS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for elements, first in shingles(batch.column(1)):
            values, sizes = super_min_hash(elements, first), np.diff(first)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            for i in range(ROWS):
                bands = texts.mix(bands * texts.BASE + values[:, i:BANDS * ROWS:ROWS])
            bands = texts.mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            full = sizes > 0
            ends = np.concatenate([[0], np.cumsum(full * BANDS)])
            sums = [np.append(np.uint64(0), np.cumsum(x, dtype=np.uint64)) for x in (elements, texts.mix(elements))]
            digest = [f"{a:016x}{b:016x}" if f else None for a, b, f in
                      zip(*((s[first[1:]] - s[first[:-1]]).tolist() for s in sums), full)]
            short = (texts.mix(values[:, :COMPARED]) & np.uint64(255)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(done, len(sizes)), pa.array(sizes, pa.int64()), pa.array(digest, pa.string()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands[full].ravel())),
                pa.array([x.tobytes() for x in short], pa.binary())], ["id", "n_shingles", "digest", "bands", "short"])
            done += len(sizes)


def _spanning(n: int, row_links) -> list[tuple[int, int]]:
    """Links that connect what all links connect; stops once everything is."""
    label, out = np.arange(n), []
    for i in range(n):
        for j in np.flatnonzero(row_links(i) & (label != label[i])):
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                out.append((i, int(j)))
        if len(out) == n - 1:
            break
    return out


def _edges(ids: list, links: list[tuple[int, int]]) -> tuple[list, list]:
    return [ids[i] for i, _ in links], [ids[j] for _, j in links]


def _similar_signatures(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for members in batch.column(0).to_pylist():
                members.sort(key=lambda m: m["id"])  # lists that share documents then give the same links
                x = np.frombuffer(b"".join(m["short"] for m in members), np.uint8).reshape(-1, COMPARED)
                a, b = _edges([m["id"] for m in members],
                              _spanning(len(x), lambda i: (x == x[i]).mean(axis=1) >= threshold))
                src += a
                dst += b
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])
    return run


def _similar_sets(percent: int):
    def run(table: pa.Table) -> pa.Table:
        parts = list(shingles(table.column("text")))
        elements = np.concatenate([e for e, _ in parts])
        sizes = np.concatenate([np.diff(f) for _, f in parts])
        first = np.cumsum(sizes) - sizes
        known = texts.distinct(elements)
        place, mine = np.searchsorted(known, elements), np.zeros(len(known), np.int64)

        def links(i: int) -> np.ndarray:
            own = place[first[i]:first[i] + sizes[i]]
            mine[own] = 1
            both = np.add.reduceat(mine[place], first)
            mine[own] = 0
            return 100 * both >= percent * (sizes + sizes[i] - both)

        src, dst = _edges(table.column("id").to_pylist(), _spanning(len(sizes), links))
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})
    return run


def _confirmed(members: DataFrame, percent: int, group: int) -> DataFrame:
    """Links between documents of one cluster whose full sets are similar enough.

    ``members`` has id, text, component and size.  Clusters above ``group``
    documents are split: first each part meets the cluster's first document,
    which joins nearly all copies; then the documents left over meet every part.
    """
    def check(df: DataFrame, *key: str) -> DataFrame:
        return df.groupBy(*key).applyInArrow(_similar_sets(percent), "src long, dst long")

    small = check(members.filter(F.col("size") <= group), "component")
    large = members.filter(F.col("size") > group)
    if large.isEmpty():
        return small
    parts = F.ceil(F.col("size") / group)
    large = large.withColumn("part", F.pmod(F.xxhash64("id"), parts))
    pivots = large.filter(F.col("id") == F.col("component")).withColumn(
        "part", F.explode(F.filter(F.sequence(F.lit(0), parts - 1), lambda p: p != F.col("part"))))
    star = cut_lineage(check(large.unionByName(pivots), "component", "part"))
    label = linked_groups(star).withColumnRenamed("component", "label")
    labelled = large.join(label, "id", "left").withColumn("label", F.coalesce("label", "id"))
    main = (labelled.groupBy("component", "label").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("component").agg(F.max(F.struct("n", "label"))["label"].alias("main")))
    rest = (labelled.join(main, "component").filter(F.col("label") != F.col("main")).select(*large.columns))
    chunks = rest.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / group).alias("chunks"))
    rest = rest.join(chunks, "component").withColumn("chunk", F.pmod(F.xxhash64(F.lit(1), "id"), "chunks"))
    spread = rest.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
    met = (large.join(chunks, "component")
           .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
           .unionByName(spread).dropDuplicates(["id", "part", "chunk"]))
    return small.unionByName(star).unionByName(check(met, "component", "part", "chunk"))


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text",
                    group: int = GROUP) -> DataFrame:
    """Groups of texts whose shingle sets share ``percent`` of their union.

    One row per document: id, ``n_shingles``, ``component_id`` (the smallest
    id of its group) and ``kept`` (true for that document).  A text with fewer
    words than a shingle is one shingle; null and empty texts link with
    nothing.  Repeated rows are all kept or all dropped; rows with a null id
    are kept and link with nothing.  Integer ids are expected.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(source.mapInArrow(
        _signatures, "id long, n_shingles long, digest string, bands array<long>, short binary"))
    # One row per distinct set: the others differ in their id only.
    leads = cut_lineage(signed.filter(F.col("digest").isNotNull() & F.col("id").isNotNull()).groupBy("digest")
                        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("short").alias("short")))
    keys = leads.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("lead")).filter("n > 1")
    found = cut_lineage(keys.join(shared, "key"))
    lists = (found.filter(F.col("n") <= group).groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"))
             .select("ids").distinct().select(F.xxhash64("ids").alias("list"), F.explode("ids").alias("id")))
    close = (lists.join(leads.select("id", "short"), "id").groupBy("list")
             .agg(F.collect_list(F.struct("id", "short")).alias("members")).select("members")
             .mapInArrow(_similar_signatures(percent / 100 - MARGIN), "src long, dst long"))
    # Too many for one list: all stay candidates, to be told apart on their sets.
    crowd = found.filter((F.col("n") > group) & (F.col("id") != F.col("lead"))).select(
        F.col("lead").alias("src"), F.col("id").alias("dst"))
    edges = cut_lineage(close.unionByName(crowd).distinct())
    clusters = cut_lineage(linked_groups(edges))
    sizes = clusters.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = join_small(source, clusters.join(sizes, "component"), "id", "inner").dropDuplicates(["id"])
    links = cut_lineage(_confirmed(members, percent, group))
    named = (leads.select("digest", "id").join(linked_groups(links), "id", "left")
             .select("digest", F.coalesce("component", "id").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (signed.select("id", "n_shingles", "digest").join(named, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))

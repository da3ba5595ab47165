"""Document fingerprints from closed syncmers.

A closed syncmer is a substring whose smallest inner substring, by hash, is its
first or its last.  That depends on nothing outside it, so equal passages give
equal anchors wherever they stand and whatever surrounds them.  A fingerprint keeps the
hashes of all anchors in the order of their positions, about a third of the text's
size, and two fingerprints can be compared without the texts: they are as alike as
the longest run of anchors that both have in the same order.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm import texts
from contrail.llm.blocks import blocks_for, from_bytes, pack

LENGTH, INNER = 32, 8
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 16 << 20
LAST = np.iinfo(np.int64).max


def syncmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes of the closed syncmers of each text of a chunk."""
    n = len(data)
    if n < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    sums, inverse = texts.running_sums(data), texts.powers(n, True)
    inner = (texts.mix((sums[INNER:] - sums[:-INNER]) * inverse[:n - INNER + 1]) >> np.uint64(32)).astype(np.uint32)
    last = LENGTH - INNER
    low = inner[:len(inner) - last].copy()
    for i in range(1, last + 1):
        np.minimum(low, inner[i:len(inner) - last + i], out=low)
    closed = (low == inner[:len(low)]) | (low == inner[last:])
    leaving = (offsets[1:, None] - np.arange(1, LENGTH)).ravel()
    closed[leaving[(leaving >= 0) & (leaving < len(closed))]] = False
    at = np.flatnonzero(closed)
    return at, (texts.mix((sums[at + LENGTH] - sums[at]) * inverse[at]) >> np.uint64(32)).astype(np.uint32)


def fingerprints(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Per text, the hashes of its anchors in text order.

    Texts too short for a syncmer have one anchor, the hash of the whole text;
    empty and null texts have none.  A huge text is read in slices that overlap by
    less than a syncmer, which finds the same anchors.
    """
    out = []
    for _, _, data, offsets in texts.chunks(column):
        if len(data) > SLICE_BYTES and len(offsets) == 2:
            parts = [data[i:i + SLICE_BYTES + LENGTH - 1] for i in range(0, len(data) - LENGTH + 1, SLICE_BYTES)]
            out.append(np.concatenate([syncmers(x, np.array([0, len(x)]))[1] for x in parts]))
            continue
        at, hashes = syncmers(data, offsets)
        cut = np.searchsorted(at, offsets)
        whole = (texts.span_hashes(texts.running_sums(data), offsets[:-1], offsets[1:]) >> np.uint64(32)).astype(np.uint32)
        out += [hashes[a:b] if b > a else whole[i:i + 1][:offsets[i + 1] - offsets[i]]
                for i, (a, b) in enumerate(zip(cut[:-1], cut[1:]))]
    return out


def _numbered(anchors: np.ndarray) -> np.ndarray:
    """Each anchor with how often it has occurred before, so that repeats differ."""
    order = np.argsort(anchors, kind="stable")
    ranked = anchors[order]
    start = np.maximum.accumulate(np.where(np.append(True, ranked[1:] != ranked[:-1]), np.arange(len(ranked)), 0))
    out = np.empty(len(anchors), np.uint64)
    out[order] = ranked.astype(np.uint64) << np.uint64(32) | (np.arange(len(ranked)) - start).astype(np.uint64)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of two texts' anchors that both have in the same order, from 0 to 1.

    Insertions and deletions shift what follows but keep its order; passages that
    have changed places count once at most.  Two empty texts are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    _, i, j = np.intersect1d(_numbered(a), _numbered(b), assume_unique=True, return_indices=True)
    places = j[np.argsort(i)]
    if (places[1:] > places[:-1]).all():
        common = len(places)
    else:
        ends: list[int] = []  # per length, the smallest end of a rising run
        for place in places.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        common = len(ends)
    return 2 * common / (len(a) + len(b))


def _text(anchors: np.ndarray) -> str:
    return base64.b64encode(anchors.astype(">u4").tobytes()).decode()


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Fingerprint every text, and the text with its second half overwritten.

    The last half of the characters is replaced by as many (or all) from the
    start of the next document by id; after the last comes the first.  Returns
    id, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    and the likeness of the fingerprint to the edited text's (``near_edited``)
    and to the next document's (``near_next``).  Null texts count as empty.
    Documents with equal ids follow each other in text order; null ids come
    last.  Integer ids are expected.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    place = F.coalesce("id", F.lit(LAST))
    blocks = blocks_for(docs, text_col, block_bytes)
    ids = source.select(place.cast("double").alias("place"))
    bounds = np.array(sorted(set(ids.approxQuantile("place", [i / blocks for i in range(1, blocks)], 0.1 / blocks))
                             if blocks > 1 else []))

    def begins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy(zero_copy_only=False)
            block = np.searchsorted(bounds, key.astype(float), "right")
            used = np.unique(block)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(
                [key[block == b].min() for b in used], pa.int64())], ["block", "place"])

    # Each block also gets the first document of the next one, to end with.
    starts = (source.select(place.alias("place")).mapInArrow(begins, "block long, place long").groupBy("block")
              .agg(F.min("place")).toPandas().sort_values("block").to_numpy())
    firsts = dict(zip(starts[:, 1].tolist(), np.roll(starts[:, 0], 1).tolist()))

    def route(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        key = batch.column(0).fill_null(LAST).to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, key.astype(float), "right")
        lent = [(i, firsts[k]) for i, k in enumerate(key.tolist()) if k in firsts and len(firsts) > 1]
        return (np.concatenate([np.arange(len(key)), np.array([i for i, _ in lent], np.int64)]),
                np.concatenate([own, np.array([b for _, b in lent], np.int64)]))

    def run(held: pa.Table) -> pa.Table:
        block, rows = held.column("block")[0].as_py(), from_bytes(held.column("rows").to_pylist())
        keys, names = rows.column("id").fill_null(LAST).to_numpy(), rows.column("id").to_pylist()
        column = rows.column("text").to_pylist()
        own = np.searchsorted(bounds, keys.astype(float), "right") == block
        order = sorted(np.flatnonzero(own).tolist(), key=lambda i: (keys[i], column[i]))
        after = min(np.flatnonzero(~own).tolist(), key=lambda i: (column[i]), default=order[0])
        marks, out = fingerprints(rows.column("text")), []
        for start in range(0, len(order), 500):
            part = order[start:start + 500]
            following = (order[start + 1:start + 501] + [after])[:len(part)]
            edited = [column[i][:len(column[i]) - len(column[i]) // 2] + column[j][:len(column[i]) // 2]
                      for i, j in zip(part, following)]
            for i, j, text, mark in zip(part, following, edited, fingerprints(pa.array(edited, pa.string()))):
                out.append((names[i], len(column[i]), hashlib.sha256(text.encode()).hexdigest(), _text(marks[i]),
                            _text(mark), likeness(marks[i], mark), likeness(marks[i], marks[j])))
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=columns)

    columns = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return (pack(source, route).groupBy("block").applyInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double").withColumnRenamed("id", id_col))

"""Removal of passages that repeat an earlier document, byte for byte.

Every byte covered by a ``length``-byte string that also starts in a document
with a smaller id is removed.  Sorting all suffixes of a large corpus in one
place is not possible, so the work is split first:

1. Texts are dealt into blocks of a bounded size.  Each block picks anchors:
   short substrings with the smallest hash of some window of ``length`` bytes.
   Equal windows have equal anchors at equal places, so a repeated string
   always shows up as a shared anchor.
2. Anchors are dealt by hash; those that several blocks hold are reported back.
3. Blocks send the surroundings of shared anchors, once per distinct text, to
   the anchor's part.  An anchor found in very many blocks is dealt together with
   the text on either side instead, so that it spreads over all parts.
4. Each part runs the multi-document construction: strings are extended by one
   symbol each per round, from the last column to the first.  A round's stable
   sort by symbol is the collection's Burrows-Wheeler step, and the lengths of
   common prefixes are carried along.  Neighbours that share ``length`` symbols
   are repeats, and the smallest id among them keeps the string.
5. Blocks cut what the parts report.

The rounds stream through one part's shuffle files, so memory is bounded by
the part.  All steps are one Spark plan, in which the texts are shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm import texts
from contrail.llm.blocks import blocks_for, by_number, by_row, from_bytes, loosen, pack, squeeze

ANCHOR = 20
BLOCK_BYTES = 8 << 20
HOT_BLOCKS = 64
LAST = np.iinfo(np.int64).max


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """Minimum or maximum of every run of ``size`` values."""
    step = 1
    while step * 2 <= size:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:len(values) - (size - step)], values[size - step:]) if size > step else values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Anchor positions and hashes: of every window of ``length`` bytes within
    a text, the substrings of ``ANCHOR`` bytes with the smallest hash."""
    n, width = len(data), length - ANCHOR + 1
    if n < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = texts.running_sums(data)
    hashes = texts.mix((sums[ANCHOR:] - sums[:-ANCHOR]) * texts.powers(n, True)[:n - ANCHOR + 1])
    rank = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    low = _sliding(rank, width, np.minimum)
    leaving = (offsets[1:, None] - np.arange(1, length)).ravel()  # windows that leave their text
    low[leaving[(leaving >= 0) & (leaving < len(low))]] = 0
    edge = np.zeros(width - 1, np.uint32)
    at = np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), width, np.maximum) == rank)
    return at, hashes[at]


def repeats_by_column(strings: np.ndarray, low: np.ndarray, high: np.ndarray,
                      ids: np.ndarray, length: int) -> np.ndarray:
    """Which windows of the strings also occur, at the same column, under a smaller id.

    ``strings`` has one row of bytes per string, of which ``low`` to ``high``
    is text.  Each round puts one more symbol in front of every string, keeps
    the strings sorted by what has been read, and updates the common prefix of
    neighbours.  Returns marks by (column, string) for windows of ``length``.
    """
    m, width = strings.shape
    columns = np.ascontiguousarray(strings.T)
    order, common = np.arange(m), np.zeros(m, np.uint8)
    log = np.frexp(np.arange(m + 1))[1] - 1  # of interval lengths, rounded down
    lows = np.zeros((int(log[-1]) + 1, m), np.uint8)  # minima of common over 2**k neighbours
    found = np.zeros((width - length + 1, m), bool)
    for j in range(width - 1, -1, -1):
        symbols = columns[j][order]
        lows[0] = common
        step = np.argsort(symbols, kind="stable")
        # Neighbours u < v with the same symbol now share 1 + min(common[u+1..v]).
        for k in range(1, len(lows)):
            np.minimum(lows[k - 1, :-(1 << k >> 1)], lows[k - 1, 1 << k >> 1:], out=lows[k, :-(1 << k >> 1)])
        u, v = np.minimum(step[:-1], step[1:]), step[1:]
        k = log[np.maximum(v - u, 1)]
        shared = np.minimum(lows[k, np.minimum(u + 1, m - 1)], lows[k, v - (1 << k) + 1])
        ranked = symbols[step]
        longer = np.zeros(m, np.uint8)
        longer[1:] = np.where(ranked[1:] == ranked[:-1], shared + 1, 0)
        order, common = order[step], longer
        if j <= width - length:
            fits = ((low <= j) & (high >= j + length))[order]
            fresh = common < length
            fresh[0] = True
            owners = np.minimum.reduceat(np.where(fits, ids[order], LAST), np.flatnonzero(fresh))
            found[j, order] = fits & (owners[np.cumsum(fresh) - 1] < ids[order])
    return found


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list]:
    """Ids (null last), row keys, and the chunks of a block's texts with their anchors' rows."""
    ids = table.column("id").cast(pa.int64()).fill_null(LAST).to_numpy()
    keys, parts = np.zeros(len(ids), np.uint64), []
    for first, last, data, offsets in texts.chunks(table.column("text")):
        sums = texts.running_sums(data)
        keys[first:last] = texts.mix(texts.span_hashes(sums, offsets[:-1], offsets[1:])
                                     + ids[first:last].astype(np.uint64) * texts.BASE)
        parts.append((first, data, offsets))
    return ids, keys, parts


def _pack(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema=schema)


def _places(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Each hash's part, in the upper half, and 32 bits that tell it from others there."""
    return (hashes % np.uint64(parts)) << np.uint64(32) | hashes >> np.uint64(32)


def _parts(places: np.ndarray) -> np.ndarray:
    return (places >> np.uint64(32)).astype(np.int64)


_ANCHORS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("hashes", pa.binary())])
_SHARED = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("hashes", pa.binary()), ("hot", pa.binary())])
_STRINGS = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("strings", pa.binary()), ("ids", pa.binary()),
                      ("of", pa.binary()), ("texts", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())])
_CUTS = pa.schema([("block", pa.int32()), ("texts", pa.binary()), ("starts", pa.binary()), ("ends", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {'int' if f.type == pa.int32() else 'binary'}" for f in schema)


def _joined(column: pa.ChunkedArray, kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(loosen(x, kind) for x in column.to_pylist() if x)])


def _surroundings(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, length: int):
    """The bytes around each anchor that any window holding it can reach."""
    before, width = length - ANCHOR, 2 * length - ANCHOR
    text = np.searchsorted(offsets, at, "right") - 1
    start = at - before
    low = np.maximum(offsets[text] - start, 0)
    high = np.minimum(offsets[text + 1] - start, width)
    reach = np.arange(width)
    inside = (reach >= low[:, None]) & (reach < high[:, None])
    out = np.zeros((len(at), width + 2), np.uint8)
    out[:, :width] = np.where(inside, data[np.clip(start[:, None] + reach, 0, len(data) - 1)], 0)
    out[:, width], out[:, width + 1] = low, high
    return out, text, start - offsets[text]


def _halves(strings: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each string twice, for the windows that reach far to its anchor's left, and to its right.

    Returns the strings, which of ``strings`` they are, and a hash of the text on that
    side, which equal windows share.
    """
    width, before = strings.shape[1] - 2, length - ANCHOR
    side = before // 2
    left, right = strings.copy(), strings.copy()
    np.minimum(left[:, width + 1], before - side + length, out=left[:, width + 1])
    np.maximum(right[:, width], side, out=right[:, width])
    out = np.concatenate([left, right])
    near = _row_hashes(np.concatenate([strings[:, before - side:before], strings[:, length:length + side]]))
    near[len(left):] = texts.mix(near[len(left):] + texts.BASE)
    use = np.flatnonzero(out[:, width + 1].astype(np.int64) - out[:, width] >= length)
    return out[use], use % max(len(strings), 1), near[use]


def _row_hashes(strings: np.ndarray) -> np.ndarray:
    total = np.zeros(len(strings), np.uint64)
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, :strings.shape[1]] = strings
    for power, column in zip(texts.powers(padded.shape[1] // 8 + 1)[1:], padded.view(np.uint64).T):
        total += texts.mix(column + power) * power
    return texts.mix(total)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 50,
                   carry: Sequence[str] = (), whole_characters: bool = False,
                   block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Cut from each text what repeats a document with a smaller id.

    Returns one row per row of ``docs``: the id, the columns in ``carry``,
    ``kept`` (the remaining UTF-8 bytes, joined), ``n_bytes``, ``n_removed``
    and ``n_spans`` (maximal removed runs).  With ``whole_characters`` a
    character that loses a byte goes whole, so ``kept`` stays valid UTF-8.

    Null texts count as empty and keep nothing; texts shorter than ``length``
    are kept whole.  Rows with equal ids never cut each other; a null id
    counts as larger than all others.  Integer ids are expected.
    """
    rest = [docs[c] for c in carry]
    blocks = blocks_for(docs, text_col, block_bytes)
    source = docs.select(
        F.xxhash64(F.col(id_col), F.octet_length(text_col)).alias("key"),
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        (F.struct(*rest) if rest else F.lit(0)).alias("rest"))

    def pick(table: pa.Table) -> pa.Table:
        block, found = table.column("block")[0].as_py(), []
        for _, _, data, offsets in texts.chunks(from_bytes(table.column("rows").to_pylist()).column("text")):
            found.append(texts.distinct(anchors(data, offsets, length)[1]))
        found = texts.distinct(*found)
        places = texts.distinct(_places(found, blocks))
        return _pack([{"part": part, "block": block, "hashes": places[rows].astype(np.uint32).tobytes()}
                      for part, rows in by_number(_parts(places))], _ANCHORS)

    def match(table: pa.Table) -> pa.Table:
        part, held = table.column("part")[0].as_py(), [np.frombuffer(x, np.uint32) for x in table.column("hashes").to_pylist()]
        of = np.repeat(np.arange(len(held)), [len(x) for x in held])
        hashes = np.concatenate(held)
        ranked = np.sort(hashes)
        counts = np.searchsorted(ranked, hashes, "right") - np.searchsorted(ranked, hashes)
        out = []
        for i, block in enumerate(table.column("block").to_pylist()):
            mine = of == i
            out.append({"block": block, "part": part, "hashes": hashes[mine & (counts > 1)].tobytes(),
                        "hot": hashes[mine & (counts > HOT_BLOCKS)].tobytes()})
        return _pack(out, _SHARED)

    def surround(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _pack([], _STRINGS)
        block = table.column("block")[0].as_py()
        common, hot = (texts.distinct(*(
            np.frombuffer(x, np.uint32) | np.uint64(part) << np.uint64(32)
            for part, x in zip(shared.column("part").to_pylist(), shared.column(c).to_pylist()))) for c in ("hashes", "hot"))
        ids, keys, parts = _read(from_bytes(table.column("rows").to_pylist()))
        number = np.searchsorted(np.unique(keys), keys).astype(np.int32)  # the same whenever the block is read
        picked = []
        for first, data, offsets in parts:
            at, found = anchors(data, offsets, length)
            picked.append((first, data, offsets, at, _places(found, blocks)))
        every = np.concatenate([h for *_, h in picked] or [np.zeros(0, np.uint64)])
        common = texts.distinct(common, every[texts.later_copies(every)])  # also what only this block repeats
        strings, row, starts, places = [], [], [], []
        for first, data, offsets, at, found in picked:
            use = texts.among(found, common)
            if use.any():
                s, text, start = _surroundings(data, offsets, at[use], length)
                strings.append(s), row.append(text + first), starts.append(start), places.append(found[use])
        if not strings:
            return _pack([], _STRINGS)
        strings, row, starts, places = map(np.concatenate, (strings, row, starts, places))
        busy = texts.among(places, hot)
        if busy.any():
            more, of, near = _halves(strings[busy], length)
            strings = np.concatenate([strings[~busy], more])
            row = np.concatenate([row[~busy], row[busy][of]])
            starts = np.concatenate([starts[~busy], starts[busy][of]])
            places = np.concatenate([places[~busy], _places(texts.mix(places[busy][of] + near), blocks)])
        # Of equal strings, the smallest id asks for all; the others are repeats of it.
        same = _row_hashes(strings)
        order = np.lexsort((ids[row], same))
        fresh = np.concatenate([[True], same[order][1:] != same[order][:-1]])
        group = np.cumsum(fresh) - 1
        lead = order[fresh]
        asks = ids[row[order]] == ids[row[lead]][group]
        later = order[~asks]
        width = strings.shape[1] - 2
        low, high = strings[later, width].astype(np.int64), strings[later, width + 1].astype(np.int64)
        fits = high - low >= length
        out = [{"part": block, "block": block, "texts": squeeze(number[row[later[fits]]]),
                "starts": squeeze((starts[later] + low)[fits]), "ends": squeeze((starts[later] + high)[fits])}]
        asking, asked = order[asks], group[asks]
        part_of = _parts(places[lead])
        rows_of = dict(by_number(part_of[asked]))
        for part, leads in by_number(part_of):
            mine = rows_of[part]
            out.append({"part": part, "block": block, "strings": squeeze(strings[lead[leads]]),
                        "ids": squeeze(ids[row[lead[leads]]]),
                        "of": squeeze(np.searchsorted(leads, asked[mine]).astype(np.int32)),
                        "texts": squeeze(number[row[asking[mine]]]), "starts": squeeze(starts[asking[mine]])})
        return _pack(out, _STRINGS)

    def compare(table: pa.Table) -> pa.Table:
        width = 2 * length - ANCHOR
        rows = table.to_pylist()
        out = [{c: r[c] for c in _CUTS.names} for r in rows if r["strings"] is None]
        rows = [r for r in rows if r["strings"] is not None]
        if not rows:
            return _pack(out, _CUTS)
        strings = np.concatenate([loosen(r["strings"], np.uint8) for r in rows]).reshape(-1, width + 2)
        ids = [loosen(r["ids"], np.int64) for r in rows]
        found = repeats_by_column(strings[:, :width], strings[:, width], strings[:, width + 1], np.concatenate(ids), length)
        before = np.zeros_like(found)
        before[1:] = found[:-1]
        after = np.zeros_like(found)
        after[:-1] = found[1:]
        string, start = np.nonzero((found & ~before).T)
        end = np.nonzero((found & ~after).T)[1] + length
        base = 0
        for r, own in zip(rows, ids):
            of = loosen(r["of"], np.int32) + base
            first, last = np.searchsorted(string, of), np.searchsorted(string, of, "right")
            many = last - first
            run = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(many.sum())
            begin = np.repeat(loosen(r["starts"], np.int64), many)
            if len(run):
                out.append({"block": r["block"], "texts": squeeze(np.repeat(loosen(r["texts"], np.int32), many)),
                            "starts": squeeze(begin + start[run]), "ends": squeeze(begin + end[run])})
            base += len(own)
        return _pack(out, _CUTS)

    def cut(table: pa.Table, cuts: pa.Table) -> pa.Table:
        table = from_bytes(table.column("rows").to_pylist())
        keys = _read(table)[1]
        numbers = np.searchsorted(np.unique(keys), keys)
        key, starts, ends = (_joined(cuts.column(c), k) for c, k in
                             (("texts", np.int32), ("starts", np.int64), ("ends", np.int64)))
        order = np.argsort(key, kind="stable")
        key, starts, ends = key[order], starts[order], ends[order]
        kept, n_bytes, n_removed, n_spans = [], [], [], []
        data, offsets = texts.flat(table.column("text"))
        for i, name in enumerate(numbers):
            text = data[offsets[i]:offsets[i + 1]]
            n_bytes.append(len(text))
            a, b = np.searchsorted(key, name), np.searchsorted(key, name, "right")
            if a == b:
                kept.append(text.tobytes()), n_removed.append(0), n_spans.append(0)
                continue
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, starts[a:b], 1)
            np.add.at(change, ends[a:b], -1)
            gone = np.cumsum(change)[:-1] > 0
            if whole_characters:
                heads = np.flatnonzero((text & 0xC0) != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, heads), np.diff(np.append(heads, len(text))))
            kept.append(text[~gone].tobytes())
            n_removed.append(int(gone.sum()))
            n_spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        return pa.table({"id": table.column("id"), "rest": table.column("rest"), "kept": pa.array(kept, pa.binary()),
                         "n_bytes": pa.array(n_bytes, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()),
                         "n_spans": pa.array(n_spans, pa.int64())})

    held = pack(source, by_row(blocks)).groupBy("block")
    shared = held.applyInArrow(pick, _ddl(_ANCHORS)).groupBy("part").applyInArrow(match, _ddl(_SHARED))
    strings = held.cogroup(shared.groupBy("block")).applyInArrow(surround, _ddl(_STRINGS))
    cuts = strings.groupBy("part").applyInArrow(compare, _ddl(_CUTS))
    schema = T.StructType([source.schema["id"], source.schema["rest"], T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    out = held.cogroup(cuts.groupBy("block")).applyInArrow(cut, schema)
    return out.select(F.col("id").alias(id_col), *(F.col(f"rest.`{c}`").alias(c) for c in carry),
                      "kept", "n_bytes", "n_removed", "n_spans")

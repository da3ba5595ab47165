"""Texts of an Arrow column as flat byte arrays, and NumPy work on them.

Operators that need every word or byte of a text run inside Spark tasks on
Arrow batches.  A batch's texts lie end to end in one UTF-8 buffer; these
helpers cut that buffer into chunks of whole texts, find words, and hash
words, lines and word windows for all texts of a chunk at once.  Words are
separated by ASCII white space only, and no byte of a multi-byte character
is white space, so byte positions are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18  # the arrays of one chunk stay in the processor's cache

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_rng = np.random.default_rng(20240229)
#: A random odd number per byte value: the letters of the polynomial hashes.
LETTERS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (int(BASE), pow(int(BASE), -1, 1 << 64)):
        table = np.full(n, base, np.uint64)
        table[:1] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """At least ``n`` powers of ``BASE`` (or of its inverse) modulo 2**64, from the power 0."""
    return _power_tables(1 << max(int(n), CHUNK_BYTES).bit_length())[inverse]


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data, offsets


def chunks(column: pa.Array | pa.ChunkedArray,
           limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: ``(first, last, bytes, offsets)``."""
    data, offsets = flat(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of marked bytes within each text: starts, ends, and the
    index of each text's first run."""
    n = len(inside)
    edge = offsets[:-1][np.diff(offsets) > 0]
    fresh = np.ones(n, bool)
    fresh[1:] = ~inside[:-1]
    fresh[edge] = True
    over = np.ones(n, bool)
    over[:-1] = ~inside[1:]
    over[edge[1:] - 1] = True
    starts = np.flatnonzero(inside & fresh)
    return starts, np.flatnonzero(inside & over) + 1, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, word ends, and the index of each text's first word."""
    return spans(~SPACE[data], offsets)


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of the letters' values times rising powers; ``span_hashes`` reads them."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(LETTERS[data] * powers(len(data))[:len(data)], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span lies."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums), True)[starts] + (ends - starts).astype(np.uint64))


def word_windows(hashes: np.ndarray, first: np.ndarray, size: int,
                 whole_if_short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words and the word each starts at.

    A text with fewer words gives its whole word sequence as one window, or
    none, as ``whole_if_short`` says.
    """
    n = len(hashes)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(n)  # words from here to the text's end
    total = np.zeros(n, np.uint64)
    for i, power in enumerate(powers(size + 1)[1:size + 1]):
        total[:n - i] += np.where(left[:n - i] > i, hashes[i:], np.uint64(0)) * power if i < n else 0
    keep = left >= size
    if whole_if_short:
        keep[first[:-1][(counts > 0) & (counts < size)]] = True
    at = np.flatnonzero(keep)
    return mix(total[at] + np.minimum(left[at], size).astype(np.uint64)), at


def distinct(*keys: np.ndarray) -> np.ndarray:
    """The distinct keys, sorted (``np.unique`` hashes them, which is slower here)."""
    ranked = np.sort(np.concatenate([np.zeros(0, np.uint64), *keys]))
    return ranked[np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]]


def among(keys: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Marks the keys that the sorted array ``ranked`` holds."""
    if not len(ranked):
        return np.zeros(len(keys), bool)
    return ranked[np.minimum(np.searchsorted(ranked, keys), len(ranked) - 1)] == keys


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def later_copies(keys: np.ndarray) -> np.ndarray:
    """Marks the keys equal to an earlier key."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    out = np.zeros(len(keys), bool)
    out[order[1:][ranked[1:] == ranked[:-1]]] = True
    return out


def counts_per_text(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many marked items each text has."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), first))

"""Token counts of texts of any length.

A tokenizer needs many times the memory of the text it encodes, so a huge text is
encoded in chunks that overlap.  Each chunk is cut wherever its size says, so its
first and last tokens may be wrong.  Two neighbouring chunks are joined at a token
that both have at the same characters: up to it the left chunk has seen all that
matters, from it on the right one has.  That is exact for BPE, whose encoding of a
word is right just when every two neighbouring tokens are, and every such pair lies
whole in one of the chunks.  Where no token agrees, the overlap is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm import texts
from contrail.llm.bpe import load_tokenizer

CHUNK_CHARS, OVERLAP_CHARS = 1 << 16, 1 << 8


def _tokens(model, text: str, start: int, end: int) -> np.ndarray:
    """First character, character after the last, and id of every token of a part of the text."""
    found = model.encode(text[start:end], add_special_tokens=False)
    out = np.array([(a, b, i) for (a, b), i in zip(found.offsets, found.ids)], np.int64).reshape(-1, 3)
    out[:, :2] += start
    return out


def _whole(tokens: np.ndarray) -> np.ndarray:
    """Marks the tokens that share no character with a neighbour."""
    apart = tokens[1:, 0] >= tokens[:-1, 1]
    return np.append(True, apart)[:len(tokens)] & np.append(apart, True)[:len(tokens)]


def _seam(left: np.ndarray, right: np.ndarray, begin: int, end: int) -> tuple[int, int] | None:
    """Where in both chunks a token lies that they agree on, clear of the cuts at ``begin`` and ``end``."""
    clear = [np.flatnonzero(_whole(t) & (t[:, 0] > begin) & (t[:, 1] < end)) for t in (left, right)]
    a, b = left[clear[0]], right[clear[1]]
    _, i, j = np.intersect1d(a[:, 0], b[:, 0], return_indices=True)
    same = np.flatnonzero((a[i] == b[j]).all(axis=1))
    if not len(same):
        return None
    middle = same[len(same) // 2]
    return int(clear[0][i[middle]]), int(clear[1][j[middle]])


def count_long(model, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of a text, of which about ``chunk`` characters are encoded at a time."""
    total, end = 0, min(chunk, len(text))
    left = _tokens(model, text, 0, end)  # the tokens that are not counted yet
    while end < len(text):
        seam, width = None, overlap
        while seam is None:
            begin = max(end - width, 0)
            after = min(end + max(chunk, width), len(text))
            right = _tokens(model, text, begin, after)
            seam = _seam(left, right, begin, end)
            if seam is None and begin == 0:
                total, seam = 0, (0, 0)  # the right chunk holds all the text so far
            width *= 4
        total, left, end = total + seam[0], right[seam[1]:], after
    return total + len(left)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """UTF-8 bytes and tokens of every text: the id, ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the text of a BPE tokenizer file; its special tokens count as one
    where their names stand in a text, and none are added.  Null and empty texts have
    no bytes and no tokens.  Repeated rows are counted like any others, and other
    columns are ignored.  No rows are shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_tokenizer(shared.value)
        for batch in batches:
            column, counts = batch.column(1), np.zeros(batch.num_rows, np.int64)
            for first, last, _, _ in texts.chunks(column):
                part = [x or "" for x in column.slice(first, last - first).to_pylist()]
                long = [i for i, x in enumerate(part) if len(x) > chunk]
                for i in long:
                    counts[first + i], part[i] = count_long(model, part[i], chunk, overlap), ""
                counts[first:last] += [len(x) for x in model.encode_batch_fast(part, add_special_tokens=False)]
            sizes = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, pa.array(counts)], schema.names)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])
    return source.mapInArrow(run, schema).withColumnRenamed("id", id_col)

"""Documents dealt into blocks of bounded size, compressed for the shuffle.

Some operators look at many documents together, pass requests between blocks
and come back to the same texts.  Each scan task packs the rows it sends to a
block as one compressed Arrow table, which halves what a shuffle of texts
writes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.texts import mix


def to_bytes(table: pa.Table) -> bytes:
    """An Arrow table as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def from_bytes(parts: Iterable[bytes]) -> pa.Table:
    """The tables packed by ``to_bytes``, one after the other."""
    return pa.concat_tables([pa.ipc.open_stream(p).read_all() for p in parts])


def squeeze(values: np.ndarray) -> bytes:
    """An array's values, compressed for the shuffle."""
    return zstandard.compress(np.ascontiguousarray(values).tobytes())


def loosen(data: bytes, kind) -> np.ndarray:
    """The flat array packed by ``squeeze``."""
    return np.frombuffer(zstandard.decompress(data), kind)


def by_number(numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct number with the places that hold it, in order."""
    order = np.argsort(numbers, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1):
        if len(rows):
            yield int(numbers[rows[0]]), rows


def blocks_for(docs: DataFrame, text_col: str, block_bytes: int) -> int:
    """How many blocks keep the texts of one at about ``block_bytes``."""
    return int((docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0) // block_bytes) + 1


Route = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def by_row(blocks: int) -> Route:
    """Deal rows by a hash of their first column (a 64-bit hash of the row)."""
    def route(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        key = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        return np.arange(batch.num_rows), (mix(key) % np.uint64(blocks)).astype(np.int64)
    return route


def pack(rows: DataFrame, route: Route) -> DataFrame:
    """Deal ``rows`` into blocks: ``block`` and ``rows`` (packed tables).

    ``route`` gives, for a batch, row numbers and the block each goes to; a
    row may go to several blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, block = route(batch)
            out = [(b, to_bytes(pa.Table.from_batches([batch]).take(row[at]))) for b, at in by_number(block)]
            yield pa.RecordBatch.from_arrays([pa.array([b for b, _ in out], pa.int32()),
                                              pa.array([t for _, t in out], pa.binary())], ["block", "rows"])

    return rows.mapInArrow(run, "block int, rows binary")


def table(columns: Sequence[tuple[str, pa.DataType]], rows: Sequence[tuple]) -> pa.Table:
    """An Arrow table from rows, typed also when there are none."""
    return pa.table([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(columns)],
                    names=[name for name, _ in columns])

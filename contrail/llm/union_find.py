"""Groups of linked documents by union-find, for links that no single task can hold.

1. Every task unites the links it holds in a union-find table of bounded size and passes on
   one link per document, to the smallest id of its group there.
2. Rounds of two steps join the tasks' groups.  First each document tells its larger
   neighbours the smallest id it knows; then each document links all smaller neighbours to
   the smallest of them.  Both steps keep what is connected and make paths shorter fast, so a
   chain of a million documents needs a few dozen rounds at most, not a million.
3. The rounds end when every document has one link, to a document without any.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import join_small
from contrail.session import fresh_dir

TABLE_SIZE = 1 << 20  # documents in one task's union-find table before it is passed on


def _find(parent: dict[int, int], x: int) -> int:
    while parent[x] != x:
        parent[x] = x = parent[parent[x]]
    return x


def _passed_on(parent: dict[int, int]) -> pa.RecordBatch:
    rows = [(x, _find(parent, x)) for x in parent]
    rows = [r for r in rows if r[0] != r[1]]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in (0, 1)], ["id", "root"])


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = _find(parent, parent.setdefault(a, a)), _find(parent, parent.setdefault(b, b))
            parent[max(a, b)] = min(a, b)
        if len(parent) >= TABLE_SIZE:
            yield _passed_on(parent)
            parent = {}
    yield _passed_on(parent)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` as a written table: unlike a checkpoint it also forgets the conditions known to
    hold for its rows, which Spark would combine anew, and slower, in every round."""
    path = fresh_dir(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _smallest_known(links: DataFrame) -> DataFrame:
    # Stored, so that the join after it can split a document with very many links over tasks.
    return _stored(links.groupBy("id").agg(F.min("root").alias("low")))


def _shorten(links: DataFrame) -> DataFrame:
    """One round: links ``(id, root)`` with ``root < id``, closer to the groups' smallest ids."""
    both = links.unionByName(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
    up = (join_small(both.filter("root > id"), _smallest_known(both), "id", "inner")
          .select(F.col("root").alias("id"), F.least("id", "low").alias("root")).distinct())
    up = _stored(up)
    low = _smallest_known(up)
    across = (join_small(up, low, "id", "inner").filter("root <> low")
              .select(F.col("root").alias("id"), F.col("low").alias("root")))
    return _stored(across.unionByName(low.withColumnRenamed("low", "root")).distinct())


def _settled(links: DataFrame) -> bool:
    ends = links.select("id", F.lit(1).alias("n"), F.lit(0).alias("is_root")).unionByName(
        links.select(F.col("root").alias("id"), F.lit(0).alias("n"), F.lit(1).alias("is_root")))
    return (ends.groupBy("id").agg(F.sum("n").alias("n"), F.max("is_root").alias("is_root"))
            .filter("n + is_root > 1").isEmpty())


def linked_groups(links: DataFrame) -> DataFrame:
    """The group of every document that ``links`` (long ``src`` and ``dst``) names.

    Returns ``id`` and ``component``, the smallest id that links reach from it.  Repeated
    links and links in both directions change nothing; a document linked only with itself
    is its own group; links with a null end are ignored.
    """
    links = links.select("src", "dst").filter("src IS NOT NULL AND dst IS NOT NULL")
    short = _stored(links.mapInArrow(_unite, "id long, root long").distinct())
    while not _settled(short):
        short = _shorten(short)
    ids = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return ids.join(short, "id", "left").select("id", F.coalesce("root", "id").alias("component"))

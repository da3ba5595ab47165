"""Search for the smallest sets of columns that identify a row.

Two rows that agree in some columns rule out every set of just those columns.  The
search keeps the column sets that such pairs are known to agree in and tests only the
smallest sets that none of them covers.  A test either confirms a key over all rows or
finds new pairs, so few of the many possible sets are ever counted.

Most sets are ruled out by a part of the rows.  What is left is tested on all rows by a
hash of its values, so that a test moves a few bytes per row; only rows whose hash is
repeated are compared in full.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.operators.joins import join_small
from contrail.session import cut_lineage, fresh_dir

#: Rows that are looked at, per column set, before a set is tested on all rows.
PART_ROWS = 100_000
#: Hashes that one task counts.
TASK_HASHES = 2_000_000


def uncovered(agreeing: set[int], width: int) -> list[int]:
    """The smallest non-empty column sets, as bit masks, that no agreeing set covers."""
    out: list[int] = []
    for mask in sorted(range(1, 1 << width), key=int.bit_count):
        if not any(mask & key == key for key in out) and not any(mask & a == mask for a in agreeing):
            out.append(mask)
    return out


def _names(columns: Sequence[str], key: int) -> list[str]:
    return [c for i, c in enumerate(columns) if key >> i & 1]


def _hash(columns: Sequence[str], key: int) -> Column:
    """A hash of a row's values in ``key``; nulls are marked, as the hash itself skips them."""
    names = _names(columns, key)
    return F.xxhash64(F.lit(key), *names, *[F.col(c).isNull() for c in names])


def _agreements(columns: Sequence[str], keys: Sequence[int], rows_for: Callable[[int], DataFrame]) -> set[int]:
    """Column sets in which pairs of rows agree, one pair for every repeated value of each key.

    ``rows_for`` gives the rows to look at for a key.  The first and the last row of a
    value are compared; both merge partially, so a value that holds most rows is reduced
    before the shuffle.
    """
    row = F.struct("_row", *columns)
    same = [F.when(F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), 1 << i).otherwise(0) for i, c in enumerate(columns)]
    found = [rows_for(key).groupBy(*_names(columns, key)).agg(F.min(row).alias("_a"), F.max(row).alias("_b"))
             .filter("_a._row != _b._row").select(reduce(lambda a, b: a + b, same).alias("mask")) for key in keys]
    return {r[0] for r in reduce(DataFrame.union, found).distinct().collect()}


def _all_agreements(rows: DataFrame, n_rows: int, columns: Sequence[str], keys: Sequence[int]) -> set[int]:
    """As :func:`_agreements` over all rows: no pair of rows that agrees in a key is missed."""
    hashes = rows.select(F.explode(F.array(*[_hash(columns, key) for key in keys])).alias("_hash"))
    repeated = cut_lineage(hashes.repartition(1 + n_rows * len(keys) // TASK_HASHES, "_hash")
                           .groupBy("_hash").count().filter("count > 1").select("_hash"))
    if repeated.isEmpty():
        return set()
    return _agreements(columns, keys, lambda key: join_small(
        rows.withColumn("_hash", _hash(columns, key)), repeated, "_hash", "left_semi"))


def smallest_keys(df: DataFrame, columns: Sequence[str]) -> list[list[str]]:
    """All sets of ``columns`` that tell every two rows apart and have no smaller such set inside.

    Nulls agree with each other.  Some rows, then all rows with some of a set's values,
    rule sets out first; what is left is confirmed on all rows.  The sets are found on the
    driver, which allows for up to about 16 columns; their number does not depend on the rows.
    """
    if len(columns) > 16:
        raise ValueError("at most 16 columns can be searched")
    path = fresh_dir(df.sparkSession, "key-search")
    df.select(*columns).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    n_rows = rows.count()
    share = 1 + n_rows // PART_ROWS
    agreeing: set[int] = set()
    for test in (lambda keys: _agreements(columns, keys, lambda key: rows.sample(1 / share, seed=1)),
                 lambda keys: _agreements(columns, keys, lambda key: rows.filter(F.pmod(_hash(columns, key), F.lit(share)) == 0)),
                 lambda keys: _all_agreements(rows, n_rows, columns, keys)):
        confirmed: set[int] = set()
        while todo := [k for k in uncovered(agreeing, len(columns)) if k not in confirmed]:
            agreeing |= test(todo)
            confirmed |= {k for k in todo if not any(k & a == k for a in agreeing)}
    return [_names(columns, k) for k in uncovered(agreeing, len(columns))]

"""The key search against a test of every column set."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from contrail.operators.key_search import _all_agreements, smallest_keys


def by_hand(rows, columns):
    keys = []
    for size in range(1, len(columns) + 1):
        for chosen in combinations(range(len(columns)), size):
            if len({tuple(r[i] for i in chosen) for r in rows}) == len(rows) and not any(set(k) <= set(chosen) for k in keys):
                keys.append(chosen)
    return sorted([columns[i] for i in k] for k in keys)


@pytest.mark.parametrize("seed, n, values", [(1, 40, 4), (2, 200, 6), (3, 12, 3), (4, 1, 2), (5, 0, 2)])
def test_every_smallest_key_is_found(spark, seed, n, values):
    pick, columns = random.Random(seed), list("abcde")
    rows = sorted({tuple(pick.choice([None, *range(values)]) for _ in columns) for _ in range(n)}, key=str)
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    assert sorted(smallest_keys(df, columns)) == by_hand(rows, columns)


def test_repeated_rows_have_no_key(spark):
    df = spark.createDataFrame([(1, "x"), (1, "x"), (2, None)], "a int, b string")
    assert smallest_keys(df, ["a", "b"]) == []


def test_all_rows_are_compared_by_hash_first(spark):
    # The hash skips nulls, so rows that hold one value in different columns must still differ.
    df = spark.createDataFrame([(0, None, 1), (1, 1, None), (2, 2, 2), (3, 2, 3)], "_row long, a int, b int")
    assert _all_agreements(df, 4, ["a", "b"], [0b11]) == set()
    assert _all_agreements(df, 4, ["a", "b"], [0b01, 0b11]) == {0b01}

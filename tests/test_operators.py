"""Generic operators against brute-force versions on generated rows."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from contrail.operators import latest, most_frequent, upsert, with_seq

KEYS = st.sampled_from(["a", "b", "B", "a ", "", None])
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(-5, 5)), min_size=0, max_size=60))
def test_with_seq_is_the_sorted_position(spark, rows):
    rows = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, v int, i int")
    got = {r.i: r.seq for r in with_seq(df, ["k", F.col("v").desc(), "i"], partitions=3).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), -r[1], r[2]))
    assert got == {r[2]: pos for pos, r in enumerate(order, start=1)}


@SETTINGS
@given(st.lists(st.tuples(KEYS, st.integers(0, 3)), min_size=1, max_size=60))
def test_latest_keeps_highest_order_per_key(spark, rows):
    rows = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(rows, "k string, v int, seq int")
    got = {(r.k, r.seq) for r in latest(df, ["k"], ["seq"]).collect()}
    best = {}
    for k, _, i in rows:
        best[k] = max(best.get(k, -1), i)
    assert got == set(best.items())


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2"]), KEYS), min_size=1, max_size=60))
def test_most_frequent_ties_to_smaller(spark, rows):
    df = spark.createDataFrame(rows, "g string, t string")
    counts = df.groupBy("g", "t").agg(F.count(F.lit(1)).alias("n"))
    got = {r.g: (r.t, r.n) for r in most_frequent(counts, ["g"], "t", "n").collect()}
    for g in {r[0] for r in rows}:
        c = Counter(t for gg, t in rows if gg == g and t is not None)
        if not c:
            assert got[g] == (None, None)
        else:
            top = min(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))
            assert got[g] == top


def test_upsert_replaces_inserts_and_keeps(spark):
    base = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    upd = spark.createDataFrame([("b", 20), ("c", 30), ("c", 31)], "k string, v int")
    got = sorted(tuple(r) for r in upsert(base, upd, ["k"], ["v"]).collect())
    assert got == [("a", 1), ("b", 20), ("c", 31)]
    again = sorted(tuple(r) for r in upsert(upsert(base, upd, ["k"], ["v"]), upd, ["k"], ["v"]).collect())
    assert again == got

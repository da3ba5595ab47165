"""Groups of linked documents against a plain search, with chains and hubs."""

from __future__ import annotations

import random

import pyarrow as pa

from contrail.llm import near_dedup, union_find


def _groups(links):
    near, out = {}, {}
    for a, b in links:
        if a is not None and b is not None:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in sorted(near):
        todo = [] if start in out else [start]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo += near[x]
    return out


def _found(spark, links, parts=7):
    df = spark.createDataFrame(links, "src long, dst long").repartition(parts)
    rows = union_find.linked_groups(df).collect()
    assert len({r["id"] for r in rows}) == len(rows)
    return {r["id"]: r["component"] for r in rows}


def test_random_links_loops_and_nulls(spark):
    rng = random.Random(3)
    links = [(rng.randrange(-400, 400), rng.randrange(-400, 400)) for _ in range(380)]
    links += links[:20] + [(b, a) for a, b in links[20:40]] + [(900, 900), (None, 5), (901, None)]
    assert _found(spark, links) == _groups(links)
    assert _found(spark, []) == {}


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    ids = list(range(1000))
    rounds, shorten = [], union_find._shorten
    monkeypatch.setattr(union_find, "_shorten", lambda links: rounds.append(1) or shorten(links))
    assert set(_found(spark, list(zip(ids, ids[1:]))).values()) == {0}
    assert len(rounds) <= 14


def test_tables_are_passed_on_when_full(spark, monkeypatch):
    monkeypatch.setattr(union_find, "TABLE_SIZE", 4)
    batches = [pa.record_batch({"src": [i, i + 1], "dst": [i + 1, i + 2]}) for i in range(0, 20, 2)]
    passed = [(a, b) for out in union_find._unite(iter(batches)) for a, b in zip(*(c.to_pylist() for c in out.columns))]
    assert set(_groups(passed).values()) == {0} and len(_groups(passed)) == 21


def test_near_duplicates_equal_a_plain_comparison(spark):
    # Made-up texts: families that drift word by word, so that their ends are no longer alike.
    rng = random.Random(6)
    rows = []
    for family in range(6):
        words = [f"f{family}w{rng.randrange(10 ** 6)}" for _ in range(80)]
        for _ in range(12):
            rows.append((len(rows), " ".join(words)))
            words[rng.randrange(80)] = f"new{rng.randrange(10 ** 6)}"
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in rows)}
    links = [(i, j) for i in sets for j in sets if i <= j and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for group in (2000, 5):
        got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, group=group).collect()}
        assert got == _groups(links)

"""Route network: breadth-first legs, PageRank and components against
brute-force versions over the collected edge list."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from contrail import jobs
from contrail.plans import network as nw
from tests.conftest import assert_same, duck
from tests.helpers import records


def _graph(spark, folder):
    rows = duck(folder).sql(
        "SELECT Origin, Dest, count(*) AS w FROM flight_records WHERE Origin IS NOT NULL "
        "AND Dest IS NOT NULL GROUP BY ALL").fetchall()
    nodes = {r[0] for r in rows} | {r[1] for r in rows}
    extra = duck(folder).sql("SELECT Origin FROM flight_records WHERE Origin IS NOT NULL UNION "
                             "SELECT Dest FROM flight_records WHERE Dest IS NOT NULL").fetchall()
    nodes |= {r[0] for r in extra}
    edges = [(a, b, w) for a, b, w in rows if a != b]
    return nodes, edges


def _bfs(edges, start):
    out = defaultdict(list)
    for a, b, _ in edges:
        out[a].append(b)
    dist = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        for v in out[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return {k: v for k, v in dist.items() if k != start}


def test_min_stops_brute_force(spark, sf001):
    nodes, edges = _graph(spark, sf001)
    exp = {(a, b): d for a in nodes for b, d in _bfs(edges, a).items()}
    got = {(r.from_airport, r.to_airport): r.legs for r in jobs.route_min_stops(spark, sf001).collect()}
    assert got == exp


def test_min_stops_matches_sql(spark, sf001):
    assert_same(jobs.route_min_stops(spark, sf001), duck(sf001).sql(nw.ROUTE_MIN_STOPS_SQL).df())


def test_reachable_matches_sql(spark, sf001):
    assert_same(jobs.reachable_airports(spark, sf001), duck(sf001).sql(nw.BUSIEST_ORIGIN_REACH_SQL).df())


def test_pagerank_brute_force(spark, sf001):
    nodes, edges = _graph(spark, sf001)
    nodes = sorted(nodes)
    n = len(nodes)
    out_w = defaultdict(float)
    for a, _, w in edges:
        out_w[a] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(r[v] for v in nodes if out_w[v] == 0)
        nxt = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for a, b, w in edges:
            nxt[b] += 0.85 * r[a] * w / out_w[a]
        r = nxt
    got = {row.airport: row for row in jobs.airport_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert sum(g.score for g in got.values()) == pytest.approx(1.0, rel=1e-9)
    for v in nodes:
        assert got[v].score == pytest.approx(r[v], rel=1e-6)
    order = sorted(nodes, key=lambda v: (-r[v], v))
    assert sorted(got.values(), key=lambda g: g.rank_pos)[0].airport == order[0]
    assert sorted(g.rank_pos for g in got.values()) == list(range(1, n + 1))


def test_components_brute_force(spark, sf001):
    nodes, edges = _graph(spark, sf001)
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v
    for a, b, _ in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in nodes:
        groups[find(v)].append(v)
    exp = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.airport: (r.component, r.size) for r in jobs.airport_components(spark, sf001).collect()}
    assert got == exp


def test_components_join_islands(spark):
    df = records(spark, [{"Origin": a, "Dest": b} for a, b in
                         [("C", "B"), ("B", "A"), ("X", "Y"), ("Z", "Z"), ("Q", None)]])
    got = {r.airport: (r.component, r.size) for r in nw.airport_components(df).collect()}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "X": ("X", 2), "Y": ("X", 2),
                   "Z": ("Z", 1), "Q": ("Q", 1)}

"""Approximate statistics checked against exact answers."""

from __future__ import annotations

from contrail import jobs
from tests.conftest import duck


def test_distinct_flights_per_day_within_5_percent(spark, sf01):
    exact = dict(duck(sf01).sql(
        "SELECT printf('%04d%02d%02d', Year, Month, DayofMonth), count(DISTINCT UniqueCarrier || "
        "CAST(FlightNum AS VARCHAR) || Origin || Dest) FROM flight_records WHERE UniqueCarrier IS NOT NULL "
        "AND Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY 1").fetchall())
    got = {r.day_key: r.approx_flights for r in jobs.approx_distinct_flights_per_day(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_distinct_tails_per_carrier_within_5_percent(spark, sf01):
    exact = dict(duck(sf01).sql(
        "SELECT UniqueCarrier, count(DISTINCT TailNum) FROM flight_records WHERE UniqueCarrier IS NOT NULL "
        "AND TailNum IS NOT NULL GROUP BY 1").fetchall())
    got = {r.UniqueCarrier: r.approx_tails for r in jobs.approx_carrier_distinct_tails(spark, sf01).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_quantiles_within_rank_bound(spark, sf01):
    con = duck(sf01)
    rows = jobs.approx_route_delay_quantiles(spark, sf01).collect()
    exact_n = dict(((o, d), n) for o, d, n in con.sql(
        "SELECT Origin, Dest, count(*) FROM flight_records WHERE Origin IS NOT NULL AND Dest IS NOT NULL "
        "AND ArrDelay IS NOT NULL GROUP BY ALL").fetchall())
    assert {(r.Origin, r.Dest) for r in rows} == set(exact_n)
    values = {}
    for o, d, v in con.sql("SELECT Origin, Dest, ArrDelay FROM flight_records WHERE Origin IS NOT NULL "
                           "AND Dest IS NOT NULL AND ArrDelay IS NOT NULL").fetchall():
        values.setdefault((o, d), []).append(v)
    for r in rows:
        vs = values[(r.Origin, r.Dest)]
        n = len(vs)
        assert r.n == n
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            lo = sum(v < q for v in vs) + 1
            hi = sum(v <= q for v in vs)
            assert hi >= lo, "value must occur in the route"
            bound = 0.01 * n + 1
            assert lo - bound <= p * n <= hi + bound


def test_top_tails_thresholds(spark, sf01):
    counts = dict(duck(sf01).sql("SELECT TailNum, count(*) FROM flight_records WHERE TailNum IS NOT NULL "
                                 "GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.TailNum: r.approx_records for r in jobs.approx_top_tails(spark, sf01).collect()}
    assert {t for t, c in counts.items() if c >= 0.005 * n} <= set(got)
    assert not [t for t in got if counts[t] < 0.004 * n]
    assert all(abs(got[t] - counts[t]) <= 0.001 * n for t in got)

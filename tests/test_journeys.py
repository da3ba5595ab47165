"""Quickest journeys: cases worked out by hand, a search over all journeys, and SQL."""

from __future__ import annotations

import random

import pytest

from contrail import jobs
from contrail.plans import journeys
from tests.conftest import assert_same, duck
from tests.helpers import records

DAY = "20210101"


def _flight(origin, dest, leaves, lands, minutes, **more):
    return {"UniqueCarrier": "AA", "FlightNum": 1, "Origin": origin, "Dest": dest, "CRSDepTime": leaves,
            "CRSArrTime": lands, "CRSElapsedTime": minutes} | more


def _found(spark, flights, **options):
    rows = [f | {"FlightNum": i} for i, f in enumerate(flights)]
    return {(r.from_airport, r.to_airport): (r.minutes, r.flights)
            for r in journeys.quickest_journeys(records(spark, rows), DAY, **options).collect()}


def test_changes_waits_and_time_zones(spark):
    flights = [_flight("A", "B", 800, 900, 60), _flight("B", "C", 930, 1000, 90),  # C's clock is an hour behind
               _flight("A", "C", 700, 1030, 270), _flight("B", "D", 929, 1100, 91)]
    assert _found(spark, flights) == {("A", "B"): (60, 1), ("B", "C"): (90, 1), ("A", "C"): (180, 2), ("B", "D"): (91, 1)}
    assert _found(spark, flights, change_minutes=29)["A", "D"] == (180, 2)


def test_later_start_wins_and_ties_take_fewer_flights(spark):
    flights = [_flight("A", "B", 600, 700, 60), _flight("A", "B", 900, 1000, 60), _flight("B", "C", 1100, 1200, 60),
               _flight("A", "C", 1300, 1600, 180)]
    assert _found(spark, flights)["A", "C"] == (180, 1)


def test_flights_that_take_no_part(spark):
    flights = [_flight("A", "B", 800, 900, 60, Cancelled=1), _flight("A", "C", 800, 900, 60, Diverted=1),
               _flight("A", "D", None, 900, 60), _flight("A", "E", 2300, 100, 120), _flight("A", "F", 800, 900, 0),
               _flight("A", "G", 800, 900, None), _flight("A", "A", 800, 900, 60), _flight(None, "H", 800, 900, 60)]
    assert _found(spark, flights) == {}
    assert journeys.quickest_journeys(records(spark, []), "").count() == 0
    with pytest.raises(ValueError):
        journeys.quickest_journeys(records(spark, []), DAY, change_minutes=-1)


def test_equals_a_search_over_all_journeys(spark):
    rng = random.Random(5)
    flights = []
    for _ in range(120):
        leaves, lasts = rng.randrange(0, 1200), rng.randrange(20, 200)
        lands = min(leaves + rng.randrange(20, 200), 1439)
        flights.append((rng.choice("ABCDEFG"), rng.choice("ABCDEFG"), leaves, lands, lasts))
    best = {}

    def travel(start, at, lands, minutes, legs):
        if at != start:
            best[start, at] = min(best.get((start, at), (minutes, legs)), (minutes, legs))
        for o, d, leaves, arrives, lasts in by_origin.get(at, []):
            if leaves >= lands + 30:
                travel(start, d, arrives, minutes + leaves - lands + lasts, legs + 1)

    by_origin = {}
    for f in flights:
        by_origin.setdefault(f[0], []).append(f)
    for o, d, _, arrives, lasts in flights:
        travel(o, d, arrives, lasts, 1)

    def hhmm(minutes):
        return minutes // 60 * 100 + minutes % 60

    assert _found(spark, [_flight(o, d, hhmm(a), hhmm(b), m) for o, d, a, b, m in flights]) == best


def test_matches_sql(spark, sf01):
    assert_same(jobs.quickest_journeys(spark, sf01), duck(sf01).sql(journeys.QUICKEST_JOURNEYS_SQL).df())

"""On-time ranking, swaps, cascades, connections and timetable against DuckDB and by hand."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.plans import operations as op
from tests.conftest import assert_same, duck
from tests.helpers import records

CASES = [
    (jobs.route_on_time_ranking, op.ROUTE_ON_TIME_RANKING_SQL),
    (jobs.delay_by_aircraft_age, op.DELAY_BY_AIRCRAFT_AGE_SQL),
    (jobs.tail_swaps, op.TAIL_SWAPS_SQL),
    (jobs.amendment_impact, op.AMENDMENT_IMPACT_SQL),
    (jobs.reconstructed_timetable, op.RECONSTRUCTED_TIMETABLE_SQL),
    (jobs.delay_cascades, op.DELAY_CASCADES_SQL),
    (jobs.missed_connections, op.MISSED_CONNECTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf01, job, sql):
    assert_same(job(spark, sf01), duck(sf01).sql(sql).df())


def test_cascade_breaks_where_the_aircraft_was_on_time(spark):
    leg = {"UniqueCarrier": "AA", "TailNum": " N1 "}
    df = records(spark, [
        {**leg, "FlightNum": 1, "Origin": "A", "Dest": "B", "CRSDepTime": 600, "ArrDelay": 40},
        {**leg, "FlightNum": 2, "Origin": "B", "Dest": "C", "CRSDepTime": 800, "ArrDelay": 30, "LateAircraftDelay": 25},
        {**leg, "FlightNum": 3, "Origin": "C", "Dest": "D", "CRSDepTime": 1000, "ArrDelay": 0},
        {**leg, "FlightNum": 4, "Origin": "D", "Dest": "E", "CRSDepTime": 1200, "ArrDelay": 20, "LateAircraftDelay": 20},
    ])
    assert [tuple(r) for r in op.delay_cascades(df).collect()] == [("20210101", "AA1AB", "N1", 40, 2, "C", 25)]


def test_connections_at_the_limits_of_the_window(spark):
    def flight(n, origin, dest, dep, arr, **more):
        return {"UniqueCarrier": "AA", "FlightNum": n, "Origin": origin, "Dest": dest, "CRSDepTime": dep,
                "CRSArrTime": arr, **more}
    df = records(spark, [
        flight(1, "A", "H", 800, 900), flight(2, "H", "B", 930, 1000), flight(3, "H", "C", 1200, 1300),
        flight(4, "H", "D", 1201, 1300), flight(5, "H", "A", 1000, 1100), flight(6, "H", "E", 929, 1000),
        flight(7, "H", "F", 1000, None), flight(8, "H", "G", 1030, 1100, Cancelled=1)])
    assert [tuple(r)[:5] for r in op.missed_connections(df).collect()] == [("H", "AA", "202101", 3, 1)]

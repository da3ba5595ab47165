"""Audits: candidate keys, distinct counts, repeats and reconciliation."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.plans import airports as ap
from contrail.plans import audits as au
from contrail.plans import flights as fl
from contrail.plans import routes as rt
from tests.conftest import assert_same, duck, plan_text
from tests.helpers import records


def test_repeats_need_not_be_adjacent(spark):
    rows = []
    for i in range(24):
        rows.append({"FlightNum": 7 if i % 2 == 0 else 100 + i})
    got = {(r.FlightNum, r.n) for r in au.candidate_key_repeats(records(spark, rows)).collect()}
    assert got == {(7, 12)}


def test_restated_and_repeated(spark):
    key = {"UniqueCarrier": "AA", "FlightNum": 1, "Origin": "A", "Dest": "B"}
    df = records(spark, [dict(key, DepTime=100), dict(key, DepTime=100), dict(key, DepTime=200),
                         dict(key, DepTime=200), {"UniqueCarrier": None, "FlightNum": 2}])
    (r,) = au.restated_flights(df).collect()
    assert (r.records, r.versions, r.first_seq, r.last_seq) == (4, 2, 1, 4)
    reps = sorted((x.first_seq, x.copies) for x in au.repeated_records(df).collect())
    assert reps == [(1, 2), (3, 2)]


def test_count_matching_zero_when_absent(spark, sf001):
    (row,) = jobs.count_matching(spark, sf001, year=1900, month=1, day=1).collect()
    assert row.records == 0 and row.FlightNum is None


def test_reconcile_flags(spark, sf001):
    got = {r.table_name: r for r in jobs.reconcile_counts(spark, sf001).collect()}
    assert set(got) == {"airports", "flights", "routes"}
    # Every day and route of the source has a row key; airports lose the
    # malformed lines that have no repair.
    assert got["flights"].ok and got["routes"].ok
    unrepaired = jobs.malformed_airport_lines(spark, sf001).filter("NOT patched").count()
    assert got["airports"].expected - got["airports"].loaded >= unrepaired


CASES = [
    (jobs.daily_flight_counts, au.DAILY_FLIGHT_COUNTS_SQL),
    (jobs.duplicate_keys, au.DUPLICATE_DATE_NUMBER_SQL),
    (jobs.distinct_key_count, au.DISTINCT_KEY_COUNT_SQL),
    (jobs.restated_flights, au.RESTATED_FLIGHTS_SQL),
    (jobs.repeated_flight_records, au.REPEATED_RECORDS_SQL),
    (jobs.late_filed_flights, au.LATE_FILED_SQL),
    (jobs.quarantine_flights, au.QUARANTINE_SQL),
    (jobs.unknown_airport_codes, au.unknown_airport_codes_sql(ap.LOAD_AIRPORTS_SQL)),
    (jobs.unknown_carriers, au.UNKNOWN_CARRIERS_SQL),
    (jobs.unknown_tails, au.UNKNOWN_TAILS_SQL),
    (jobs.flight_key_collisions, au.FLIGHT_KEY_COLLISIONS_SQL),
    (jobs.count_matching, au.BUSIEST_DATE_COUNT_SQL),
    (jobs.monthly_carrier_delays, au.MONTHLY_CARRIER_DELAYS_SQL),
    (jobs.airport_traffic, au.airport_traffic_sql(ap.LOAD_AIRPORTS_SQL)),
    (jobs.arr_delay_outliers, au.ARR_DELAY_OUTLIERS_SQL),
    (jobs.delay_cause_minutes, au.DELAY_CAUSE_MINUTES_SQL),
    (jobs.airport_taxi_times, au.AIRPORT_TAXI_TIMES_SQL),
    (jobs.carrier_on_time_rate, au.CARRIER_ON_TIME_RATE_SQL),
    (jobs.cancellation_codes, au.CANCELLATION_CODES_SQL),
    (jobs.airport_hourly_congestion, au.AIRPORT_HOURLY_CONGESTION_SQL),
    (jobs.reconcile_counts, au.reconcile_sql(ap.LOAD_AIRPORTS_SQL, rt.LOAD_ROUTES_SQL,
                                             fl.LATEST_FLIGHTS_SQL)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001).sql(sql).df())


def test_records_are_moved_once(spark):
    df = records(spark, [{"UniqueCarrier": "AA", "FlightNum": 1, "Origin": "ONT", "Dest": "LAS"}])
    for audit in (au.restated_flights, au.repeated_records, au.flight_key_collisions):
        assert plan_text(audit(df)).count("Exchange hashpartitioning") == 1

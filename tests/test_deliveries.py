"""Proposed repairs, drift of new files, flight versions, waits and rivals: small cases worked out by hand,
and whole tables against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail import jobs, schemas
from contrail.plans import amendments as am
from contrail.plans import drift, repairs, waits
from contrail.tables import history
from tests.conftest import assert_same, duck
from tests.helpers import records

JOBS = {jobs.propose_airport_repairs: repairs.PROPOSED_REPAIRS_SQL, jobs.yearly_file_drift: drift.YEARLY_FILE_DRIFT_SQL,
        jobs.carrier_delay_vs_rivals: waits.CARRIER_DELAY_VS_RIVALS_SQL,
        jobs.cancelled_flight_waits: waits.CANCELLED_FLIGHT_WAITS_SQL,
        jobs.flight_version_history: history.FLIGHT_VERSIONS_SQL}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_whole_tables_equal_the_sql(spark, sf001, job):
    assert_same(job(spark, sf001), duck(sf001).sql(JOBS[job]).df())


def test_commas_go_where_other_lines_have_the_city(spark):
    text = ["header", 'A,Field,"St. Paul, East",MN,USA,1,2', "B,Old Field,Paris,TX,USA,1,2", "C,Fort Field, St. Paul, East,MN,USA,3,4",
            "D,One,Two,Nowhere,TX,USA,5,6", "E,too,short", "F,North,Old,Paris ,TX,USA,7,8"]
    lines = spark.createDataFrame(list(enumerate(text, start=1)), schemas.AIRPORT_LINES)
    patch = spark.createDataFrame([(4, "C", "Fort Field", "St. Paul, East", "MN", "USA", "3", "4"),
                                   (7, "F", "North", "Old, Paris", "TX", "USA", "7", "8")], schemas.AIRPORT_PATCHES)
    got = {r.line_no: (r.airport, r.city, r.lat, r.certain, r.agrees)
           for r in repairs.propose_airport_repairs(lines, patch).collect()}
    assert got == {4: ("Fort Field", "St. Paul, East", "3", True, True), 5: ("One,Two", "Nowhere", "5", False, None),
                   6: (None, None, None, False, None), 7: ("North,Old", "Paris", "7", True, False)}


def test_waits_reach_over_days_and_prefer_nothing_but_time(spark):
    gone, base = {"Cancelled": 1}, {"Origin": "A", "Dest": "B", "UniqueCarrier": "AA"}
    rows = [{"FlightNum": 1, "CRSDepTime": 2330, **gone}, {"FlightNum": 2, "CRSDepTime": 2329},
            {"FlightNum": 3, "DayofMonth": 4, "CRSDepTime": 10, "UniqueCarrier": "BB"},
            {"FlightNum": 4, "DayofMonth": 5, "CRSDepTime": 10}, {"FlightNum": 5, "DayofMonth": 5, "CRSDepTime": 10, **gone},
            {"FlightNum": 6, "DayofMonth": 6, "CRSDepTime": 700, **gone}, {"FlightNum": 7, "Month": 2, "DayofMonth": 30, "CRSDepTime": 1}]
    found = waits.cancelled_flight_waits(records(spark, [{**base, **r} for r in rows]))
    got = {r.flight_id: (r.next_flight_id, r.wait_minutes, r.own_wait_minutes) for r in found.collect()}
    assert got == {"AA1AB": ("BB3AB", 2 * 1440 + 40, 3 * 1440 + 40), "AA5AB": ("AA4AB", 0, 0), "AA6AB": (None, None, None)}


def test_rivals_are_other_carriers_of_the_route_and_month(spark):
    base = {"Origin": "A", "Dest": "B"}
    rows = [{"UniqueCarrier": "X", "ArrDelay": 10}, {"UniqueCarrier": "X", "ArrDelay": 20}, {"UniqueCarrier": "Y", "ArrDelay": 0},
            {"UniqueCarrier": "X", "ArrDelay": 90, "Month": 2}, {"UniqueCarrier": "Z", "ArrDelay": -5, "Dest": "C"}]
    got = {tuple(r) for r in waits.carrier_delay_vs_rivals(records(spark, [{**base, **r} for r in rows])).collect()}
    assert got == {("X", 3, 40.0, 2, 15.0), ("Y", 1, 0.0, 1, -15.0), ("Z", 1, -5.0, 0, None)}


def test_a_new_file_is_compared_with_all_earlier_ones(spark):
    rows = [("1.csv", "A"), ("1.csv", "B"), ("2.csv", "A"), ("2.csv", "C"), ("2.csv", "C"), ("2.csv", None), ("3.csv", "B")]
    found = drift.yearly_file_drift(records(spark, [{"src_file": f, "Origin": o} for f, o in rows]))
    assert sorted(tuple(r) for r in found.filter("column_name = 'Origin'").collect()) == [
        ("1.csv", "Origin", 2, 0, 2, 2, 2), ("2.csv", "Origin", 4, 1, 2, 1, 2), ("3.csv", "Origin", 1, 0, 1, 0, 0)]


def test_the_table_can_be_read_as_of_any_moment(spark, sf001):
    store = jobs.store_for(spark, sf001)
    versions = history.flight_versions(store.records(), store.amendments())
    expected = duck(sf001).sql(f"SELECT * EXCLUDE (month_key, amended_at) FROM ({am.UPSERT_AMENDMENTS_SQL})").df()
    assert_same(history.as_of(versions, dt.datetime(2999, 1, 1)).select(*expected.columns), expected)
    assert history.as_of(versions, dt.datetime(1999, 1, 1)).count() == store.flights().count()


def test_a_route_is_looked_up_both_ways_in_published_tables(spark, sf001):
    from contrail.plans import publish as pb

    board = jobs.published_route_board(spark, sf001, namespace="board_routes").toPandas()
    one = board.iloc[0]
    back = pb.route_board(spark.newSession(), "board_routes", one.Dest, one.Origin)
    assert_same(back, board)
    last = duck(sf001).sql(f"""SELECT max(printf('%04d%02d%02d', Year, Month, DayofMonth)) FROM flight_records
        WHERE Origin = '{one.Origin}' AND Dest = '{one.Dest}' AND UniqueCarrier = '{one.UniqueCarrier}'""").fetchall()[0][0]
    assert one.last_day == last
    assert pb.route_board(spark, "board_routes", "??", "??").count() == 0

"""Publishing, reloading, amendment merges and resumable loads."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail import jobs, schemas
from contrail.plans import airports as ap
from contrail.plans import amendments as am
from contrail.plans import flights as fl
from contrail.plans import publish as pb
from contrail.plans import resume as rs
from contrail.plans import routes as rt
from tests.conftest import assert_same, duck
from tests.helpers import records


def test_publish_replaces_whole_table(spark):
    first = records(spark, [{"Origin": "A", "Dest": "B", "UniqueCarrier": c} for c in ("X", "Y", "Z")])
    second = records(spark, [{"Origin": "A", "Dest": "B", "UniqueCarrier": "X"}])
    for df in (first, second):
        pb.publish(spark, rt.route_cells(rt.route_report(df)), "maint_test", "route_cells",
                   sort_by=["row_key", "qualifier"])
    quals = sorted(r.qualifier for r in spark.table("maint_test.route_cells").collect())
    # The ranks 00002 and 00003 of the first load must not survive.
    assert quals == ["00001", "99999"]


def test_publish_tables_lists_three(spark, sf001):
    got = {r.table_name: r.rows for r in jobs.publish_tables(spark, sf001, "maint_pub").collect()}
    again = {r.table_name: r.rows for r in jobs.publish_tables(spark, sf001, "maint_pub").collect()}
    assert got == again and set(got) == {"airports", "flights", "routes"}
    assert got["flights"] == jobs.load_flights_by_day(spark, sf001).count()


def test_reload_equals_fresh_load(spark, sf001):
    got = jobs.reload_routes(spark, sf001, "maint_reload").toPandas()
    exp = duck(sf001).sql(rt.LOAD_ROUTES_SQL).df()
    assert len(got) == len(exp)
    assert set(got["qualifier"] + got["row_key"]) == set(exp["qualifier"] + exp["row_key"])


def _amendment(spark, rows):
    names = [f.name for f in schemas.FLIGHT_AMENDMENTS.fields]
    out = []
    for r in rows:
        base = {"Year": 2021, "Month": 1, "DayofMonth": 1, "UniqueCarrier": "AA", "FlightNum": 1,
                "Origin": "A", "Dest": "B", "Cancelled": 0}
        base.update(r)
        out.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(out, schemas.FLIGHT_AMENDMENTS)


def test_amendments_replace_insert_and_repeat(spark):
    base = fl.latest_flights(records(spark, [
        {"UniqueCarrier": "AA", "FlightNum": 1, "Origin": "A", "Dest": "B", "DepTime": 100, "TailNum": "T"},
        {"UniqueCarrier": "AA", "FlightNum": 2, "Origin": "A", "Dest": "B", "DepTime": 200},
        {"Month": 2, "UniqueCarrier": "AA", "FlightNum": 3, "Origin": "A", "Dest": "B", "DepTime": 300}]))
    t = dt.datetime(2021, 2, 1)
    feed = _amendment(spark, [
        {"amend_id": 5, "amended_at": t, "DepTime": 150},
        {"amend_id": 4, "amended_at": t, "DepTime": 140},
        {"amend_id": 6, "amended_at": t - dt.timedelta(hours=1), "DepTime": 130},
        {"amend_id": 5, "amended_at": t, "DepTime": 150},
        {"amend_id": 7, "amended_at": t, "FlightNum": 9, "DepTime": 900}])
    merged = am.apply_amendments(base, feed)
    rows = {r.flight_id: r for r in merged.collect()}
    assert rows["AA1AB"].DepTime == 150 and rows["AA1AB"].TailNum is None
    assert rows["AA1AB"].amended_at == t
    assert rows["AA9AB"].DepTime == 900
    assert rows["AA2AB"].amended_at is None and rows["AA3AB"].DepTime == 300
    twice = am.apply_amendments(merged.drop("amended_at"), feed)
    assert_same(twice, merged.toPandas())


def test_resume_after_stop_equals_uninterrupted(spark, sf001, tmp_path):
    rec = jobs.store_for(spark, sf001).records()
    folder = str(tmp_path / "load")
    with pytest.raises(rs.LoadStopped):
        rs.load(rec, folder, batch_lines=1000, stop_after=2)
    assert len(rs.committed(spark, folder)) == 2
    got = rs.load(rec, folder, batch_lines=1000)
    assert_same(got, fl.latest_flights(rec).toPandas())


def test_board_answers_from_published_tables(spark, sf001):
    board = jobs.published_day_board(spark, sf001, namespace="maint_board")
    exp = duck(sf001).sql(f"""
        WITH f AS ({fl.BUSIEST_DAY_FLIGHTS_SQL}), a AS ({ap.LOAD_AIRPORTS_SQL}), r AS ({rt.ROUTE_REPORT_SQL})
        SELECT f.* EXCLUDE (seq), o.airport AS origin_airport, d.airport AS dest_airport, r.rank AS carrier_rank,
               r.Avg_delay_arr, r.Avg_duration
        FROM f LEFT JOIN a o ON f.Origin = o.iata LEFT JOIN a d ON f.Dest = d.iata
        LEFT JOIN r ON f.Origin = r.Origin AND f.Dest = r.Dest AND f.UniqueCarrier = r.UniqueCarrier""").df()
    assert_same(board, exp)
    assert pb.day_board(spark.newSession(), "maint_board", "19990101").count() == 0


def test_many_batches_are_staged_in_few_jobs(spark, sf001, tmp_path):
    rec = jobs.store_for(spark, sf001).records()
    folder = str(tmp_path / "load")
    got = rs.load(rec, folder, batch_lines=50)
    n = len(rs.batches(rec, 50))
    assert len(rs.committed(spark, folder)) == n
    assert len(list((tmp_path / "load" / "staged").iterdir())) == -(-n // rs.JOB_BATCHES) < n
    assert_same(got, fl.latest_flights(rec).toPandas())

"""Streaming jobs end equal to the batch jobs, across batches and restarts."""

from __future__ import annotations

import os

from contrail.plans import flights as fl
from contrail.plans import routes as rt
from contrail.streaming import jobs as sj
from tests.conftest import assert_same, plan_text
from tests.helpers import records

KEY = {"UniqueCarrier": "AA", "FlightNum": 10, "Origin": "ONT", "Dest": "LAS"}


def _files(spark):
    """Three arriving files: a restatement across files, a late record, a copy."""
    a = [dict(KEY, src_seq=1, DepTime=700), dict(KEY, src_seq=2, FlightNum=11, DepTime=800),
         {"src_seq": 3, "UniqueCarrier": None, "Origin": "ONT", "Dest": "LAS"}]
    b = [dict(KEY, src_seq=10, DepTime=705, AirTime=50),
         dict(KEY, src_seq=11, DayofMonth=2, DepTime=900)]
    c = [dict(KEY, src_seq=20, Year=2020, Month=12, DayofMonth=31, DepTime=1000),
         dict(KEY, src_seq=21, FlightNum=11, DepTime=800)]
    return [records(spark, rows) for rows in (a, b, c)]


def _land(files, folder, upto):
    for i, df in enumerate(files[:upto]):
        target = os.path.join(folder, f"{i:05d}")
        if not os.path.exists(target):
            df.coalesce(1).write.parquet(target)
    return os.path.join(folder, "*", "*.parquet")


def _all(files):
    out = files[0]
    for f in files[1:]:
        out = out.unionByName(f)
    return out


def test_flights_stream_equals_batch_load(spark, tmp_path):
    files = _files(spark)
    path = _land(files, str(tmp_path / "landing"), 3)
    got = sj.flights_by_day(sj.record_stream(spark, path), str(tmp_path / "out"))
    assert_same(got, fl.latest_flights(_all(files)).toPandas())
    assert [r.src_seq for r in sj.set_aside_records(spark, str(tmp_path / "out")).collect()] == [3]


def test_flights_stream_restart_neither_loses_nor_repeats(spark, tmp_path):
    files = _files(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    sj.flights_by_day(sj.record_stream(spark, _land(files, landing, 2)), out)
    got = sj.flights_by_day(sj.record_stream(spark, _land(files, landing, 3)), out)
    assert_same(got, fl.latest_flights(_all(files)).toPandas())
    assert sj.set_aside_records(spark, out).count() == 1


def test_route_report_stream_restart(spark, tmp_path):
    files = _files(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    sj.route_report(sj.record_stream(spark, _land(files, landing, 1)), out)
    got = sj.route_report(sj.record_stream(spark, _land(files, landing, 3)), out)
    assert_same(got, rt.route_report(_all(files)).toPandas())


def test_daily_counts_keep_late_records(spark, tmp_path):
    files = _files(spark)
    got = {r.day_key: (r.records, r.flights) for r in
           sj.daily_counts(sj.record_stream(spark, _land(files, str(tmp_path / "l"), 3)),
                           str(tmp_path / "o")).collect()}
    assert got == {"20210101": (5, 2), "20210102": (1, 1), "20201231": (1, 1)}


def _amendments(spark, rows):
    from contrail import schemas
    names = [f.name for f in schemas.FLIGHT_AMENDMENTS.fields]
    full = []
    for r in rows:
        base = {"Year": 2021, "Month": 1, "DayofMonth": 1, "UniqueCarrier": "AA", "FlightNum": 10,
                "Origin": "ONT", "Dest": "LAS", "Cancelled": 0}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, schemas.FLIGHT_AMENDMENTS)


def test_amendment_stream_equals_batch_merge_with_redelivery(spark, tmp_path):
    import datetime as dt
    from contrail.plans import amendments as am
    t = dt.datetime(2021, 3, 1)
    files = [
        _amendments(spark, [{"amend_id": 2, "amended_at": t, "DepTime": 710}]),
        # Delivered later but made earlier: must not win.
        _amendments(spark, [{"amend_id": 1, "amended_at": t - dt.timedelta(days=1), "DepTime": 705},
                            {"amend_id": 3, "amended_at": t, "FlightNum": 99, "DepTime": 1}]),
        # The first message delivered again.
        _amendments(spark, [{"amend_id": 2, "amended_at": t, "DepTime": 710}]),
    ]
    base = fl.latest_flights(records(spark, [dict(KEY, DepTime=700), dict(KEY, FlightNum=11)]))
    landing = str(tmp_path / "landing")
    path = _land(files, landing, 3)
    got = sj.amendment_upsert(sj.amendment_stream(spark, path), base, str(tmp_path / "out"))
    exp = am.apply_amendments(base, _all(files))
    assert_same(got, exp.toPandas())
    rows = {r.flight_id: r for r in got.collect()}
    assert rows["AA10ONTLAS"].DepTime == 710 and rows["AA99ONTLAS"].DepTime == 1
    assert rows["AA11ONTLAS"].amended_at is None


def test_reconcile_stream_counts_per_file(spark, tmp_path):
    files = _files(spark)
    got = {r.src_file: (r.records, r.day_keys, r.first_line, r.last_line) for r in
           sj.reconcile_counts(sj.record_stream(spark, _land(files, str(tmp_path / "l"), 3)),
                               str(tmp_path / "o")).collect()}
    assert got == {"2021-000.csv": (7, 3, 2, 4)}


def test_reconcile_batches_count_dates_before_they_become_text(spark, tmp_path, monkeypatch):
    made = {}
    run = sj.run_batches
    monkeypatch.setattr(sj, "run_batches", lambda stream, folder, outputs: (made.update(outputs), run(stream, folder, outputs)))
    files = _files(spark)
    sj.reconcile_counts(sj.record_stream(spark, _land(files, str(tmp_path / "l"), 3)), str(tmp_path / "o"))
    plan = plan_text(made["days"](files[0]))
    keys = plan[plan.rindex("keys=["):].split("]")[0]
    assert "Year#" in keys and "format_string" not in keys and "day_key" not in keys


def test_batch_failing_midway_is_replayed_once(spark, tmp_path):
    from pyspark.sql import functions as F
    files = _files(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    path = _land(files, landing, 3)
    calls = {"n": 0}

    def second_output(batch):
        # Fail the second batch after its first output is written, as a
        # lost executor would, on the first attempt only.
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure for the test")
        return batch.select("src_seq")

    outputs = {"first": lambda b: b.select("src_seq"), "second": second_output}
    try:
        sj.run_batches(sj.record_stream(spark, path), out, outputs)
    except Exception:
        pass
    sj.run_batches(sj.record_stream(spark, path), out, outputs)
    for name in ("first", "second"):
        seqs = [r.src_seq for r in spark.read.parquet(f"{out}/{name}").select("src_seq").collect()]
        assert sorted(seqs) == sorted(r.src_seq for r in _all(files).select("src_seq").collect())
    assert spark.read.parquet(f"{out}/first").agg(F.countDistinct("_batch")).first()[0] == 3
    # Three batches plus one replay of the batch that failed.
    assert calls["n"] == 4

"""Stored tables kept current: versions, amendments in any order, yearly files, audits."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from contrail import jobs, schemas
from contrail.plans import amendments as am
from contrail.plans import flights as fl
from contrail.plans import routes as rt
from contrail.streaming import jobs as sj
from contrail.tables import flights, routes, sketches, versions
from contrail.tables.audit import compare_months
from tests.conftest import assert_same, duck
from tests.helpers import records

FLIGHT = {"UniqueCarrier": "AA", "FlightNum": 1, "Origin": "A", "Dest": "B"}


def amendments(spark, rows):
    names = [f.name for f in schemas.FLIGHT_AMENDMENTS.fields]
    base = {"Year": 2021, "Month": 1, "DayofMonth": 1, "Cancelled": 0, **FLIGHT}
    return spark.createDataFrame([tuple({**base, **r}.get(n) for n in names) for r in rows], schemas.FLIGHT_AMENDMENTS)


def test_feeds_in_any_order_give_one_table(spark):
    march = [dt.datetime(2021, 3, d) for d in (1, 2)]
    feeds = [[{"amend_id": 1, "amended_at": march[0], "DepTime": 1}, {"amend_id": 2, "amended_at": march[0], "Month": 2}],
             [{"amend_id": 4, "amended_at": march[1], "DepTime": 4}, {"amend_id": 4, "amended_at": march[1], "DepTime": 4}],
             [{"amend_id": 3, "amended_at": march[1], "DepTime": 3}]]
    source = records(spark, [{**FLIGHT, "DepTime": 0}, {**FLIGHT, "Month": 5, "DepTime": 9}])
    for order in permutations(feeds):
        flights.create(spark, "kept_feeds.flights", source)
        for feed in order:
            flights.merge(spark, "kept_feeds.flights", amendments(spark, feed))
        got = spark.table("kept_feeds.flights")
        assert {(r.month_key, r.DepTime, r.amend_id) for r in got.collect()} == {
            ("202101", 4, 4), ("202102", None, 2), ("202105", 9, None)}
    number = versions.version_number(spark, "kept_feeds.flights")
    assert not flights.merge(spark, "kept_feeds.flights", amendments(spark, feeds[0]))
    assert versions.version_number(spark, "kept_feeds.flights") == number


def test_a_failed_merge_leaves_the_table(spark, monkeypatch):
    flights.create(spark, "kept_failed.flights", records(spark, [{**FLIGHT, "DepTime": 1}, {**FLIGHT, "Month": 2}]))
    reader, folders = spark.table("kept_failed.flights"), versions.partition_folders(spark, "kept_failed.flights")
    feed = amendments(spark, [{"amend_id": 1, "amended_at": dt.datetime(2021, 3, 1), "DepTime": 2}])

    def fails(*args):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as m:
        m.setattr(versions, "register", fails)
        with pytest.raises(RuntimeError):
            flights.merge(spark, "kept_failed.flights", feed)
    assert sorted(r.month_key for r in spark.table("kept_failed.flights").collect()) == ["202101", "202102"]
    assert flights.merge(spark, "kept_failed.flights", feed)
    after = versions.partition_folders(spark, "kept_failed.flights")
    assert after["202102"] == folders["202102"] and after["202101"] != folders["202101"]
    # Who had started to read the old version still can.
    assert {r.DepTime for r in reader.collect()} == {1, None}
    assert {r.DepTime for r in spark.newSession().table("kept_failed.flights").collect()} == {2, None}


def test_amended_table_equals_the_batch_merge(spark, sf001):
    assert_same(jobs.upsert_flight_amendments(spark, sf001), duck(sf001).sql(am.UPSERT_AMENDMENTS_SQL).df())


def test_added_files_equal_one_load(spark, sf001):
    got = jobs.add_yearly_files(spark, sf001, namespace="kept_years")
    assert_same(got, duck(sf001).sql(flights.ADDED_FILES_SQL).df())
    assert_same(routes.report(spark, "kept_years.route_sums"), duck(sf001).sql(rt.ROUTE_REPORT_SQL).df())

    source, numbers = jobs.store_for(spark, sf001).records(), [versions.version_number(spark, f"kept_years.{t}")
                                                              for t in ("flights", "route_sums")]
    late = source.filter(~F.col("src_file").startswith("2021"))
    assert not flights.merge(spark, "kept_years.flights", late) and not routes.add_files(spark, "kept_years.route_sums", late)
    assert numbers == [versions.version_number(spark, f"kept_years.{t}") for t in ("flights", "route_sums")]


def test_months_without_new_records_keep_their_folder(spark):
    rows = [{**FLIGHT, "Month": m, "src_file": f} for m, f in ((1, "a b.csv"), (2, "a b.csv"), (2, "b'c.csv"))]
    source = records(spark, rows)
    old = source.filter("src_file = 'a b.csv'")
    flights.create(spark, "kept_months.flights", old)
    assert routes.add_files(spark, "kept_months.sums", old, keep=False)
    before = versions.partition_folders(spark, "kept_months.flights")
    assert flights.merge(spark, "kept_months.flights", routes.new_files(spark, "kept_months.sums", source))
    assert routes.add_files(spark, "kept_months.sums", source)
    after = versions.partition_folders(spark, "kept_months.flights")
    assert after["202101"] == before["202101"] and after["202102"] != before["202102"]
    assert set(versions.partition_folders(spark, "kept_months.sums")) == {"a b.csv", "b'c.csv"}
    assert [r.N_routes for r in routes.report(spark, "kept_months.sums").collect()] == [3]


def test_audit_names_the_faulty_months(spark):
    good = fl.latest_flights(records(spark, [{**FLIGHT, "Month": m, "FlightNum": n} for m in (1, 2, 3, 4) for n in (1, 2, 3)]))
    month = F.col("month_key")
    bad = (good.filter(~((month == "202102") & (F.col("FlightNum") == 1)))
           .withColumn("TailNum", F.when((month == "202103") & (F.col("FlightNum") == 2), "T").otherwise(F.col("TailNum")))
           .withColumn("flight_id", F.when((month == "202104") & (F.col("FlightNum") == 3), "new").otherwise(F.col("flight_id"))))
    got = {r[0]: tuple(r)[1:] for r in compare_months(good, bad.repartition(5)).collect()}
    assert got == {"202101": (3, 3, 0, 0, 0, True), "202102": (3, 2, 1, 0, 0, False),
                   "202103": (3, 3, 0, 0, 1, False), "202104": (3, 3, 1, 1, 0, False)}
    assert {r[0]: r.surplus for r in compare_months(good.limit(0), good).collect()} == dict.fromkeys(got, 3)


def test_sketches_count_over_any_files(spark, sf001):
    source = jobs.store_for(spark, sf001).records()
    first = source.filter(F.col("src_file").startswith("2021"))
    assert sketches.add_files(spark, "kept_sketches.keys", first, keep=False)
    assert sketches.add_files(spark, "kept_sketches.keys", source)
    assert not sketches.add_files(spark, "kept_sketches.keys", source)
    names = [r[0] for r in first.select("src_file").distinct().collect()]
    for files, part in ((None, source), (names, first)):
        got = {r.key_name: r.distinct_values for r in sketches.distinct_keys(spark, "kept_sketches.keys", files).collect()}
        for name, columns in sketches.KEYS.items():
            exact = part.select(*columns).dropna().distinct().count()
            assert abs(got[name] - exact) <= 0.025 * exact


def test_published_tables_answer_like_the_sources(spark, sf001):
    jobs.publish_tables(spark, sf001, "kept_published")
    for job, name in ((jobs.get_route, "routes"), (jobs.get_airport, "airports"), (jobs.get_airport_columns, "airports"),
                      (jobs.scan_limit, "flights")):
        assert_same(job(spark.newSession(), "no/such/folder", table=f"kept_published.{name}"), job(spark, sf001).toPandas())
    assert all(r.loaded == e.loaded for r, e in zip(*(sorted(jobs.reconcile_counts(spark, sf001, n).collect())
                                                      for n in ("kept_published", None))))


def test_a_lost_day_is_found_in_published_tables(spark, sf001):
    from contrail.plans import publish as pb

    jobs.publish_tables(spark, sf001, "kept_faulty")
    stored = spark.table("kept_faulty.flights")
    day = stored.agg(F.max("day_key")).first()[0]
    pb.publish(spark, stored.filter(F.col("day_key") != day), "kept_faulty", "flights", ["month_key"])
    found = {r.table_name: r.expected - r.loaded for r in jobs.reconcile_counts(spark, sf001, "kept_faulty").collect()}
    assert found["flights"] == 1 and found["routes"] == 0


def test_streams_go_on_where_the_last_run_ended(spark, sf001, tmp_path):
    store, merged = jobs.store_for(spark, sf001), []
    # Each file in the landing folder is one batch.
    source, feed = store.records(), store.amendments()
    first = F.col("src_file").startswith("2021")
    source.filter(first).coalesce(1).write.mode("append").parquet(str(tmp_path / "records"))
    for late in (None, source.filter(~first)):
        if late is not None:
            late.coalesce(1).write.mode("append").parquet(str(tmp_path / "records"))
        sj.keep_flights(sj.record_stream(spark, str(tmp_path / "records")), "kept_stream.flights", str(tmp_path / "a"))
        merged.append(versions.version_number(spark, "kept_stream.flights"))
    assert merged == [1, 2]  # the second run merged the new file alone
    assert_same(spark.table("kept_stream.flights").select(*fl.COLUMNS), duck(sf001).sql(fl.LATEST_FLIGHTS_SQL).df())

    feed.repartition(2).write.parquet(str(tmp_path / "feed"))
    for place in ("b", "c"):  # a new checkpoint delivers the whole feed again
        sj.keep_flights(sj.amendment_stream(spark, str(tmp_path / "feed")), "kept_stream.flights", str(tmp_path / place))
    assert_same(spark.table("kept_stream.flights").select(*am.COLUMNS), duck(sf001).sql(am.UPSERT_AMENDMENTS_SQL).df())
    assert versions.version_number(spark, "kept_stream.flights") == 4

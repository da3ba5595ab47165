"""Flights-by-day table: keys, latest-wins, lookups and cells."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import flights as fl
from tests.conftest import assert_same, duck, json_cells, plan_text
from tests.helpers import records


def test_day_key_pads_and_never_truncates(spark):
    from contrail.functions import day_key
    df = spark.createDataFrame([(2007, 1, 11), (2007, 11, 1), (2007, 123, 4)], "Year int, Month int, DayofMonth int")
    assert [r[0] for r in df.select(day_key()).collect()] == ["20070111", "20071101", "200712304"]


def test_day_key_formats_only_dates_of_unusual_width(spark):
    from contrail.functions import day_key
    dates = [(2021, 12, 31), (1000, 0, 0), (9999, 99, 99), (999, 1, 2), (12345, 1, 2), (2021, 100, 1), (2021, 1, 100), (-5, 1, 2)]
    df = spark.createDataFrame(dates, "Year int, Month int, DayofMonth int").select(day_key().alias("day"))
    assert [r.day for r in df.collect()] == ["%04d%02d%02d" % d for d in dates]
    assert "ELSE format_string(" in plan_text(df)


def test_latest_record_wins_and_unkeyable_are_set_aside(spark):
    df = records(spark, [
        {"UniqueCarrier": "WN", "FlightNum": 2891, "Origin": "SMF", "Dest": "ONT", "DepTime": 700},
        {"UniqueCarrier": "WN", "FlightNum": 2891, "Origin": "ONT", "Dest": "LAS", "DepTime": 900},
        {"UniqueCarrier": "WN", "FlightNum": 2891, "Origin": "SMF", "Dest": "ONT", "DepTime": 705},
        {"UniqueCarrier": None, "FlightNum": 1, "Origin": "SMF", "Dest": None},
    ])
    got = {r.flight_id: r for r in fl.latest_flights(df).collect()}
    assert set(got) == {"WN2891SMFONT", "WN2891ONTLAS"}
    assert got["WN2891SMFONT"].DepTime == 705
    assert got["WN2891SMFONT"].day_key == "20210101" and got["WN2891SMFONT"].month_key == "202101"
    aside = fl.set_aside(df).collect()
    assert [(r.src_seq, r.reason) for r in aside] == [(4, "UniqueCarrier,Dest")]


def test_payload_keeps_nulls(spark):
    df = records(spark, [{"UniqueCarrier": "AA", "FlightNum": 1, "Origin": "A", "Dest": "B", "ArrTime": 5}])
    value = json.loads(fl.flight_cells(fl.latest_flights(df)).first().value)
    assert list(value) == ["DepTime", "ArrTime", "FlightNum", "Origin", "Dest", "TailNum", "Distance"]
    assert value["DepTime"] is None and value["ArrTime"] == 5


def test_cells_sort_as_text(spark):
    df = records(spark, [{"UniqueCarrier": "WN", "FlightNum": n, "Origin": "A", "Dest": "B"} for n in (2, 10)])
    cells = sorted(fl.flight_cells(fl.latest_flights(df)).collect(), key=lambda r: r.seq)
    assert [c.qualifier for c in cells] == ["WN10AB", "WN2AB"]


def test_month_equals_union_of_its_days(spark, sf001):
    flights = jobs.load_flights_by_day(spark, sf001)
    month = fl.flights_by_month(flights, "202112")
    days = [r[0] for r in month.select("day_key").distinct().collect()]
    total = sum(fl.flights_by_day(flights, d).count() for d in days[:3])
    assert total == month.filter(F.col("day_key").isin(days[:3])).count()


def test_bad_parameters(spark, sf001):
    flights = jobs.load_flights_by_day(spark, sf001)
    assert fl.flights_by_day(flights, "2021-1-1").count() == 0
    with pytest.raises(ValueError):
        fl.flights_by_month(flights, "2021")


def test_day_lookup_prunes_to_one_month(spark, sf001):
    flights = jobs.load_flights_by_day(spark, sf001)
    plan = plan_text(flights.filter((F.col("month_key") == "202112") & (F.col("day_key") == "20211201")))
    assert "PartitionFilters: [isnotnull(month_key" in plan


def test_day_rows_hold_each_flight_once(spark, sf001):
    rows = jobs.day_flight_rows(spark, sf001)
    exp = duck(sf001).sql(fl.DAY_ROW_SIZES_SQL).df()
    sizes = rows.select("day_key", "month_key", "n_flights")
    assert_same(sizes, exp)
    assert rows.filter(F.size("flights") != F.col("n_flights")).count() == 0


def test_load_twice_same_table(spark, sf001, tmp_path):
    from contrail.plans import loads
    rec = jobs.store_for(spark, sf001).records()
    a = loads.load_flights(rec, str(tmp_path / "a"))
    b = loads.load_flights(rec, str(tmp_path / "a"))
    assert fl.read_flights(spark, a["flights"]).exceptAll(fl.read_flights(spark, b["flights"])).count() == 0


CASES = [
    (jobs.load_flights_by_day, fl.LATEST_FLIGHTS_SQL),
    (jobs.flights_by_day, fl.BUSIEST_DAY_FLIGHTS_SQL),
    (jobs.flights_by_month, fl.DECEMBER_2021_FLIGHTS_SQL),
    (jobs.scan_limit, fl.FIRST_DAY_FLIGHTS_SQL),
    (jobs.airport_departures_by_day, fl.BUSIEST_ORIGIN_DEPARTURES_SQL),
    (jobs.load_flights_tall, fl.TALL_FLIGHTS_SQL),
    (jobs.trial_load_sample, fl.TRIAL_LOAD_SQL),
    (jobs.aircraft_rotations, fl.AIRCRAFT_ROTATIONS_SQL),
    (jobs.aircraft_utilisation, fl.AIRCRAFT_UTILISATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001).sql(sql).df())


def test_flight_cells_match_expected_sql(spark, sf001):
    got = json_cells(jobs.flights_cell_view(spark, sf001).toPandas())
    exp = json_cells(duck(sf001).sql(fl.FLIGHT_CELLS_SQL).df())
    assert sorted(map(tuple, got.values)) == sorted(map(tuple, exp.values))


def test_stored_flight_files_are_in_key_order(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    from contrail.plans import flights as fl

    records = spark.read.parquet(f"{sf001}/flight_records.parquet")
    fl.write_flights(fl.latest_flights(records), str(tmp_path / "day"))
    fl.write_tall(fl.tall_flights(records), str(tmp_path / "tall"))
    for name, key in (("day", ["day_key", "flight_id"]), ("tall", ["flight_key"])):
        files = list((tmp_path / name).rglob("*.parquet"))
        assert files
        for f in files:
            rows = list(zip(*(pq.ParquetFile(f).read(columns=key).column(k).to_pylist() for k in key)))
            assert rows == sorted(rows)


def test_day_rows_hold_the_winning_records(spark, sf001):
    source = jobs.store_for(spark, sf001)
    held = jobs.day_flight_rows(spark, sf001).selectExpr("day_key", "month_key", "explode(flights)").selectExpr(
        "day_key", "month_key", "key AS flight_id", "value.*")
    assert_same(held, source.flights().select(*held.columns).toPandas())

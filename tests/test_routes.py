"""Route report: hand-made cases for the tie, null and direction rules, and
comparison with expected-result SQL over the source tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import routes as rt
from tests.conftest import assert_same, duck, json_cells, plan_text
from tests.helpers import records


def _flights(spark):
    rows = [
        ("ONT", "LAS", "WN", "N2", 40, 10, 5),
        ("ONT", "LAS", "WN", "N1", 50, 0, -5),
        ("ONT", "LAS", "WN", None, None, None, None),
        ("ONT", "LAS", "US", "N7", 60, 20, 30),
        ("ONT", "LAS", "AA", None, 30, -4, -6),
        ("LAS", "ONT", "WN", "N1", None, None, None),
    ]
    keys = ["Origin", "Dest", "UniqueCarrier", "TailNum", "AirTime", "DepDelay", "ArrDelay"]
    return records(spark, [dict(zip(keys, r)) for r in rows])


def test_report_rules(spark):
    got = {(r.route_key, r.rank): r for r in rt.route_report(_flights(spark)).collect()}
    assert set(got) == {("LASONT", 1), ("ONTLAS", 1), ("ONTLAS", 2), ("ONTLAS", 3)}
    las = got[("LASONT", 1)]
    assert (las.UniqueCarrier, las.Avg_delay_dep, las.N_routes, las.TailNum,
            las.N_routes_airplane, las.Avg_duration) == ("WN", None, 1, "N1", 1, None)
    wn = got[("ONTLAS", 1)]
    # Ties on tail count go to the smaller tail; a null tail never wins.
    assert (wn.UniqueCarrier, wn.Avg_delay_dep, wn.Avg_delay_arr, wn.N_routes, wn.TailNum,
            wn.N_routes_airplane, wn.Avg_duration) == ("WN", 5.0, 0.0, 3, "N1", 1, 45.0)
    aa = got[("ONTLAS", 2)]
    assert (aa.UniqueCarrier, aa.TailNum, aa.N_routes_airplane) == ("AA", None, None)
    assert got[("ONTLAS", 3)].UniqueCarrier == "US"


def test_route_mean_is_over_flights_not_carriers(spark):
    df = records(spark, [
        {"Origin": "SMF", "Dest": "ONT", "UniqueCarrier": "AA", "AirTime": 10},
        {"Origin": "SMF", "Dest": "ONT", "UniqueCarrier": "AA", "AirTime": 20},
        {"Origin": "SMF", "Dest": "ONT", "UniqueCarrier": "BB", "AirTime": 60},
        {"Origin": "SMF", "Dest": "ONT", "UniqueCarrier": None, "AirTime": 90},
    ])
    rows = rt.route_report(df).collect()
    assert {r.UniqueCarrier for r in rows} == {"AA", "BB"}
    # The null carrier counts toward the route mean only.
    assert all(r.Avg_duration == 45.0 for r in rows)


def test_rank_ties_go_to_smaller_code(spark):
    df = records(spark, [{"Origin": "AAA", "Dest": "BBB", "UniqueCarrier": c} for c in ["ZZ", "AB", "AA"]])
    ranks = {r.UniqueCarrier: r.rank for r in rt.rank_carriers(df).collect()}
    assert ranks == {"AA": 1, "AB": 2, "ZZ": 3}


def test_route_cells_pad_ranks_and_add_summary(spark):
    cells = rt.route_cells(rt.route_report(_flights(spark))).collect()
    quals = sorted(c.qualifier for c in cells if c.row_key == "ONTLAS")
    assert quals == ["00001", "00002", "00003", "99999"]


def test_zero_pad_never_truncates(spark):
    from contrail.functions import zero_pad
    from pyspark.sql import functions as F
    out = spark.createDataFrame([(7,), (123456,), (None,)], "n int").select(
        zero_pad(F.col("n")).alias("q")).collect()
    assert [r.q for r in out] == ["00007", "123456", None]


CASES = [
    (jobs.route_report, rt.ROUTE_REPORT_SQL),
    (jobs.route_avg_duration, rt.ROUTE_AVG_DURATION_SQL),
    (jobs.carrier_avg_delays, rt.CARRIER_AVG_DELAYS_SQL),
    (jobs.carrier_frequency, rt.CARRIER_FREQUENCY_SQL),
    (jobs.rank_carriers, rt.RANK_CARRIERS_SQL),
    (jobs.most_used_aircraft, rt.MOST_USED_AIRCRAFT_SQL),
    (jobs.most_used_model, rt.MOST_USED_MODEL_SQL),
    (jobs.route_report_named, rt.ROUTE_REPORT_NAMED_SQL),
    (jobs.route_report_full, rt.ROUTE_REPORT_FULL_SQL),
    (jobs.route_report_for_month, rt.ROUTE_REPORT_FOR_DECEMBER_2021_SQL),
    (jobs.route_report_deduplicated, rt.ROUTE_REPORT_DEDUPLICATED_SQL),
    (jobs.carrier_route_share, rt.CARRIER_ROUTE_SHARE_SQL),
    (jobs.get_route, rt.GET_BUSIEST_ROUTE_SQL),
    (jobs.airport_route_summary, rt.BUSIEST_AIRPORT_ROUTE_SUMMARY_SQL),
    (jobs.route_delay_trend, rt.ROUTE_DELAY_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001).sql(sql).df())


def test_cells_match_expected_sql(spark, sf001):
    got = jobs.load_routes(spark, sf001).toPandas()
    exp = duck(sf001).sql(rt.LOAD_ROUTES_SQL).df()
    assert sorted(map(tuple, json_cells(got).values)) == sorted(map(tuple, json_cells(exp).values))


def test_flagship_plan_shuffles_twice_and_prunes(spark, sf001):
    plan = plan_text(jobs.route_report(spark, sf001))
    assert plan.count("Exchange") == 2
    assert "PushedFilters: [IsNotNull(Origin), IsNotNull(Dest)]" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ranks_run_from_one_to_n(spark, sf001):
    report = jobs.route_report(spark, sf001)
    bad = (report.groupBy("route_key")
           .agg(F.count("*").alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                F.count_distinct("rank").alias("d"))
           .filter("lo != 1 OR hi != n OR d != n"))
    assert bad.count() == 0


def test_flights_add_up_to_keyed_records(spark, sf001):
    report = jobs.route_report(spark, sf001)
    total = report.agg(F.sum("N_routes")).first()[0]
    keyed = duck(sf001).sql("SELECT count(*) FROM flight_records WHERE Origin IS NOT NULL AND Dest "
                            "IS NOT NULL AND UniqueCarrier IS NOT NULL").fetchall()[0][0]
    assert total == keyed


def test_rank_reaching_summary_qualifier_fails_the_load(spark):
    from pyspark.errors import PySparkException
    from pyspark.sql import types as T

    def route(carriers):
        return spark.range(carriers).select(
            F.lit("AAA").alias("Origin"), F.lit("BBB").alias("Dest"),
            F.format_string("C%06d", "id").alias("UniqueCarrier"),
            F.lit(None).cast(T.StringType()).alias("TailNum"),
            F.lit(60).alias("AirTime"), F.lit(1).alias("DepDelay"), F.lit(2).alias("ArrDelay"))

    ok = rt.route_cells(rt.route_report(route(99_998)))
    assert ok.filter(F.col("qualifier") == "99998").count() == 1
    with pytest.raises(PySparkException):
        rt.route_cells(rt.route_report(route(99_999))).write.format("noop").mode("overwrite").save()

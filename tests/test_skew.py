"""Hot keys: one key holding a third of the rows still gives exact results,
and the plans reduce it before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.plans import audits as au
from contrail.plans import flights as fl
from contrail.plans import routes as rt
from tests.conftest import plan_text
from tests.helpers import records


def _hot(spark, n=3000):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # A third of all rows: one route, one carrier, one flight, one tail.
            rows.append({"Origin": "HOT", "Dest": "SPT", "UniqueCarrier": "HH", "FlightNum": 1,
                         "TailNum": "N1", "AirTime": i % 7, "DepDelay": i % 5, "ArrDelay": i % 11})
        else:
            rows.append({"Origin": f"O{i % 17:02d}", "Dest": f"D{i % 13:02d}", "UniqueCarrier": f"C{i % 5}",
                         "FlightNum": i, "TailNum": f"T{i % 29}", "AirTime": i % 50, "DepDelay": i % 9,
                         "ArrDelay": i % 23, "DayofMonth": 1 + i % 28})
    return records(spark, rows).repartition(6)


def test_hot_route_report_is_exact(spark):
    df = _hot(spark)
    (hot,) = rt.route_report(df).filter(F.col("route_key") == "HOTSPT").collect()
    vals = [i for i in range(3000) if i % 3 == 0]
    assert hot.N_routes == len(vals) and hot.N_routes_airplane == len(vals) and hot.TailNum == "N1"
    assert abs(hot.Avg_duration - sum(i % 7 for i in vals) / len(vals)) < 1e-12
    assert abs(hot.Avg_delay_arr - sum(i % 11 for i in vals) / len(vals)) < 1e-12


def test_hot_flight_collapses_to_last_record(spark):
    df = _hot(spark)
    hot = fl.latest_flights_with_seq(df).filter(F.col("flight_id") == "HH1HOTSPT").collect()
    assert len(hot) == 1 and hot[0].src_seq == max(i + 1 for i in range(3000) if i % 3 == 0)


def test_hot_key_is_reduced_before_the_shuffle(spark):
    df = _hot(spark)
    latest_plan = plan_text(fl.latest_flights(df))
    assert "WindowGroupLimit" in latest_plan and "Partial" in latest_plan
    report_plan = plan_text(rt.route_report(df))
    assert "partial_count" in report_plan and "partial_sum" in report_plan
    daily_plan = plan_text(au.daily_flight_counts(df))
    assert daily_plan.count("partial_") >= 2

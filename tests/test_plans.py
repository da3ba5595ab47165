"""Physical plans: no Python evaluation, broadcast dimensions, pruned scans."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.plans import amendments as am
from contrail.plans import flights as fl
from contrail.plans import waits
from contrail.tables import flights as stored_flights
from contrail.tables import history
from contrail.tables.audit import day_digests
from tests.conftest import plan_text
from tests.helpers import records

JVM_ONLY = ["route_report", "route_report_full", "carrier_frequency", "most_used_model",
            "daily_flight_counts", "restated_flights", "unknown_airport_codes", "airport_traffic",
            "approx_route_delay_quantiles", "approx_distinct_flights_per_day", "load_airports",
            "arr_delay_outliers", "flights_by_month", "malformed_airport_lines"]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_dimensions_are_broadcast(spark, sf001):
    plan = plan_text(jobs.route_report_named(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_model_join_sees_tail_counts_not_records(spark, sf001):
    plan = plan_text(jobs.most_used_model(spark, sf001))
    join_at = plan.index("BroadcastHashJoin")
    # The aggregation by route, carrier and tail sits below the join.
    assert "HashAggregate(keys=[Origin" in plan[join_at:]


def test_waits_read_each_group_once(spark):
    """A frame that ends with its group is summed anew for every row, which a busy route cannot afford."""
    plan = plan_text(waits.cancelled_flight_waits(records(spark, [{}])))
    assert "RangeFrame" in plan and "unboundedfollowing" not in plan


def test_stored_versions_are_numbered_in_place(spark):
    """Versions are chosen where they are stored, without another shuffle."""
    rows = records(spark, [{}])
    given = fl.keyed_records(rows).selectExpr("*", "0L AS amend_id", "current_timestamp() AS valid_from", "false AS _amended")
    assert plan_text(history._numbered(given.repartitionByRange(*fl.KEY))).count("Exchange ") == 1


def test_audits_compare_single_days(spark):
    rows = records(spark, [{"UniqueCarrier": "AA", "FlightNum": 1, "Origin": "A", "Dest": "B", "DayofMonth": d} for d in (1, 2)])
    assert {r.day_key: r.flights for r in day_digests(fl.latest_flights(rows)).collect()} == {"20210101": 1, "20210102": 1}


def test_stored_winners_are_chosen_in_place(spark):
    """The winning rows are chosen where they are stored, without another shuffle."""
    rows = records(spark, [{}])
    placed = stored_flights._delivered(rows, 1).repartitionByRange(*fl.KEY)
    assert plan_text(stored_flights._winners(placed)).count("Exchange ") == 1


def test_day_rows_move_records_once(spark, sf001):
    """A day's flights are chosen and gathered after one shuffle, and nothing is sorted before it."""
    plan = plan_text(jobs.day_flight_rows(spark, sf001))
    assert plan.count("Exchange ") == 1 and "Sort " not in plan[plan.index("Exchange "):]


def test_amendments_are_merged_in_place(spark):
    """Stored flights and amendments are moved once, together."""
    stored = fl.keyed_records(records(spark, [{}])).select(*fl.COLUMNS)
    feed = records(spark, [{}]).selectExpr("*", "0L AS amend_id", "current_timestamp() AS amended_at")
    assert plan_text(fl.last_written(am._candidates(stored, feed), am.COLUMNS, am._MADE)).count("Exchange ") == 1

"""File readers: CSV round trips and line numbering across splits."""

from __future__ import annotations

import os

from contrail import sources
from contrail.plans import routes as rt
from tests.conftest import assert_same


def test_fused_report_equals_joined(spark, sf001):
    records = sources.read_flight_records(spark, sources.source_path(sf001, "flight_records"))
    assert_same(rt.route_report(records), rt.route_report_joined(records).toPandas())

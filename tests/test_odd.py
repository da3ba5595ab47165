"""Every job with expected-result SQL, over the small tables with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from tests import test_airports, test_audits, test_flights, test_routes
from tests.conftest import assert_same, data_dir, duck

CASES = test_routes.CASES + test_flights.CASES + test_airports.CASES + test_audits.CASES


@pytest.fixture(scope="module")
def odd() -> str:
    folder = os.path.join(data_dir(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), duck(odd).sql(sql).df())

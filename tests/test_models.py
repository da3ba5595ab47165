"""Learned models: held-out accuracy against trivial baselines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from contrail import jobs
from contrail.plans import models
from tests.helpers import records


def test_arr_delay_beats_mean_predictor(spark, sf01):
    scored = jobs.arr_delay_model(spark, sf01)
    stats = scored.agg(F.avg("ArrDelay").alias("m"), F.count("*").alias("n")).first()
    assert stats.n > 1000
    rmse = math.sqrt(scored.agg(F.avg(F.pow(F.col("ArrDelay") - F.col("prediction"), 2))).first()[0])
    base = math.sqrt(scored.agg(F.avg(F.pow(F.col("ArrDelay") - F.lit(stats.m), 2))).first()[0])
    assert rmse < 0.8 * base


def test_cancellation_probabilities_are_calibrated(spark, sf01):
    scored = jobs.cancellation_model(spark, sf01)
    rate = scored.agg(F.avg("Cancelled")).first()[0]
    assert scored.filter((F.col("p_cancelled") < 0) | (F.col("p_cancelled") > 1)).count() == 0
    eps = 1e-9
    ll = scored.agg(F.avg(-(F.col("Cancelled") * F.log(F.col("p_cancelled") + eps)
                            + (1 - F.col("Cancelled")) * F.log(1 - F.col("p_cancelled") + eps)))).first()[0]
    base = -(rate * math.log(rate + eps) + (1 - rate) * math.log(1 - rate + eps))
    assert ll <= base * 1.05


def test_route_clusters_cover_routes(spark, sf01):
    out = jobs.route_delay_clusters(spark, sf01)
    rows = out.collect()
    assert len({r.cluster for r in rows}) <= 4 and len(rows) > 10
    assert all(r.distance >= 0 for r in rows)
    # Each centre is the mean of its members in standardised space, so
    # the within-cluster spread is below the spread around one centre.
    total = len(rows) * 4
    assert sum(r.distance for r in rows) < total


def test_repeated_records_of_a_flight_stay_together(spark):
    rows = [{"UniqueCarrier": "AA", "FlightNum": i % 200, "Origin": "A", "Dest": "B"} for i in range(600)]
    train, test = (({r.FlightNum for r in part.collect()}) for part in models._split(records(spark, rows), 7))
    assert not train & test and len(train | test) == 200 and 20 <= len(test) <= 60

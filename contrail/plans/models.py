"""Learned models over the flight records, with Spark MLlib.

Each model is fitted on the usable records of about 80% of the flights and
scored on those of the others; the jobs return the held-out records with their scores so
the accuracy can be measured against the truth.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.plans import flights as fl

#: Records whose features one task holds.
PART_ROWS = 500_000
CATEGORIES = ["Origin", "Dest", "UniqueCarrier", "Month", "DayOfWeek", "dep_hour", "arr_hour"]


def _schedule(records: DataFrame) -> DataFrame:
    """Records with a carrier and a route, plus scheduled departure and arrival hours."""
    return (records.filter(fl.keyable(records))
            .withColumn("dep_hour", F.floor(F.coalesce("CRSDepTime", F.lit(0)) / 100).cast("int"))
            .withColumn("arr_hour", F.floor(F.coalesce("CRSArrTime", F.lit(0)) / 100).cast("int")))


def _split(records: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Training and held-out records; all records of one flight fall on the same side."""
    flight = F.xxhash64(F.lit(seed), *fl.DATE, "UniqueCarrier", "FlightNum", "Origin", "Dest")
    held_out = F.pmod(flight, F.lit(5)) == 0
    return records.filter(~held_out), records.filter(held_out)


def _spread(rows: DataFrame) -> DataFrame:
    """The rows in parts of bounded size, as training holds each part's features in memory."""
    return rows.repartition(1 + rows.count() // PART_ROWS, "src_seq")


def _features(numeric: list[str]) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep",
                         stringOrderType="alphabetAsc") for c in CATEGORIES]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORIES],
                        outputCols=[f"{c}_v" for c in CATEGORIES], handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORIES] + numeric, outputCol="features")
    return [*idx, enc, vec]


def arr_delay_model(records: DataFrame, seed: int = 7) -> DataFrame:
    """Arrival delay from route, carrier, date, schedule and departure delay.

    A linear regression on one-hot categories and the departure delay,
    fitted with L-BFGS, which works for any number of features.
    Returns the held-out records with ``prediction``.
    """
    usable = _schedule(records).filter(F.col("ArrDelay").isNotNull() & F.col("DepDelay").isNotNull())
    usable = usable.withColumn("dep_delay", F.col("DepDelay").cast("double"))
    train, test = _split(usable, seed)
    train = _spread(train.select("src_seq", *CATEGORIES, "dep_delay", "ArrDelay"))
    model = Pipeline(stages=[*_features(["dep_delay"]),
                             LinearRegression(featuresCol="features", labelCol="ArrDelay",
                                              regParam=0.01, solver="l-bfgs")]).fit(train)
    return model.transform(test).select("src_seq", "Origin", "Dest", "UniqueCarrier", "ArrDelay",
                                        "prediction")


def cancellation_model(records: DataFrame, seed: int = 7) -> DataFrame:
    """Probability that a scheduled flight is cancelled, from route, carrier, date and schedule.

    A logistic regression on one-hot categories.  Its L2 penalty is chosen
    on a validation split of the training records by log loss, so weak
    signals do not turn into overconfident scores.  Returns the held-out
    records with ``p_cancelled``.
    """
    usable = _schedule(records).withColumn("label", F.col("Cancelled").cast("double"))
    train, test = _split(usable, seed)
    train = _spread(train.select("src_seq", *CATEGORIES, "label"))
    features = Pipeline(stages=_features([])).fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50)
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.001, 0.01, 0.1, 1.0]).build()
    tuned = TrainValidationSplit(
        estimator=lr, estimatorParamMaps=grid, trainRatio=0.75, seed=seed,
        evaluator=MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss"))
    model = tuned.fit(features.transform(train))
    scored = model.transform(features.transform(test))
    return scored.select("src_seq", "Origin", "Dest", "UniqueCarrier", "Cancelled",
                         vector_to_array("probability")[1].alias("p_cancelled"))


PROFILE = ["dep_mean", "dep_std", "arr_mean", "arr_std"]


def route_delay_profiles(records: DataFrame) -> DataFrame:
    """Per route: flights and the mean and spread of departure and arrival delay."""
    return (records.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
            .groupBy("Origin", "Dest")
            .agg(F.count(F.lit(1)).alias("flights"),
                 F.avg("DepDelay").alias("dep_mean"), F.stddev_pop("DepDelay").alias("dep_std"),
                 F.avg("ArrDelay").alias("arr_mean"), F.stddev_pop("ArrDelay").alias("arr_std"))
            .na.drop(subset=PROFILE))


def route_delay_clusters(records: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means groups of routes by delay profile (standardised features).

    Returns each route's profile, its ``cluster`` and its squared
    ``distance`` to the cluster centre in standardised units.
    """
    profiles = route_delay_profiles(records)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed)]).fit(profiles)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(profiles)
    centre = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    feats = vector_to_array("features")
    dist = F.aggregate(F.sequence(F.lit(0), F.lit(len(PROFILE) - 1)), F.lit(0.0),
                       lambda acc, i: acc + F.pow(feats[i] - centre[F.col("cluster")][i], 2))
    return scored.select("Origin", "Dest", "flights", *PROFILE,
                         F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))

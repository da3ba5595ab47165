"""Builders of small flight-record tables for hand-made cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Flight records with every column of the source; unset columns are null.

    ``src_seq`` defaults to the row's position, and the year/month/day to
    2021-01-01, so each case sets only the columns it is about.
    """
    names = [f.name for f in schemas.FLIGHT_RECORDS.fields]
    full = []
    for i, r in enumerate(rows, start=1):
        base = {"src_seq": i, "src_file": "2021-000.csv", "src_line": i + 1,
                "Year": 2021, "Month": 1, "DayofMonth": 1, "Cancelled": 0, "Diverted": 0}
        base.update(r)
        full.append(tuple(base.get(n) for n in names))
    return spark.createDataFrame(full, schemas.FLIGHT_RECORDS)

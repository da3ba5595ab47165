"""Parquet sources, read by column name with declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas


def source_path(folder: str, table: str) -> str:
    """Path of one source table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the yearly flight files, one row per source record."""
    return _read(spark, path, schemas.FLIGHT_RECORDS)


def read_amendments(spark: SparkSession, path: str) -> DataFrame:
    """The feed of flight amendments, in delivery order."""
    return _read(spark, path, schemas.FLIGHT_AMENDMENTS)


def read_airport_lines(spark: SparkSession, path: str) -> DataFrame:
    """The airports file as numbered raw text lines."""
    return _read(spark, path, schemas.AIRPORT_LINES)


def read_airport_patches(spark: SparkSession, path: str) -> DataFrame:
    """Hand repairs: whole corrected airport records by line number."""
    return _read(spark, path, schemas.AIRPORT_PATCHES)


def read_carriers(spark: SparkSession, path: str) -> DataFrame:
    """The carrier list: code and description."""
    return _read(spark, path, schemas.CARRIERS)


def read_plane_data(spark: SparkSession, path: str) -> DataFrame:
    """The aircraft list, one row per tail number."""
    return _read(spark, path, schemas.PLANE_DATA)


def read_aircraft_plan(spark: SparkSession, path: str) -> DataFrame:
    """The plan of which aircraft flies which flight, in the order it was issued."""
    return _read(spark, path, schemas.AIRCRAFT_PLAN)

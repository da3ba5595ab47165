"""One folder of source tables, and the airline tables loaded from them.

A job makes its own store, so a changed source always gives a changed result.
Lookups filter the sources, or read a published table; only loads write tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import sources
from contrail.plans import airports as ap
from contrail.plans import flights as fl
from contrail.plans import loads
from contrail.session import fresh_dir

ROUTE_CELL_SCHEMA = "row_key string, family string, qualifier string, value string"


class AirlineStore:
    """Sources of one folder and the tables loaded from them.

    Tables are written below ``root`` (a fresh folder in the shared
    folder by default) the first time this store is asked for them.
    """

    def __init__(self, spark: SparkSession, source_dir: str, root: str | None = None):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.root = root or fresh_dir(spark, "tables")
        self._paths: dict[str, str] = {}

    def _source(self, name: str) -> str:
        return sources.source_path(self.source_dir, name)

    def records(self) -> DataFrame:
        return sources.read_flight_records(self.spark, self._source("flight_records"))

    def amendments(self) -> DataFrame:
        return sources.read_amendments(self.spark, self._source("flight_amendments"))

    def airport_lines(self) -> DataFrame:
        return sources.read_airport_lines(self.spark, self._source("airport_lines"))

    def airport_patches(self) -> DataFrame:
        return sources.read_airport_patches(self.spark, self._source("airport_patches"))

    def carriers(self) -> DataFrame:
        return sources.read_carriers(self.spark, self._source("carriers"))

    def planes(self) -> DataFrame:
        return sources.read_plane_data(self.spark, self._source("plane_data"))

    def aircraft_plan(self) -> DataFrame:
        return sources.read_aircraft_plan(self.spark, self._source("aircraft_plan"))

    def path(self, table: str) -> str:
        """Path of a stored table, loading it first if needed."""
        if table not in self._paths:
            if table in ("airports", "malformed", "set_aside"):
                self._paths.update(loads.load_airports(self.airport_lines(), self.airport_patches(),
                                                       self.root))
            elif table in ("flights", "quarantine"):
                self._paths.update(loads.load_flights(self.records(), self.root))
            elif table == "routes":
                self._paths.update(loads.load_routes(self.records(), self.root))
            elif table == "flights_tall":
                self._paths.update(loads.load_flights_tall(self.records(), self.root))
            else:
                raise KeyError(table)
        return self._paths[table]

    def airports(self) -> DataFrame:
        """The airports as the sources have them now, not stored."""
        return ap.load_airports(self.airport_lines(), self.airport_patches())

    def flights(self) -> DataFrame:
        """The flights by day as the sources have them now, not stored."""
        return fl.latest_flights(self.records())

    def stored_airports(self) -> DataFrame:
        return ap.read_airports(self.spark, self.path("airports"))

    def stored_flights(self) -> DataFrame:
        return fl.read_flights(self.spark, self.path("flights"))

    def flights_tall(self) -> DataFrame:
        return fl.read_tall(self.spark, self.path("flights_tall"))

    def route_cells(self) -> DataFrame:
        return self.spark.read.schema(ROUTE_CELL_SCHEMA).parquet(self.path("routes"))

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


def store_for(spark: SparkSession, source_dir: str) -> AirlineStore:
    """A new store of ``source_dir``: every load made through it reads the sources again."""
    return AirlineStore(spark, source_dir)

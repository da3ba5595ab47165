"""Load jobs: build each keyed table from its sources and store it.

Each load writes its table and its side outputs (malformed lines, records
set aside) under one folder, and returns the paths it wrote.  Writes use
overwrite mode over deterministic inputs, so loading the same sources
twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas, sources
from contrail.functions import flight_key
from contrail.plans import airports as ap
from contrail.plans import flights as fl
from contrail.plans import routes as rt


def load_airports(lines: DataFrame, patches: DataFrame, folder: str) -> dict[str, str]:
    """Parse, repair, strip and key the airports; store them sorted by code.

    Also stores the malformed-line report (with field counts) and the
    malformed lines that have no repair.
    """
    paths = {"airports": f"{folder}/airports",
             "malformed": f"{folder}/airports_malformed",
             "set_aside": f"{folder}/airports_set_aside"}
    ap.malformed_lines(lines, patches).write.mode("overwrite").parquet(paths["malformed"])
    ap.unrepaired_lines(lines, patches).write.mode("overwrite").parquet(paths["set_aside"])
    ap.write_airports(ap.load_airports(lines, patches), paths["airports"])
    return paths


def load_flights(records: DataFrame, folder: str) -> dict[str, str]:
    """Latest-wins flights by day, stored by month; unkeyable records set aside."""
    paths = {"flights": f"{folder}/flights", "quarantine": f"{folder}/flights_quarantine"}
    fl.set_aside(records).write.mode("overwrite").parquet(paths["quarantine"])
    fl.write_latest(fl.keyed_records(records), paths["flights"])
    return paths


def load_yearly_files(spark: SparkSession, files, folder: str) -> DataFrame:
    """Load yearly flight CSV files, as delivered, into a flights-by-day table.

    ``files`` is a folder or a list of paths.  The last record of a flight wins:
    the later file name, then the later line; both are kept with the flight.
    Records that cannot be keyed are stored beside the table.
    """
    columns = {f.name: f.dataType for f in schemas.FLIGHT_RECORDS.fields
               if f.name in (*schemas.FLIGHT_KEY, *schemas.FLIGHT_DETAIL)}
    records = sources.read_csv_lines(spark, files, columns)
    fl.set_aside(records).write.mode("overwrite").parquet(f"{folder}/flights_quarantine")
    place = ["src_file", "src_line"]
    fl.write_latest(fl.keyed_records(records), f"{folder}/flights", order=place, extra=place)
    stored = spark.read.schema(f"{fl.FLIGHTS_SCHEMA}, src_file string, src_line bigint").parquet(f"{folder}/flights")
    return stored.select(*fl.COLUMNS, "src_file", "src_line")


def load_airports_file(spark: SparkSession, file: str, patches: DataFrame, folder: str) -> DataFrame:
    """Load the airports CSV file, as delivered, into an airports table with line numbers.

    Lines are numbered by their place in the file, header first, which is how the
    hand repairs name them.  Malformed lines without a repair are stored beside
    the table.
    """
    lines = sources.read_text_lines(spark, file)
    ap.unrepaired_lines(lines, patches).write.mode("overwrite").parquet(f"{folder}/airports_set_aside")
    ap.write_airports(ap.numbered_airports(lines, patches), f"{folder}/airports")
    return spark.read.parquet(f"{folder}/airports")


def load_flights_tall(records: DataFrame, folder: str) -> dict[str, str]:
    """The draft layout, stored by month and sorted by flight key."""
    paths = {"flights_tall": f"{folder}/flights_tall"}
    fl.write_latest(fl.keyed_records(records), paths["flights_tall"], derived={"flight_key": flight_key()})
    return paths


def write_route_cells(cells: DataFrame, path: str) -> None:
    """Store route cells sorted by row key and qualifier."""
    (cells.repartitionByRange("row_key", "qualifier")
          .sortWithinPartitions("row_key", "qualifier")
          .write.mode("overwrite").parquet(path))


def write_route_report(report: DataFrame, path: str) -> None:
    """Store route report rows sorted by route key and rank."""
    (report.repartitionByRange("route_key", "rank").sortWithinPartitions("route_key", "rank")
           .write.mode("overwrite").parquet(path))


def load_routes(records: DataFrame, folder: str) -> dict[str, str]:
    """The route report in cell form; fails if a rank reaches 99999."""
    paths = {"routes": f"{folder}/routes"}
    write_route_cells(rt.route_cells(rt.route_report(records)), paths["routes"])
    return paths

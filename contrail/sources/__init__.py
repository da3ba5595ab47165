"""Readers for the airline sources: Parquet tables, CSV files and text lines."""
from contrail.sources.tables import (read_aircraft_plan, read_airport_lines, read_airport_patches,
                                     read_amendments, read_carriers,
                                     read_flight_records, read_plane_data,
                                     source_path)

__all__ = ["read_flight_records", "read_amendments", "read_airport_lines",
           "read_airport_patches", "read_carriers", "read_plane_data", "read_aircraft_plan",
           "source_path"
           ]

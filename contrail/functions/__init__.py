"""Column expressions: keys, text cleaning, CSV fields and payloads.

All are built from ``pyspark.sql.functions`` so they stay inside the JVM
and whole-stage code generation.
"""

from contrail.functions.keys import (day_key, flight_id, flight_key,
                                     month_key, route_key, zero_pad)
from contrail.functions.payload import pack_json
from contrail.functions.text import csv_fields, strip_outer

__all__ = ["day_key", "month_key", "flight_id", "flight_key", "route_key",
           "zero_pad", "pack_json", "csv_fields", "strip_outer"]

"""Packed cell values: a record of named fields as JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pack_json(*fields) -> Column:
    """A JSON object of the given columns, in the given order.

    Missing values are written as ``null`` rather than left out, so every
    cell carries every field.  Pass ``(name, column)`` pairs to rename.
    """
    cols = []
    for f in fields:
        if isinstance(f, tuple):
            name, c = f
            cols.append((F.col(c) if isinstance(c, str) else c).alias(name))
        else:
            cols.append(F.col(f))
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})

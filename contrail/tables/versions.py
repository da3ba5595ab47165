"""Tables that change by whole versions.

Readers use a view.  Behind it stands a catalog table whose partitions may lie in
different folders: a new version has its own folders for the partitions that changed
and points to the old folders for all others, so nothing else is rewritten.  Replacing
the view is the one catalog change that makes a version current.  Until then readers
see the old version, and a change that fails half-way leaves it as it was.

One writer at a time is expected.  Earlier versions stay readable for queries that
have started on them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.publish import namespace_location, register

_BEHIND, _NUMBER = "contrail.version.table", "contrail.version.number"


def _partition(shown: str) -> tuple[str, str]:
    """Column and value of a partition as the catalog lists it."""
    column, value = shown.split("=", 1)
    return column, unquote(value)


def _quoted(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    if not spark.catalog.tableExists(table):
        return {}
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def version_number(spark: SparkSession, table: str) -> int:
    """The number of the current version; 0 if there is no such table."""
    return int(_properties(spark, table).get(_NUMBER, 0))


def partition_folders(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of every partition of the current version."""
    behind = _properties(spark, table).get(_BEHIND)
    if not behind:
        return {}
    out = {}
    for (partition,) in spark.sql(f"SHOW PARTITIONS {behind}").collect():
        column, value = _partition(partition)
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {behind} PARTITION ({column} = {_quoted(value)})").collect()
        out[value] = next(r.data_type for r in rows if r.col_name == "Location")
    return out


def switch(spark: SparkSession, table: str, rows: DataFrame, folder: str, partition: str, keep: bool = True) -> None:
    """Make a version current that has the partitions written to ``folder``.

    With ``keep`` it also has all other partitions of the version before it; without,
    the table holds the new ones alone.  ``rows`` gives the columns; ``partition`` is
    one of them and holds text.
    """
    namespace, name = table.split(".")
    number = version_number(spark, table) + 1
    kept = partition_folders(spark, table) if keep else {}
    behind = f"{name}_{number}_{uuid.uuid4().hex[:8]}"
    register(spark, namespace, behind, folder, rows.schema, [partition])
    new = {_partition(r[0])[1] for r in spark.sql(f"SHOW PARTITIONS {namespace}.{behind}").collect()}
    add = " ".join(f"PARTITION ({partition} = {_quoted(v)}) LOCATION {_quoted(at)}" for v, at in kept.items() if v not in new)
    if add:
        spark.sql(f"ALTER TABLE {namespace}.{behind} ADD {add}")
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('{_BEHIND}' = '{namespace}.{behind}', "
              f"'{_NUMBER}' = '{number}') AS SELECT {columns} FROM {namespace}.{behind}")


def write_partitions(spark: SparkSession, table: str, rows: DataFrame, partition: str, sort: list[str],
                     choose: Callable[[DataFrame], DataFrame] | None = None) -> str:
    """Write changed partitions to a new folder of the table's namespace, sorted, and return it.

    ``choose`` makes the stored rows from ``rows`` once those equal in ``sort`` are together,
    so that its windows over these columns move no row again.
    """
    folder = f"{namespace_location(spark, table.split('.')[0])}/{table.split('.')[1]}-{uuid.uuid4().hex[:12]}"
    placed = rows.repartitionByRange(*[F.col(c) for c in sort])
    ((choose(placed) if choose else placed).sortWithinPartitions(partition, *sort)
         .write.partitionBy(partition).parquet(folder))
    return folder

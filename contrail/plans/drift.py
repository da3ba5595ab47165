"""What a new yearly file holds that earlier files did not."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail import schemas


def yearly_file_drift(records: DataFrame) -> DataFrame:
    """Per source file and column: nulls, distinct values, and values that no earlier file had.

    Files follow each other by name.  Records are reduced to one row per file, column and
    value in the scan tasks, so columns with few values cost little more than the scan.
    """
    columns = schemas.CONTENT_COLUMNS
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                 for c in columns]))
    counts = (records.select("src_file", values.alias("_v")).groupBy("src_file", "_v.column_name", "_v.value")
              .agg(F.count(F.lit(1)).alias("n")))
    first = F.min("src_file").over(Window.partitionBy("column_name", "value"))
    known, unseen = F.col("value").isNotNull(), F.col("value").isNotNull() & (F.col("src_file") == F.col("_first"))
    return (counts.withColumn("_first", first).groupBy("src_file", "column_name").agg(
        F.sum("n").alias("records"), F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(known).alias("distinct_values"), F.count_if(unseen).alias("unseen_values"),
        F.coalesce(F.sum(F.when(unseen, F.col("n"))), F.lit(0)).alias("unseen_records")))


def _column_drift_sql(column: str) -> str:
    return f"""
SELECT r.src_file, '{column}' AS column_name, count(*) AS records, count(*) - count({column}) AS nulls,
       count(DISTINCT {column}) AS distinct_values,
       count(DISTINCT {column}) FILTER (r.src_file = f.first_file) AS unseen_values,
       count(*) FILTER ({column} IS NOT NULL AND r.src_file = f.first_file) AS unseen_records
FROM flight_records r LEFT JOIN (SELECT {column} AS v, min(src_file) AS first_file FROM flight_records GROUP BY ALL) f
  ON r.{column} IS NOT DISTINCT FROM f.v GROUP BY ALL"""


# Expected-result SQL (DuckDB, over the source tables as views): one query per column.
YEARLY_FILE_DRIFT_SQL = " UNION ALL ".join(map(_column_drift_sql, schemas.CONTENT_COLUMNS))

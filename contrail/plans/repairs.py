"""Proposed repairs for malformed lines of the airports file.

A line has too many fields when a name holds a comma that nobody quoted.  Every way to
share its fields between the airport and the city is tried, and the valid lines decide:
the city that most of them have is the likely one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import strip_outer
from contrail.operators import join_small
from contrail.plans import airports as ap

LAST_FIELDS = ["state", "country", "lat", "long"]
COLUMNS = ["line_no", *ap.FIELDS, "certain", "agrees"]


def propose_airport_repairs(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """One row per malformed line with its likeliest reading.

    With more than seven fields, the first is the code and the last four are fixed; the
    fields between are cut into an airport and a city, rejoined with commas.  The reading
    whose city most seven-field lines have is proposed, of equals the one with the fewest
    fields in the city.  It is ``certain`` if it has any support and more than every other.
    ``agrees`` compares its city with the hand repair's; null where either is missing.
    Lines with too few fields get no proposal.
    """
    records = ap.parsed_lines(lines, patches)
    cities = (records.filter(F.col("n_fields") == ap.N_FIELDS).groupBy(strip_outer(F.get("_fields", F.lit(2))).alias("city"))
              .agg(F.count(F.lit(1)).alias("_lines")).filter("city != ''"))
    broken = records.filter(F.col("n_fields") != ap.N_FIELDS)

    def joined(start, length):
        return strip_outer(F.array_join(F.slice("_fields", start, length), ","))

    fields, in_city = F.col("n_fields"), F.col("_in_city")
    readings = (broken.filter(fields > ap.N_FIELDS)
                .withColumn("_in_city", F.explode(F.sequence(F.lit(1), fields - 6)))
                .select("line_no", "_in_city", joined(F.lit(2), fields - 5 - in_city).alias("airport"),
                        joined(fields - 3 - in_city, in_city).alias("city")))
    # A line has few readings, so they are sorted in its own row.
    ranked = (join_small(readings, cities, "city")
              .groupBy("line_no").agg(F.sort_array(F.collect_list(F.struct(
                  F.coalesce("_lines", F.lit(0)).alias("support"), (-in_city).alias("order"), "airport", "city")),
                  asc=False).alias("_ranked")))
    best, second = F.get("_ranked", F.lit(0)), F.get("_ranked", F.lit(1))
    certain = (best["support"] > 0) & (best["support"] > F.coalesce(second["support"], F.lit(0)))
    rest = [F.when(F.col("_ranked").isNotNull(), strip_outer(F.element_at("_fields", i - 4))).alias(c)
            for i, c in enumerate(LAST_FIELDS)]
    return broken.join(ranked, "line_no", "left").select(
        "line_no", F.when(F.col("_ranked").isNotNull(), F.get("_fields", F.lit(0))).alias("iata"),
        best["airport"].alias("airport"), best["city"].alias("city"), *rest,
        F.coalesce(certain, F.lit(False)).alias("certain"), (F.col("_patch.city") == best["city"]).alias("agrees"))


# Expected-result SQL (DuckDB, over the source tables as views): each reading with a
# count of the valid lines that have its city.
PROPOSED_REPAIRS_SQL = f"""
WITH p AS ({ap.PARSED_LINES_SQL}),
valid AS (SELECT {ap._strip_sql("f[3]")} AS city FROM p WHERE n_fields = 7),
readings AS (
  SELECT line_no, k, f, {ap._strip_sql("array_to_string(f[2:n_fields - 4 - k], ',')")} AS airport,
         {ap._strip_sql("array_to_string(f[n_fields - 3 - k:n_fields - 4], ',')")} AS city
  FROM (SELECT *, unnest(range(1, n_fields - 5)) AS k FROM p WHERE n_fields > 7)),
supported AS (SELECT *, CASE WHEN city = '' THEN 0 ELSE (SELECT count(*) FROM valid v WHERE v.city = r.city) END AS support
              FROM readings r),
best AS (SELECT *, row_number() OVER (PARTITION BY line_no ORDER BY support DESC, k) AS place,
                count(*) OVER (PARTITION BY line_no, support) AS equals FROM supported)
SELECT p.line_no, CASE WHEN b.k IS NOT NULL THEN p.f[1] END AS iata, b.airport, b.city,
       {", ".join(f"CASE WHEN b.k IS NOT NULL THEN {ap._strip_sql(f'p.f[{i - 4}]')} END AS {c}" for i, c in enumerate(LAST_FIELDS))},
       coalesce(b.support > 0 AND b.equals = 1, false) AS certain, p.p_city = b.city AS agrees
FROM p LEFT JOIN best b ON p.line_no = b.line_no AND b.place = 1 WHERE p.n_fields <> 7"""

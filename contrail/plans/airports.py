"""The airports table: parsed from raw CSV lines, repaired and keyed by code.

The airports file arrives as numbered text lines.  Line 1 is the header;
every other line is split as CSV.  A line with a hand repair (a patch row
with its line number) is replaced whole by the repair; other lines with a
field count other than seven are malformed and set aside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions import csv_fields, strip_outer
from contrail.operators import join_small, latest, to_cells, with_seq

FIELDS = list(schemas.AIRPORT_FIELDS)
ATTRIBUTES = FIELDS[1:]
N_FIELDS = len(FIELDS)


def parsed_lines(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Every record line with its fields, field count and matching patch.

    Patches are few (one per repaired line), so they are broadcast when
    their size allows.
    """
    marked = patches.select("line_no", F.struct(*FIELDS).alias("_patch"))
    records = (lines.filter(F.col("line_no") > 1)
               .withColumn("_fields", csv_fields("line"))
               .withColumn("n_fields", F.size("_fields").cast("int")))
    return (join_small(records, marked, "line_no", "left")
            .withColumn("patched", F.col("_patch").isNotNull()))


def malformed_lines(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Record lines whose field count is not seven, and whether a repair exists."""
    return (parsed_lines(lines, patches)
            .filter(F.col("n_fields") != N_FIELDS)
            .select("line_no", "n_fields", "line", "patched"))


def unrepaired_lines(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """Malformed lines with no repair: the lines the load leaves out."""
    return malformed_lines(lines, patches).filter(~F.col("patched"))


def load_airports(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """The airports table: one row per code (see :func:`numbered_airports`)."""
    return numbered_airports(lines, patches).select(*FIELDS)


def numbered_airports(lines: DataFrame, patches: DataFrame) -> DataFrame:
    """One row per airport code with its line number, from the lines and their repairs.

    A patched line takes the patch's values (a null stays null); a valid
    line takes its seven fields.  The six attributes lose outer
    whitespace, Unicode spaces included; the code is kept exactly.  Empty
    fields stay empty strings and ``NA`` stays text.  When a code occurs
    twice the higher line number wins.
    """
    parsed = parsed_lines(lines, patches).filter(
        F.col("patched") | (F.col("n_fields") == N_FIELDS))
    values = [F.when(F.col("patched"), F.col(f"_patch.{name}"))
              .otherwise(F.get(F.col("_fields"), i)).alias(name)
              for i, name in enumerate(FIELDS)]
    records = parsed.select("line_no", *values)
    cleaned = records.select("line_no", "iata", *[strip_outer(c).alias(c) for c in ATTRIBUTES])
    return latest(cleaned, ["iata"], ["line_no"]).select("iata", "line_no", *ATTRIBUTES)


def write_airports(airports: DataFrame, path: str) -> None:
    """Store the airports table sorted by code."""
    (airports.repartitionByRange("iata").sortWithinPartitions("iata")
             .write.mode("overwrite").parquet(path))


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored airports table."""
    return spark.read.schema(schemas.AIRPORTS).parquet(path)


def get_airport(airports: DataFrame, code: str) -> DataFrame:
    """The airport whose code equals ``code`` exactly; none if unknown."""
    return airports.filter(F.col("iata") == code).select(*FIELDS)


def get_airport_columns(airports: DataFrame, code: str,
                        attributes: Sequence[str]) -> DataFrame:
    """The code and the chosen attributes, in the order asked."""
    unknown = [a for a in attributes if a not in ATTRIBUTES]
    if unknown:
        raise ValueError(f"unknown airport attributes: {unknown}; known: {ATTRIBUTES}")
    return airports.filter(F.col("iata") == code).select("iata", *attributes)


def smallest_code(airports: DataFrame) -> str | None:
    """The smallest airport code, in binary order."""
    return airports.agg(F.min("iata")).first()[0]


def lines_by_number(lines: DataFrame, numbers) -> DataFrame:
    """Raw lines with the given line numbers (header is line 1).

    ``numbers`` is a list of line numbers or a DataFrame with a
    ``line_no`` column; a number asked twice gives one row.
    """
    if isinstance(numbers, DataFrame):
        wanted = numbers.select("line_no").distinct()
        return lines.join(wanted, "line_no", "left_semi").select("line_no", "line")
    return lines.filter(F.col("line_no").isin(sorted(set(int(n) for n in numbers)))).select(
        "line_no", "line")


def lines_matching(lines: DataFrame, pattern: str) -> DataFrame:
    """Raw lines (header included) containing a match of a regular expression."""
    return lines.filter(F.col("line").rlike(pattern)).select("line_no", "line")


def airport_cells(airports: DataFrame) -> DataFrame:
    """The airports table in cell form, family ``I``, numbered in key order."""
    cells = to_cells(airports, "iata", "I", ATTRIBUTES)
    return with_seq(cells, ["row_key", "family", "qualifier"])


# Expected-result SQL (DuckDB, over the source tables as views) used to test the
# airports jobs.  Fields are taken with the same CSV field pattern; the
# whitespace class lists the same characters as the Spark stripping.
_FIELD_PATTERN = '(?:^|,)("(?:[^"]|"")*"|[^,]*)'
_WS = (r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

PARSED_LINES_SQL = f"""
SELECT l.line_no, l.line, len(f) AS n_fields, f, p.line_no IS NOT NULL AS patched,
       p.iata AS p_iata, p.airport AS p_airport, p.city AS p_city, p.state AS p_state,
       p.country AS p_country, p.lat AS p_lat, p.long AS p_long
FROM (SELECT line_no, line,
             list_transform(regexp_extract_all(line, '{_FIELD_PATTERN}', 1),
                            lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                      THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
      FROM airport_lines WHERE line_no > 1) l
LEFT JOIN airport_patches p ON l.line_no = p.line_no"""

MALFORMED_LINES_SQL = f"""
SELECT line_no, CAST(n_fields AS INT) AS n_fields, line, patched FROM ({PARSED_LINES_SQL})
WHERE n_fields <> 7"""


def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


LOAD_AIRPORTS_SQL = f"""
WITH rec AS (
  SELECT line_no,
         CASE WHEN patched THEN p_iata ELSE f[1] END AS iata,
         {_strip_sql("CASE WHEN patched THEN p_airport ELSE f[2] END")} AS airport,
         {_strip_sql("CASE WHEN patched THEN p_city ELSE f[3] END")} AS city,
         {_strip_sql("CASE WHEN patched THEN p_state ELSE f[4] END")} AS state,
         {_strip_sql("CASE WHEN patched THEN p_country ELSE f[5] END")} AS country,
         {_strip_sql("CASE WHEN patched THEN p_lat ELSE f[6] END")} AS lat,
         {_strip_sql("CASE WHEN patched THEN p_long ELSE f[7] END")} AS long
  FROM ({PARSED_LINES_SQL}) WHERE patched OR n_fields = 7)
SELECT iata, airport, city, state, country, lat, long FROM (
  SELECT *, row_number() OVER (PARTITION BY iata ORDER BY line_no DESC) AS keep_rn FROM rec)
WHERE keep_rn = 1"""

NUMBERED_AIRPORTS_SQL = LOAD_AIRPORTS_SQL.replace("SELECT iata, airport", "SELECT iata, line_no, airport")

SMALLEST_AIRPORT_SQL = f"""
WITH a AS ({LOAD_AIRPORTS_SQL}) SELECT * FROM a WHERE iata = (SELECT min(iata) FROM a)"""

SMALLEST_AIRPORT_PLACE_SQL = f"""
WITH a AS ({LOAD_AIRPORTS_SQL}) SELECT iata, city, lat, long FROM a WHERE iata = (SELECT min(iata) FROM a)"""

MALFORMED_LINE_TEXT_SQL = f"""
SELECT line_no, line FROM airport_lines WHERE line_no IN (SELECT line_no FROM ({MALFORMED_LINES_SQL}))"""

SEVEN_COMMA_LINES_SQL = """
SELECT line_no, line FROM airport_lines WHERE regexp_matches(line, ',.*,.*,.*,.*,.*,.*,')"""

AIRPORT_CELLS_SQL = f"""
WITH a AS ({LOAD_AIRPORTS_SQL}),
cells AS (UNPIVOT a ON airport, city, state, country, lat, long INTO NAME qualifier VALUE value)
SELECT iata AS row_key, 'I' AS family, qualifier, value,
       row_number() OVER (ORDER BY iata, qualifier) AS seq FROM cells"""

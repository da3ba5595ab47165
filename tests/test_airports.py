"""Airports: CSV splitting, repairs, stripping and lookups."""

from __future__ import annotations

import csv

import pytest

from contrail import jobs
from contrail.plans import airports as ap
from tests.conftest import assert_same, duck

HEADER = "iata,airport,city,state,country,lat,long"


def _lines(spark, lines):
    return spark.createDataFrame([(i, s) for i, s in enumerate([HEADER] + lines, start=1)],
                                 "line_no bigint, line string")


def _patches(spark, rows=()):
    return spark.createDataFrame(list(rows), "line_no bigint, iata string, airport string, city string, "
                                 "state string, country string, lat string, long string")


def test_parse_repair_and_strip(spark):
    # Made-up airport lines for the test; several are malformed on purpose.
    lines = _lines(spark, [
        '"BTR","Baton Rouge Metropolitan, Ryan","Baton Rouge","LA","USA",30.5,-91.1',
        'XYZ,Name, With Comma,City,ST,USA,1.0,2.0',
        '"TAB","Field\t","  City ",NA,"",3.0,4.0',
        'SP ,"A ""quoted"" name","C",ST,USA,5,6',
        'SHORT,"x","y",ST,1.0,2.0',
        'REP,bad,line,with,too,many,fields,here',
    ])
    patches = _patches(spark, [(7, "REP", "Repaired", None, "ST", "USA", "7", "8")])
    got = {r.iata: r for r in ap.load_airports(lines, patches).collect()}
    assert set(got) == {"BTR", "TAB", "SP ", "REP"}
    assert got["BTR"].airport == "Baton Rouge Metropolitan, Ryan"
    assert (got["TAB"].airport, got["TAB"].city, got["TAB"].state, got["TAB"].country) == \
        ("Field", "City", "NA", "")
    assert got["SP "].airport == 'A "quoted" name'
    assert got["REP"].city is None and got["REP"].airport == "Repaired"
    bad = {r.line_no: (r.n_fields, r.patched) for r in ap.malformed_lines(lines, patches).collect()}
    assert bad == {3: (8, False), 6: (6, False), 7: (8, True)}


def test_unicode_whitespace_is_stripped(spark):
    # A made-up line padded with an ideographic space and a trailing space.
    lines = _lines(spark, ['AAA, Name　,City ,ST,USA,1,2'])
    row = ap.load_airports(lines, _patches(spark)).first()
    assert (row.airport, row.city) == ("Name", "City")


def test_later_line_wins_for_repeated_code(spark):
    lines = _lines(spark, ["DUP,First,C,S,USA,1,2", "DUP,Second,C,S,USA,1,2"])
    assert ap.load_airports(lines, _patches(spark)).first().airport == "Second"


def test_split_matches_python_csv(spark, sf001):
    lines = jobs.store_for(spark, sf001).airport_lines()
    from contrail.functions import csv_fields
    got = {r.line_no: list(r.f) for r in lines.select("line_no", csv_fields("line").alias("f")).collect()}
    for r in lines.collect():
        assert got[r.line_no] == next(csv.reader([r.line])), r.line


def test_unknown_attribute_is_an_error(spark, sf001):
    with pytest.raises(ValueError):
        jobs.get_airport_columns(spark, sf001, attributes=["city", "elevation"])


def test_unknown_code_gives_no_rows(spark, sf001):
    assert jobs.get_airport(spark, sf001, code="??? ").count() == 0


CASES = [
    (jobs.load_airports, ap.LOAD_AIRPORTS_SQL),
    (jobs.get_airport, ap.SMALLEST_AIRPORT_SQL),
    (jobs.get_airport_columns, ap.SMALLEST_AIRPORT_PLACE_SQL),
    (jobs.malformed_airport_lines, ap.MALFORMED_LINES_SQL),
    (jobs.airport_lines_by_number, ap.MALFORMED_LINE_TEXT_SQL),
    (jobs.regex_drilldown, ap.SEVEN_COMMA_LINES_SQL),
    (jobs.airports_cell_view, ap.AIRPORT_CELLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001).sql(sql).df())


def test_empty_fields_are_kept_wherever_they_stand(spark):
    import csv

    from pyspark.sql import functions as F

    from contrail.functions.text import csv_fields

    lines = [',Name,City,ST,USA,1,2', 'A,,City,ST,USA,1,', '"","N, x",C,"S ""q""",USA,1,""', '', ',']
    got = (spark.createDataFrame(list(enumerate(lines)), "i int, line string")
           .select("i", csv_fields(F.col("line")).alias("f")).orderBy("i").collect())
    assert [r["f"] for r in got] == [next(csv.reader([x]), None) or [""] for x in lines]

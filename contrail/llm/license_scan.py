"""Licence scans: whole texts looked up by the digest of their canonical form.

A text and a known licence match when they are equal after lower-casing,
dropping copyright lines and a title, unifying spellings that licence guidelines
treat as the same, and reducing punctuation and white space to single spaces.  Equal
canonical texts have equal digests, so the scan is a hash join.  Besides the
text as a whole, every line is looked up, as notices are texts of one line.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spellings treated as the same word: British and American forms.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "licences": "licenses", "organisation": "organization",
              "favour": "favor", "honour": "honor", "noncommercial": "non commercial", "sublicence": "sublicense",
              "acknowledgement": "acknowledgment", "whilst": "while"}

#: Licence notices of one line by identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\")"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
}

# Lines that copies of a licence have or lack: the copyright line, what follows it, and a title.
_LOOSE_LINES = (r"^\s*((copyright\b|\(c\)|©).*|all rights reserved\.?"
                r"|(the )?[\w.-]+( [\w.-]+){0,3} licen[sc]e( \([\w .-]+\))?:?)\s*$")


def known_licenses() -> dict[str, list[str]]:
    """Notices and entire licence texts by identifier; the texts are files in ``licenses``."""
    out = {name: list(lines) for name, lines in NOTICES.items()}
    for file in resources.files("contrail.llm").joinpath("licenses").iterdir():
        if file.name.endswith(".txt"):
            out.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return out


def canonical_lines(text: Column) -> Column:
    """A text's lines in canonical form, without copyright lines, titles and empty lines."""
    lines = F.filter(F.split(F.lower(text), "\n"), lambda x: ~x.rlike(_LOOSE_LINES))

    def canonical(line: Column) -> Column:
        line = F.concat(F.lit(" "), F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
        for word, same in EQUIVALENT.items():
            line = F.replace(line, F.lit(f" {word} "), F.lit(f" {same} "))
        return F.trim(line)

    return F.filter(F.transform(lines, canonical), lambda x: x != "")


def digest(lines: Column) -> Column:
    """Digest of canonical lines joined by spaces, so line breaks do not matter."""
    return F.sha2(F.array_join(lines, " "), 256)


def scan_licenses(docs: DataFrame, licenses: Mapping[str, list[str]] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``license`` (of the entire text, else null)
    and ``notices`` (sorted licences of its lines, empty if none).

    ``licenses`` maps identifiers to texts and notices (default ``known_licenses``).

    Null and empty texts have no licence.  Repeated ids share what any of
    their rows holds; a null id is matched like any other.
    """
    known = docs.sparkSession.createDataFrame([(k, t) for k, ts in (licenses or known_licenses()).items() for t in ts],
                                              "name string, known_text string")
    known = (known.select("name", digest(canonical_lines(F.col("known_text"))).alias("digest"))
             .groupBy("digest").agg(F.min("name").alias("name")))
    ids = docs.select(F.col(id_col).alias("id"))
    units = (docs.select(F.col(id_col).alias("id"), canonical_lines(F.col(text_col).cast("string")).alias("lines"))
             .filter(F.size("lines") > 0)
             .select("id", F.explode(F.concat(
                 F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("lines")).alias("digest"))),
                 F.transform(F.array_distinct("lines"),
                             lambda x: F.struct(F.lit(False).alias("whole"), F.sha2(x, 256).alias("digest")))))
                     .alias("unit")).select("id", "unit.*"))
    hits = (units.join(known, "digest").groupBy(F.col("id").alias("_id"))
            .agg(F.min(F.when(F.col("whole"), F.col("name"))).alias("license"),
                 F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("name")))).alias("notices")))
    return (ids.join(hits, F.col("id").eqNullSafe(F.col("_id")), "left")
            .select(F.col("id").alias(id_col), "license",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))

"""The corpus pipeline, stage by stage, on a small table with odd rows and clashing column names."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _id string, copies int, id string, _copy int"


def prose(seed, n=80):
    return " ".join(f"word{(seed * 31 + i * i) % 211}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: good ones, copies, a passage that repeats, junk, a null text, a null id."""
    passage = " ".join(f"shared{i}" for i in range(12))
    texts = [(i, prose(i)) for i in range(20)]
    texts += [(20, prose(3)), (21, prose(4) + " end"), (22, f"{prose(22)} {passage}"), (23, f"{passage} {prose(23)}"),
              (24, "$$$ # too short"), (25, None), (None, prose(77))]
    rows = [(i, t, "en", None if (i or 0) % 5 == 0 else "ab"[(i or 0) % 2], len(t or ""), "x", 9, "y", 3) for i, t in texts]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 24), 0) for i in range(25)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def test_stages_take_effect_and_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert docs.columns == columns
        kept[name] = [r.doc_id for r in docs.collect()]
    assert set(range(24)) | {None} == set(kept["quality rules"])
    assert set(kept["near-duplicates"]) == set(kept["quality rules"]) - {20, 21}
    assert sorted(kept["repeated passages"], key=str) == sorted(kept["near-duplicates"], key=str)
    assert set(kept["source mix"]) <= set(kept["repeated passages"]) and max(map(kept["source mix"].count, range(24))) <= 2
    coded = corpus_pipeline.encode(spark, docs, folder).collect()
    assert len(coded) == len(kept["source mix"]) and all(r.ids for r in coded)


def test_an_empty_corpus_gives_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert os.path.isdir(tmp_path)

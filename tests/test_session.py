"""The shared folder comes from the session; each run gets a fresh folder."""

from __future__ import annotations

from contrail.session import cut_lineage, fresh_dir, shared_dir


def test_shared_dir_is_the_session_checkpoint_folder(spark):
    assert shared_dir(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")


def test_fresh_dirs_are_unique_and_below_the_shared_folder(spark):
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice")
    out = cut_lineage(df)
    assert out.count() == 100 and out.agg({"twice": "sum"}).first()[0] == 9900

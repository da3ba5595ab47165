"""The command line runs a job and stores its result."""

from __future__ import annotations

from contrail.__main__ import main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "route_report:" in out and "flights_by_day:" in out


def test_runs_job_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    assert main(["get_route", sf001, "--out", out, "--params", '{"origin": "VMV", "dest": "NWD"}']) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.route_key == "VMVNWD" for r in rows)

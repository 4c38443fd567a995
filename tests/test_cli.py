"""The command line runs a job over a folder of tables and writes its result."""

from __future__ import annotations

from emplens.__main__ import available_jobs, main
from emplens.plans import jobs


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "extract_company_reviews" in listed and "run_summary" in listed
    assert set(listed) == set(available_jobs())


def test_runs_a_job_and_writes_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "runs")
    assert main(["run_summary", "--root", sf001, "--out", out]) == 0
    written = sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=repr)
    assert written == sorted((tuple(r) for r in jobs.run_summary(spark, sf001).collect()), key=repr)

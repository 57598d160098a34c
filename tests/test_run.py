"""The command-line runner writes a job's result, with parameters converted."""

from __future__ import annotations

from classfund.plans import run

from .conftest import data_root


def test_runner_writes_a_job_result(spark, tmp_path):
    out = str(tmp_path / "need")
    assert run.main(["find_by_need", "--root", data_root("sf0.01"), "--out", out, "--param", "state=Texas"],
                    spark=spark) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) == 10


def test_runner_converts_dates_and_numbers(spark, tmp_path):
    out = str(tmp_path / "years")
    run.main(["donations_by_complete_year", "--root", data_root("sf0.01"), "--out", out, "--format", "json",
              "--param", "cutoff=2016-12-31"], spark=spark)
    assert max(r.year for r in spark.read.json(out).collect()) <= 2016
    assert run.parse_value("10") == 10 and run.parse_value("Texas") == "Texas"
    assert "find_by_need" in run.job_names() and "load_tables" not in run.job_names()

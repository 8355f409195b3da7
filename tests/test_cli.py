"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from headcount import cli


def test_every_registered_kind_of_job_is_runnable_by_name():
    names = set(cli.available_jobs())
    assert {"pay_by_gender", "report_suite", "roster_merge_stream", "load_employees"} <= names
    assert "raw_employees" not in names


def test_cli_writes_the_result(spark, sf001, scratch):
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "pay")
    assert cli.main(["pay_by_gender", sf001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["gender", "min_pay", "avg_pay", "max_pay"]
    assert written.count() > 0


def test_cli_passes_job_parameters(spark, sf001, scratch):
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "cohort")
    assert cli.main(["pay_for_cohort", sf001, "--param", "sex_value=Male", "--output", out]) == 0
    from headcount import jobs

    want = jobs.pay_for_cohort(spark, sf001, sex_value="Male").collect()
    assert spark.read.parquet(out).collect() == want


def test_cli_rejects_unknown_parameters(sf001):
    import pytest

    with pytest.raises(SystemExit):
        cli.main(["pay_by_gender", sf001, "--param", "as_of=2026-01-01"])

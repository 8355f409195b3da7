"""Rerunning a writing job replaces its output folders whole, never doubling rows."""

from __future__ import annotations

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from headcount import jobs
from headcount.schemas import RAW_EMPLOYEES
from headcount.sources import locations
from tests.fixtures import raw_employee_rows


def test_report_suite_rerun_replaces_each_report(spark, sf001):
    first = dict(jobs.report_suite(spark, sf001).collect())
    second = dict(jobs.report_suite(spark, sf001).collect())
    assert first == second and len(first) == 11
    folder = locations.output_dir(spark, sf001, "report_suite", "reports")
    for name, rows in second.items():
        assert spark.read.parquet(f"{folder}/{name}").count() == rows


def test_reruns_replace_the_table_in_its_folder(spark, sf001):
    """The folder itself is read, as another program would."""
    raw = spark.read.parquet(f"{sf001}/employees.parquet")
    for job, parts in (
        (jobs.load_employees, ("typed", "employees")),
        (jobs.load_recruiting_costs, ("typed", "recruiting_costs")),
        (jobs.load_salary_grid, ("typed", "salary_grid")),
        (jobs.current_roster, ("roster", "current")),
        (jobs.quarantine_bad_employee_rows, ("quarantine", "employees")),
    ):
        first = sorted(job(spark, sf001).collect(), key=str)
        job(spark, sf001)
        table = spark.read.parquet(locations.output_dir(spark, sf001, *parts))
        assert sorted(table.collect(), key=str) == first
    clean = spark.read.parquet(locations.output_dir(spark, sf001, "typed", "employees_clean"))
    assert clean.count() + table.count() == raw.count()
    assert jobs.roster_history(spark, sf001).count() == jobs.roster_history(spark, sf001).count()


def test_withheld_employees_leave_the_disk(spark, tmp_path):
    """Five share their traits and are published; after one has left the state, none is."""
    fields = ("employee_number", "exported_at", "state", "performance")

    def publish(states):
        rows = [(i, dt.datetime(2026, 1, 1), state, f"mark{i}") for i, state in enumerate(states)]
        raw = spark.createDataFrame(raw_employee_rows(rows, fields), RAW_EMPLOYEES)
        raw.write.mode("overwrite").parquet(f"{tmp_path}/employees.parquet")
        return jobs.shareable_roster(spark, str(tmp_path)).count()

    assert publish(["MA"] * 5) == 5
    assert publish(["MA"] * 4 + ["CT"]) == 0
    folder = pathlib.Path(locations.output_dir(spark, str(tmp_path), "published"))
    files = [path for path in folder.rglob("*.parquet") if path.is_file()]
    assert files and all(b"mark" not in path.read_bytes() for path in files)


def broken(spark):
    return spark.range(0, 1000, 1, 8).select(
        F.when(F.col("id") < 900, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id")
    )


def test_history_merges_exports_of_separate_runs(spark, tmp_path):
    """A on days 1 and 5 is one period until a late export says B on day 3."""
    fields = ("employee_number", "exported_at", "position")
    exports = [[(1, 1, "A"), (1, 5, "A"), (2, 1, "C")], [(1, 3, "B")], [(3, 2, None), (2, 1, "C")]]

    def run(rows, folder):
        rows = [(n, dt.datetime(2026, 1, day), position) for n, day, position in rows]
        raw = spark.createDataFrame(raw_employee_rows(rows, fields), RAW_EMPLOYEES)
        raw.write.mode("overwrite").parquet(f"{folder}/employees.parquet")
        history = jobs.roster_history(spark, str(folder))
        found = history.select("employee_number", "position", "valid_from", "valid_to").collect()
        return sorted((n, a.day, b and b.day, p) for n, p, a, b in found)

    assert run(exports[0], tmp_path / "parts") == [(1, 1, None, "A"), (2, 1, None, "C")]
    run(exports[1], tmp_path / "parts")
    merged = run(exports[2], tmp_path / "parts")
    assert merged == run(sum(exports, []), tmp_path / "whole")
    assert merged == [
        (1, 1, 3, "A"), (1, 3, 5, "B"), (1, 5, None, "A"), (2, 1, None, "C"), (3, 2, None, None)
    ]

"""Physical plan properties: pruning, pushdown, map-side combining, no Python in the hot path."""

from __future__ import annotations

import re

import pytest

from headcount import jobs
from headcount.plans import reports, suite
from headcount.schemas import RAW_EMPLOYEES
from headcount.sources import snapshots
from headcount.sources.typed import type_employees
from tests.fixtures import EDGE_ROWS, edge_costs, edge_grid, raw_employee_rows

BATCH_JOBS = [
    "employee_parse_audit",
    "preview_employees",
    "roster_as_of",
    "exact_duplicate_rows",
    "conflicting_employee_records",
    "cost_total_mismatch",
    "grid_duplicate_positions",
    "source_cost_coverage",
    "grid_positions_unfilled",
    "grid_hourly_consistency",
    "active_headcount_by_department",
    "approx_distinct_employees_by_department",
    "pay_by_gender",
    "tenure_by_department",
    "hires_by_month",
    "active_by_seniority",
    "cost_per_hire",
    "contract_days_by_gender",
    "exit_reason_share",
    "performance_by_department",
    "quarterly_costs",
    "pay_vs_salary_grid",
    "roster_changes_between",
    "positions_off_grid",
    "pay_for_cohort",
    "hires_by_month_long",
    "spread_by_category",
    "top_hiring_sources",
    "cost_per_hire_all",
    "contract_days_by_raw_sex",
    "exit_reason_pct_text",
    "position_pay_headcount",
    "pay_within_band",
    "turnover_by_year",
    "pay_gap_by_position",
    "span_of_control",
    "tenure_distribution",
    "headcount_at_month_end",
    "exit_reason_share_folded",
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def employee_read_schema(text: str) -> set[str]:
    """Columns read from the employees table by every scan of it in the plan."""
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*employees\.parquet", text)
    assert scans, text
    return {re.sub(r"#\d+L?$", "", c) for scan in scans for c in scan.split(",")}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize(
    "name,columns",
    [
        ("pay_by_gender", {"sex", "pay_rate"}),
        ("hires_by_month", {"hire_date"}),
        ("exact_duplicate_rows", {"employee_number", "exported_at"}),
        ("active_headcount_by_department", {"employee_number", "exported_at", "status", "department"}),
        ("exit_reason_share", {"exit_reason"}),
        ("top_hiring_sources", {"source"}),
        (
            "turnover_by_year",
            {"employee_number", "exported_at", "department", "hire_date", "termination_date"},
        ),
    ],
)
def test_scan_reads_only_needed_columns(spark, sf001, name, columns):
    assert employee_read_schema(plan(getattr(jobs, name)(spark, sf001))) == columns


def test_as_of_filter_reaches_the_scan(spark, sf001):
    text = plan(jobs.roster_as_of(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(exported_at", text), text


def test_latest_row_combines_before_the_shuffle(spark, sf001):
    text = plan(jobs.roster_as_of(spark, sf001))
    assert "partial_max" in text


def test_cost_per_hire_broadcasts_only_the_top_rows(spark, sf001):
    df = jobs.cost_per_hire(spark, sf001)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in text and "BroadcastHashJoin" in text
    assert "TakeOrderedAndProject" in text


def test_share_uses_a_scalar_subquery_not_a_cross_join(spark, sf001):
    text = plan(jobs.exit_reason_share(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "Subquery" in text


def test_first_history_run_moves_rows_once(spark, tmp_path, monkeypatch):
    """Rows that come twice, and rows without a number or a stamp, give the history of single ones."""
    single = raw_employee_rows(EDGE_ROWS)
    single += [(None, *single[0][1:]), (*single[1][:-1], None), (None,) * len(RAW_EMPLOYEES)]
    plans, write = [], snapshots.write_snapshot
    monkeypatch.setattr(snapshots, "write_snapshot", lambda df, *to: plans.append(plan(df)) or write(df, *to))

    def history(rows, folder):
        spark.createDataFrame(rows, RAW_EMPLOYEES).write.parquet(f"{folder}/employees.parquet")
        return sorted(map(str, jobs.roster_history(spark, str(folder)).collect()))

    twice = history(single * 2, tmp_path / "twice")
    assert sum(text.count("Exchange hashpartitioning") for text in plans) == 1
    assert twice == history(single, tmp_path / "single")


def test_suite_reads_employees_once_for_reports_of_the_same_groups(spark, tmp_path, monkeypatch):
    """Over rows that come twice and rows without any value, each report is as when run alone."""
    source = raw_employee_rows(EDGE_ROWS * 2) + [(None,) * len(RAW_EMPLOYEES)] * 2
    type_employees(spark.createDataFrame(source, RAW_EMPLOYEES)).write.parquet(f"{tmp_path}/typed")
    employees = spark.read.parquet(f"{tmp_path}/typed")
    inputs = {"employees": employees, "recruiting_costs": edge_costs(spark), "salary_grid": edge_grid(spark)}
    readers, write = set(), suite.write_table

    def watched(df, path):
        if set(employees.inputFiles()) & set(df.inputFiles()):
            readers.add(path.rsplit("/", 1)[-1])
        return write(df, path)

    monkeypatch.setattr(suite, "write_table", watched)
    suite.run_report_suite(spark, inputs, f"{tmp_path}/reports")
    measured = {name for _, names in reports.MEASURES for name in names}
    assert len(measured) == 4
    assert readers == {name for name, _, needs in reports.SUITE if "employees" in needs} - measured
    for name, report, needs in reports.SUITE:
        alone = report(*[inputs[n] for n in needs]).collect()
        assert sorted(map(str, spark.read.parquet(f"{tmp_path}/reports/{name}").collect())) == sorted(map(str, alone))

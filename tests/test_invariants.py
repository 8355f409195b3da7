"""Laws that relate the reports to each other and to their inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from headcount import jobs
from headcount.operators import quality
from headcount.plans import reconcile, reports
from headcount.schemas import MONTH_LABELS, MONTHS
from tests.compare import rows_match


@pytest.fixture(scope="module")
def emp(spark, odd_dir):
    return jobs.typed_employees(spark, odd_dir)


@pytest.fixture(scope="module")
def costs(spark, odd_dir):
    return jobs.typed_costs(spark, odd_dir)


@pytest.fixture(scope="module")
def grid(spark, odd_dir):
    return jobs.typed_grid(spark, odd_dir)


def test_hire_cells_sum_to_dated_rows(emp):
    table = reports.hires_by_month(emp)
    total = table.select(sum((F.col(m) for m in MONTHS), F.lit(0))).groupBy().sum().collect()[0][0]
    assert total == emp.where(F.col("hire_date").isNotNull()).count()


def test_long_form_matches_the_table_cell_by_cell(emp):
    wide = {
        (r["hire_year"], MONTH_LABELS[i]): r[m]
        for r in reports.hires_by_month(emp).collect()
        for i, m in enumerate(MONTHS)
        if r[m]
    }
    long = {(r.hire_year, r.month_name): r.hires for r in reports.hires_by_month_long(emp).collect()}
    assert wide == long


def test_quarters_sum_to_months_not_to_stored_total(costs):
    month_sum = F.col(MONTHS[0]).cast("bigint")
    for month in MONTHS[1:]:
        month_sum = month_sum + F.col(month).cast("bigint")
    # Carry each row's month sum in its key column through the report.
    quarters = reports.quarterly_costs(costs.withColumn("source", month_sum.cast("string")))
    total = F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")
    checked = quarters.where(F.col("source").isNotNull())
    assert checked.count() > 0
    assert checked.where(total != F.col("source").cast("bigint")).count() == 0
    assert quarters.where(F.col("source").isNull() & total.isNotNull()).count() == 0


def test_on_and_off_grid_positions_partition_employee_positions(emp, grid):
    on_grid = reports.pay_vs_salary_grid(emp, grid).select("position").distinct()
    on = {r.position for r in on_grid.collect()}
    off = {r.position for r in reports.positions_off_grid(emp, grid).select("position").collect()}
    every = {r.position for r in emp.select("position").distinct().collect()}
    assert on.isdisjoint(off)
    assert on | off == every


def test_unfilled_and_used_grid_rows_are_all_grid_rows(emp, grid):
    unfilled = reconcile.grid_positions_unfilled(grid, emp).count()
    used = grid.join(emp.select("position").distinct(), "position", "left_semi").count()
    assert unfilled + used == grid.count()


def test_headcount_bounds(emp):
    table = reports.position_pay_headcount(emp)
    assert table.where(F.col("paid_employees") > F.col("employees")).count() == 0
    assert table.select(F.sum("employees")).collect()[0][0] == emp.count()


def test_parse_audit_bounds(spark, odd_dir):
    raw = jobs.raw_employees(spark, odd_dir)
    rows = raw.count()
    audit = quality.parse_audit(raw).collect()
    assert [r.column_name for r in audit] == [
        "birth_date", "hire_date", "termination_date", "zip", "age", "pay_rate"
    ]
    assert all(0 <= r.unparsed <= r.present <= rows for r in audit)


def test_source_coverage_hires_sum(spark, odd_dir, costs):
    raw = jobs.raw_employees(spark, odd_dir)
    coverage = reconcile.source_cost_coverage(raw, costs)
    assert coverage.select(F.sum("hires")).collect()[0][0] == raw.where(F.col("source").isNotNull()).count()


def test_reports_survive_repartitioning(emp, costs, grid):
    shuffled = emp.repartition(5, F.rand(seed=11))
    for name, report, needs in reports.SUITE:
        if name == "active_by_seniority":
            continue  # rows with equal dates may come in any order
        inputs = {"employees": emp, "recruiting_costs": costs, "salary_grid": grid}
        moved = dict(inputs, employees=shuffled)
        a = report(*[inputs[n] for n in needs]).collect()
        b = report(*[moved[n] for n in needs]).collect()
        ok, why = rows_match(a, b)
        assert ok, (name, why)


def test_no_sort_below_the_tenure_aggregate(emp):
    plan = reports.tenure_by_department(emp)._jdf.queryExecution().executedPlan().toString()
    below = plan.split("HashAggregate", 1)[1]
    assert "Sort [" not in below

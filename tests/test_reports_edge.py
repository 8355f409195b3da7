"""The reports on a hand-built input whose answers were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headcount.plans import reports
from headcount.sources.typed import type_employees, type_recruiting_costs, type_salary_grid
from tests.compare import rows_match
from tests.fixtures import edge_costs, edge_employees, edge_grid


@pytest.fixture(scope="module")
def emp(spark):
    return type_employees(edge_employees(spark))


@pytest.fixture(scope="module")
def costs(spark):
    return type_recruiting_costs(edge_costs(spark))


@pytest.fixture(scope="module")
def grid(spark):
    return type_salary_grid(edge_grid(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_pay_by_gender(emp):
    got = rows(reports.pay_by_gender(emp))
    want = [("female", 20.0, 30.0, 40.0), ("male", 20.0, 20.12, 20.25), (None, 30.0, 30.0, 30.0)]
    assert rows_match(got, want)[0], got


def test_tenure_by_department_orders_and_keeps_negative(emp):
    assert rows(reports.tenure_by_department(emp)) == [("Ops", 1.5), ("IT", -0.03)]


def test_hires_by_month(emp):
    got = rows(reports.hires_by_month(emp))
    assert [r[0] for r in got] == [2012, 2011, 2010]
    assert got[0][1:] == (0,) * 11 + (1,)
    assert got[1][1:] == (0, 0, 2) + (0,) * 9
    assert got[2][1:] == (2,) + (0,) * 11


def test_active_by_seniority_nulls_first(emp):
    assert rows(reports.active_by_seniority(emp)) == [("E5", None), ("E1", dt.date(2010, 1, 5))]


def test_cost_per_hire_slot_and_tie(emp, costs):
    got = rows(reports.cost_per_hire(emp, costs))
    assert sorted(got) == [("Fair", 1200, 2, 600.0), ("Radio", 300, 1, 300.0)]


def test_contract_days_by_gender(emp):
    got = rows(reports.contract_days_by_gender(emp))
    assert rows_match(got, [("female", -10.0), ("male", 548.0), (None, None)])[0], got


def test_exit_reason_share(emp):
    got = rows(reports.exit_reason_share(emp))
    assert sorted(got) == [("moved", 1, 33.33, "33.33%"), ("pay", 2, 66.67, "66.67%")]


def test_performance_by_department(emp):
    got = rows(reports.performance_by_department(emp))
    assert [r[0] for r in got] == ["Ops", "Sales", "IT"]
    assert rows_match(got, [("Ops", 10 / 3), ("Sales", 1.0), ("IT", None)], ordered=True)[0]


def test_quarterly_costs_null_month_voids_quarter(costs):
    got = {r[0]: tuple(r[1:]) for r in rows(reports.quarterly_costs(costs))}
    assert len(got) == 6
    assert got["Fair"] == (300, 300, 300, 300)
    assert got["Flyer"] == (None, 3, 3, 3)


def test_pay_vs_salary_grid(emp, grid):
    got = rows(reports.pay_vs_salary_grid(emp, grid))
    assert got == [("Tech", 20.0, 20.125, 20.25, 31200, 41600, 52000)]


def test_positions_off_grid(emp, grid):
    got = rows(reports.positions_off_grid(emp, grid))
    want = [("Clerk", 20.0, 20.0, 20.0, 1), ("tech", 40.0, 40.0, 40.0, 1), (None, 30.0, 30.0, 30.0, 1)]
    assert rows_match(got, want)[0], got


def test_variants(emp, costs):
    assert rows(reports.pay_for_cohort(emp, "Female")) == [(20.0, 30.0, 40.0)]
    assert rows(reports.pay_for_cohort(emp, "nobody")) == [(None, None, None)]
    long = rows(reports.hires_by_month_long(emp))
    assert long == [(2012, "Dezembro", 1), (2011, "Março", 2), (2010, "Janeiro", 2)]
    top = rows(reports.top_hiring_sources(emp))
    assert sorted(top) == [("Fair", 2), ("Radio", 1), ("Web", 1)]
    every = rows(reports.cost_per_hire_all(emp, costs))
    assert sorted(every) == [("Fair", 1200, 2, 600.0), ("Radio", 300, 1, 300.0), ("Web", 300, 1, 300.0)]
    raw_sex = dict(rows(reports.contract_days_by_raw_sex(emp)))
    assert raw_sex == {"Female": -10.0, "Male": 365.0, "male": 731.0, None: None}
    text = dict((r[0], r[2]) for r in rows(reports.exit_reason_pct_text(emp)))
    assert float(text["pay"].removesuffix(" Pct")) == pytest.approx(200 / 3, rel=1e-12)
    headcount = {r[0]: r[1:] for r in rows(reports.position_pay_headcount(emp))}
    assert headcount["Clerk"] == (20.0, 20.0, 20.0, 1, 2)


def test_spread_by_category(emp):
    got = {
        r["employee_number"]: (r["Female"], r["Male"])
        for r in reports.pay_spread_by_sex(emp).collect()
    }
    assert got[1000000001] == (20.0, 0.0)  # Female row: value only in its own column
    assert got[1000000002] == (0.0, 20.25)
    assert got[1000000004] == (None, None)  # no pay: null everywhere
    assert got[1000000005] == (30.0, 30.0)  # no category: the key is null in every column


def test_reports_launch_no_job_when_built(spark, emp, costs, grid):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    for name, report, needs in reports.SUITE:
        inputs = {"employees": emp, "recruiting_costs": costs, "salary_grid": grid}
        report(*[inputs[n] for n in needs])
    assert len(tracker.getJobIdsForGroup(None)) == before


def test_pay_within_band(emp, grid):
    got = sorted(rows(reports.pay_within_band(emp, grid)))
    assert got == [("Chief", 30.0, 50.0, 0, 0, 0, 0), ("Tech", 15.0, 25.0, 2, 0, 2, 0)]


def test_turnover_by_year(emp):
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows(reports.turnover_by_year(emp))}
    assert got[("Ops", 2010)] == (0, 2, 0, 0.0)
    assert got[("Ops", 2011)] == (2, 2, 1, 0.5)
    assert got[("Ops", 2012)] == (2, 2, 0, 0.0)
    assert got[("Ops", 2013)][:3] == (2, 1, 1)
    assert got[("Ops", 2013)][3] == pytest.approx(2 / 3)
    assert got[("IT", 2011)] == (0, 0, 1, None)  # termination before hire: no headcount
    assert got[("Sales", 2012)] == (0, 1, 0, 0.0)
    assert got[("Sales", 2013)] == (1, 1, 0, 0.0)
    assert len(got) == 7


def test_turnover_adds_one_year_for_a_far_date(spark):
    data = [("Ops", dt.date(2010, 1, 1), dt.date(9999, 12, 31)), ("IT", dt.date(2011, 1, 1), None)]
    roster = spark.createDataFrame(data, "department string, hire_date date, termination_date date")
    got = sorted(rows(reports.turnover_by_year(roster)))
    assert got == [
        ("IT", 2011, 0, 1, 0, 0.0), ("IT", 9999, 1, 1, 0, 0.0),
        ("Ops", 2010, 0, 1, 0, 0.0), ("Ops", 2011, 1, 1, 0, 0.0), ("Ops", 9999, 1, 0, 1, 2.0),
    ]


def test_turnover_has_rows_for_quiet_years(spark):
    from pyspark.sql import functions as F

    data = [("Ops", dt.date(2010, 1, 1), None), ("Ops", dt.date(2012, 1, 1), dt.date(2030, 1, 1))]
    roster = spark.createDataFrame(data, "department string, hire_date date, termination_date date")
    got = sorted(rows(reports.turnover_by_year(roster, F.lit(dt.date(2014, 5, 1)))))
    assert [r[1:4] for r in got] == [
        (2010, 0, 1), (2011, 1, 1), (2012, 1, 2), (2013, 2, 2), (2014, 2, 2), (2030, 2, 1),
    ]


def test_tenure_survival(spark):
    from pyspark.sql import functions as F

    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(n)
    people = [(0, 10), (0, 10), (0, 20), (75, None), (0, 200), (50, 40), (101, None), (0, None)]
    data = [("Ops", day(a), None if b is None else day(b)) for a, b in people]
    roster = spark.createDataFrame(data, "department string, hire_date date, termination_date date")
    got = rows(reports.tenure_survival_by_department(roster, F.lit(day(100))))
    assert [r[:4] for r in sorted(got)] == [("Ops", 10, 2, 6), ("Ops", 20, 1, 4)]
    assert [r[4] for r in sorted(got)] == pytest.approx([2 / 3, 1 / 2])


def test_pay_gap_by_position(emp):
    got = {r[0]: tuple(r[1:]) for r in rows(reports.pay_gap_by_position(emp))}
    female_paid, female_avg, male_paid, male_avg, gap = got["Tech"]
    assert (female_paid, female_avg, male_paid, male_avg) == (1, 20.0, 1, 20.25)
    assert gap == pytest.approx(0.25 / 20.25)
    assert got["Clerk"] == (0, None, 1, 20.0, None)
    assert got["tech"] == (1, 40.0, 0, None, None)
    assert got[None] == (0, None, 0, None, None)


def test_tenure_years_expression(emp):
    from pyspark.sql import functions as F

    from headcount.functions import tenure_years

    got = dict(
        emp.where(F.col("termination_date").isNotNull())
        .select("employee_name", tenure_years().alias("years"))
        .collect()
    )
    assert got == {"E2": 1.0, "E3": 731 / 365, "E4": -10 / 365}


def test_tenure_distribution_on_one_active_employee(emp):
    from pyspark.sql import functions as F

    got = rows(reports.tenure_distribution(emp, F.lit("2013-01-01").cast("date")))
    years = (dt.date(2013, 1, 1) - dt.date(2010, 1, 5)).days / 365
    assert got == [("Ops", 1, years, years, years, years)]


def test_exit_reason_share_folded(spark):
    from headcount.schemas import RAW_EMPLOYEES
    from tests.fixtures import raw_employee_rows

    # Made-up reasons that differ only in case and spacing.
    reasons = [("Moved",), ("moved ",), (" MOVED",), ("pay",), ("N/A - still employed",), (None,)]
    raw = spark.createDataFrame(raw_employee_rows(reasons, ("exit_reason",)), RAW_EMPLOYEES)
    got = sorted(rows(reports.exit_reason_share_folded(raw)))
    assert got == [("moved", 3, 75.0, "75.0%"), ("pay", 1, 25.0, "25.0%")]


def test_hire_retention_counts_only_hires_a_year_old(spark):
    people = [
        ("Web", "2024-01-10", None), ("Web", "2024-01-10", "2025-01-08"),  # 364 days
        ("Web", "2024-01-10", "2025-01-09"), ("Web", "2024-05-01", "2024-04-01"),
        ("Web", "2025-06-02", None), ("Web", None, None), (None, "2025-06-01", None),
    ]
    roster_rows = spark.createDataFrame(people, "source string, h string, t string").select(
        "source", F.to_date("h").alias("hire_date"), F.to_date("t").alias("termination_date")
    )
    got = reports.hire_retention_by_source(roster_rows, F.lit("2026-06-01").cast("date"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(
        map(str, [("Web", 2024, 4, 4, 2, 0.5), ("Web", 2025, 1, 0, 0, None), (None, 2025, 1, 1, 1, 1.0)])
    )

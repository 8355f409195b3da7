"""Every query that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import os

import duckdb
import pytest

from headcount import jobs
from headcount.plans.sql import oracle_queries
from tests.compare import rows_match, values_match

ORACLES = oracle_queries()

# Queries whose row order is part of the result, with the output columns that define it.
ORDERED_BY = {
    "tenure_by_department": None,
    "hires_by_month": ["hire_year"],
    "streaming_hires_by_month": ["hire_year"],
    "active_by_seniority": ["employed_since"],
    "performance_by_department": ["avg_score"],
    "hires_by_month_long": ["hire_year", "month_name"],
}


def run_duckdb(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in ("employees", "recruiting_costs", "salary_grid"):
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def check(spark, data_dir, name):
    result = getattr(jobs, name)(spark, data_dir)
    names, expected = run_duckdb(data_dir, ORACLES[name])
    assert result.columns == names, (result.columns, names)
    actual = [tuple(r) for r in result.collect()]
    if name == "approx_distinct_employees_by_department":
        exp = {r[0]: r[1] for r in expected}
        got = {r[0]: r[1] for r in actual}
        assert exp.keys() == got.keys()
        for k in exp:
            assert abs(got[k] - exp[k]) <= 0.05 * exp[k], (k, got[k], exp[k])
        return
    if name == "exit_reason_pct_text":
        def number(rows):
            return [(r[0], r[1], float(r[2].removesuffix(" Pct"))) for r in rows]

        assert all(r[2].endswith(" Pct") for r in actual)
        actual, expected = number(actual), number(expected)
    ok, why = rows_match(actual, expected)
    assert ok, why
    if name in ORDERED_BY:
        keys = ORDERED_BY[name]
        if keys is None:
            # Ordered by an unrounded mean that is not an output: compare the key column order.
            got = [r[0] for r in actual]
            want = [r[0] for r in expected]
            assert got == want
        else:
            idx = [names.index(k) for k in keys]
            got = [tuple(r[i] for i in idx) for r in actual]
            want = [tuple(r[i] for i in idx) for r in expected]
            assert all(values_match(a, b) for a, b in zip(got, want)), "order differs"


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle(spark, sf01, name):
    check(spark, sf01, name)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_oracle_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)

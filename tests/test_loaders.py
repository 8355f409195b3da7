"""Loaders: binding by name, CSV exports, typing rules and table writes."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from headcount import jobs
from headcount.schemas import (
    EMPLOYEE_CSV_HEADERS,
    RAW_EMPLOYEE_COLUMNS,
    RECRUITING_COST_CSV_HEADERS,
    TYPED_EMPLOYEES,
)
from headcount.sources import readers, typed
from tests.compare import rows_match


def test_employee_csv_round_trip(spark, sf001, scratch):
    raw = jobs.raw_employees(spark, sf001)
    out = tempfile.mkdtemp(prefix="csv-", dir=scratch)
    to_header = {ours: theirs for theirs, ours in EMPLOYEE_CSV_HEADERS.items()}
    (
        raw.withColumnsRenamed(to_header)
        .write.mode("overwrite")
        .option("header", True)
        .option("sep", ";")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(f"{out}/employees")
    )
    back = readers.read_employees(spark, f"{out}/employees", fmt="csv", sep=";")
    assert back.columns == list(RAW_EMPLOYEE_COLUMNS)
    # Empty text is a quoted empty field, a missing value an empty one.
    ok, why = rows_match(back.collect(), [tuple(r) for r in raw.collect()])
    assert ok, why


def test_csv_export_without_stamp_takes_given_stamp(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "core.csv")
    header = ";".join(reversed(list(EMPLOYEE_CSV_HEADERS)))  # reordered header
    values = {h: "" for h in EMPLOYEE_CSV_HEADERS}
    values.update(employeeNumber="1000000001", payRate=" 20.5", dateOfHire="7/5/2011", sex="Male ")
    with open(path, "w") as fh:
        fh.write(header + "\n" + ";".join(values[h] for h in reversed(list(EMPLOYEE_CSV_HEADERS))))
    stamp = dt.datetime(2025, 1, 2, 3, 4, 5)
    raw = readers.read_employees(spark, path, fmt="csv", sep=";", exported_at=stamp)
    row = typed.type_employees(raw).collect()[0]
    assert row.employee_number == 1000000001
    assert row.exported_at == stamp
    assert row.pay_rate == 20.5
    assert row.hire_date == dt.date(2011, 7, 5)
    assert row.sex == "Male "


def test_missing_column_fails_before_running(spark):
    raw = spark.createDataFrame([(1, "x")], "employee_number bigint, employee_name string")
    with pytest.raises(readers.MissingColumnsError, match="exported_at"):
        typed.type_employees(raw)


def test_grid_csv_with_capitalised_header_and_no_final_newline(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "grid.csv")
    with open(path, "w") as fh:
        fh.write("Position,Min,Mid,Max,Min_H,Mid_H,Max_H\n")
        fh.write("Archivist,31200,36400,41600,15.00,17.50,20.00\n")
        fh.write("Chief,62400,83200,104000,,40.00,50.00")
    grid = typed.type_salary_grid(readers.read_salary_grid(spark, path, fmt="csv"))
    assert grid.collect() == [
        ("Archivist", 31200, 36400, 41600, 15.0, 17.5, 20.0),
        ("Chief", 62400, 83200, 104000, None, 40.0, 50.0),
    ]


def test_cost_csv_blank_cell_stays_null(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "costs.csv")
    headers = list(RECRUITING_COST_CSV_HEADERS)
    with open(path, "w") as fh:
        fh.write(",".join(headers) + "\n")
        fh.write("Radio ,," + ",".join(["5"] * 11) + ",60\n")
    costs = typed.type_recruiting_costs(readers.read_recruiting_costs(spark, path, fmt="csv"))
    row = costs.collect()[0]
    assert row.source == "Radio "
    assert row.january is None and row.february == 5 and row.total_cost == 60


def test_typed_load_keeps_every_row_and_schema(spark, odd_dir):
    raw = jobs.raw_employees(spark, odd_dir)
    loaded = jobs.typed_employees(spark, odd_dir)
    assert loaded.schema == TYPED_EMPLOYEES
    assert loaded.count() == raw.count()


def test_load_jobs_rerun_give_same_table(spark, sf001):
    first = sorted(jobs.load_recruiting_costs(spark, sf001).collect())
    second = sorted(jobs.load_recruiting_costs(spark, sf001).collect())
    assert first == second
    assert len(first) == jobs.typed_costs(spark, sf001).count()


def test_quarantine_partitions_the_input(spark, odd_dir):
    from headcount.operators.quality import split_bad_rows

    raw = jobs.raw_employees(spark, odd_dir)
    clean, bad = split_bad_rows(raw)
    assert clean.count() + bad.count() == raw.count()
    assert bad.where(F.size("bad_columns") == 0).count() == 0
    assert clean.exceptAll(raw).count() == 0


def test_quoted_comment_with_line_break_needs_multi_line(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "core.csv")
    headers = list(EMPLOYEE_CSV_HEADERS)
    # A made-up free-text exit comment spanning two lines, quoted as exports do.
    comment = "left for a role\nnearer home; thanks"
    values = {h: "" for h in headers}
    values.update(employeeNumber="1000000009", reasonForTerm=f'"{comment}"')
    with open(path, "w") as fh:
        fh.write(";".join(headers) + "\n" + ";".join(values[h] for h in headers) + "\n")
    with open(path) as fh:
        assert len(fh.read().splitlines()) == 3  # the header and a record over two lines
    raw = readers.read_employees(
        spark, path, fmt="csv", sep=";", exported_at="2025-01-01 00:00:00", multi_line=True
    )
    rows = raw.collect()
    assert len(rows) == 1
    assert rows[0].exit_reason == comment
    assert rows[0].employee_number == 1000000009


def test_preview_rows_are_typed_input_rows(spark, odd_dir):
    typed_rows = jobs.typed_employees(spark, odd_dir)
    preview = jobs.preview_employees(spark, odd_dir)
    assert preview.schema == TYPED_EMPLOYEES
    assert preview.count() == 25
    # Every previewed row occurs in the input at least as often as in the preview.
    assert preview.exceptAll(typed_rows).count() == 0


def test_preview_keeps_long_values_whole(spark):
    from tests.fixtures import raw_employee_rows

    from headcount.schemas import RAW_EMPLOYEES

    # A made-up exit comment of several thousand characters.
    comment = "reason " * 1000
    raw = spark.createDataFrame(raw_employee_rows([(comment,)], ("exit_reason",)), RAW_EMPLOYEES)
    shown = typed.preview(typed.type_employees(raw)).collect()
    assert shown[0].exit_reason == comment

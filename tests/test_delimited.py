"""Jobs and streams over delimited export files."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from headcount import jobs
from headcount.schemas import RAW_EMPLOYEE_COLUMNS, RAW_EMPLOYEES, TYPED_EMPLOYEES
from headcount.sources import readers, typed
from tests.fixtures import EDGE_ROWS, edge_costs, edge_grid, raw_employee_rows

# Made-up values that a careless reader of delimited text would change.
ODD = [
    ("a;b", "Female", "1/5/2010", None, 'said "no"; left', "Active", "Ops", "Tech", " 20.5 ", "", "x"),
    ("line\nbreak", "male ", None, "", "back\\slash", None, "\\", "Tech", '"', " ", None),
]


def employees(spark):
    rows = [(*r[:-1], r[-1].replace(microsecond=250)) for r in raw_employee_rows(EDGE_ROWS + ODD)]
    assert isinstance(rows[0][-1], dt.datetime)
    return spark.createDataFrame(rows, RAW_EMPLOYEES).coalesce(1)


def write(df, path, sep, mode="append"):
    (
        df.write.mode(mode)
        .options(header=True, sep=sep, escape='"', emptyValue='""')
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(str(path))
    )


def test_report_suite_from_delimited_files(spark, tmp_path):
    text, tables = tmp_path / "text", tmp_path / "tables"
    inputs = {"employees": employees(spark), "recruiting_costs": edge_costs(spark), "salary_grid": edge_grid(spark)}
    for name, df in inputs.items():
        write(df.coalesce(1), text / f"{name}.csv", ";" if name == "employees" else ",")
        df.write.parquet(str(tables / f"{name}.parquet"))
    read = jobs.raw_employees(spark, str(text))
    assert sorted(map(str, read.collect())) == sorted(map(str, inputs["employees"].collect()))
    got = sorted(jobs.report_suite(spark, str(text)).collect())
    assert len(got) == 11
    assert got == sorted(jobs.report_suite(spark, str(tables)).collect())


@pytest.mark.parametrize("odd, split", [(ODD[:1], True), (ODD, False), ([], True)])
def test_large_files_are_split_unless_values_hold_line_breaks(spark, tmp_path, odd, split):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    source = [(*r[:-1], r[-1].replace(microsecond=250)) for r in raw_employee_rows((EDGE_ROWS + odd) * 20)]
    rows = spark.createDataFrame(source, RAW_EMPLOYEES).coalesce(1)
    write(rows, tmp_path / "employees.csv", ";")
    spark.conf.set(size, "2k")
    try:
        read = readers.read_employees(spark, str(tmp_path / "employees.csv"), "csv", multi_line=True)
        assert (read.rdd.getNumPartitions() > 1) == split
        assert sorted(map(str, read.collect())) == sorted(map(str, rows.collect()))
    finally:
        spark.conf.set(size, before)


def test_stream_of_files_with_their_own_column_order(spark, tmp_path):
    rows, folder = employees(spark), tmp_path / "employees.csv"
    write(rows.limit(3), folder, ";")
    assert jobs.employee_csv_stream(spark, str(tmp_path)).count() == 3
    write(rows.offset(3).select(*reversed(RAW_EMPLOYEE_COLUMNS)), folder, ";")
    got = jobs.employee_csv_stream(spark, str(tmp_path))
    assert got.schema == TYPED_EMPLOYEES
    assert sorted(map(str, got.collect())) == sorted(map(str, typed.type_employees(rows).collect()))
    assert jobs.employee_csv_stream(spark, str(tmp_path)).count() == rows.count()


@pytest.mark.parametrize("odd, scans", [(ODD[1:], 5), ([], 2)])
def test_files_with_the_same_header_are_read_together(spark, tmp_path, odd, scans):
    """Only values with line breaks make each file a scan of its own; repeats and odd lines stay."""
    source = [(*r[:-1], r[-1].replace(microsecond=250)) for r in raw_employee_rows((EDGE_ROWS + odd) * 2)]
    rows = spark.createDataFrame([*source, (None,) * len(RAW_EMPLOYEES)], RAW_EMPLOYEES).coalesce(1)
    for part, columns in enumerate((RAW_EMPLOYEE_COLUMNS, RAW_EMPLOYEE_COLUMNS[::-1]) * 2):
        write(rows.select(*columns), tmp_path / f"{part}", ";")
    text = next((tmp_path / "0").glob("*.csv")).read_bytes()
    (tmp_path / "0" / "ends.csv").write_bytes(text.replace(b"\n", b"\r\n", 3))  # made up: two kinds of line ends
    files = sorted(map(str, tmp_path.glob("*/*.csv")))
    read = readers.read_employee_files(spark, files)
    assert read._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == scans
    alone = [readers.read_employees(spark, f, "csv", multi_line=True).collect() for f in files]
    assert sorted(map(str, read.collect())) == sorted(map(str, sum(alone, [])))
    assert len(alone[1]) == rows.count()


def test_streams_name_a_missing_column(spark, tmp_path):
    rows = employees(spark).drop("status")
    write(rows, tmp_path / "text" / "employees.csv", ";")
    with pytest.raises(Exception, match="status"):
        jobs.employee_csv_stream(spark, str(tmp_path / "text"))
    rows.write.parquet(str(tmp_path / "tables" / "employees.parquet"))
    with pytest.raises(Exception, match="missing required column.*status"):
        jobs.incremental_employee_ingest(spark, str(tmp_path / "tables"))


def test_stream_reads_a_new_edition_of_a_single_file(spark, tmp_path):
    def deliver(df):
        df.coalesce(1).write.mode("overwrite").parquet(str(tmp_path / "written"))
        shutil.copy(next((tmp_path / "written").glob("*.parquet")), tmp_path / "employees.parquet")

    deliver(employees(spark).limit(1))
    assert jobs.incremental_employee_ingest(spark, str(tmp_path)).count() == 1
    deliver(employees(spark))
    assert jobs.incremental_employee_ingest(spark, str(tmp_path)).count() == len(EDGE_ROWS + ODD)

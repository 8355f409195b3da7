"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The input folder holds `employees`, `recruiting_costs` and `salary_grid`, raw rows as exported,
each as `.parquet` or as delimited text, `.csv` (employees separated by semicolons, the others by
commas). Jobs that write tables put them under
`headcount.sources.locations.output_dir` for that input folder; jobs that stream keep their
progress under `headcount.sources.locations.stream_checkpoint`. Every job returns a lazy
DataFrame of its result (for writing jobs, the table as written).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headcount.functions.parsing import parse_decimal, parse_us_date
from headcount.operators import duplicates, quality
from headcount.operators.latest import latest_per_key
from headcount.plans import people, reconcile, reports, roster
from headcount.plans.suite import run_concurrently, run_report_suite
from headcount.schemas import RAW_EMPLOYEES
from headcount.sources import locations, readers, snapshots, typed
from headcount.sources.writers import read_table, write_scratch, write_table
from headcount.streaming import absences, aggregates, ingest, roster_merge
from headcount.streaming.sources import employee_stream

DEFAULT_AS_OF = "2026-01-01 00:00:00"
DEFAULT_CHANGES_FROM = "2026-01-01 00:00:00"
DEFAULT_CHANGES_TO = "2026-07-01 00:00:00"


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _read(spark: SparkSession, data_dir: str, table: str, reader) -> DataFrame:
    """One raw input, from the Parquet table if there is one, else from the delimited export."""
    text = f"{data_dir.rstrip('/')}/{table}.csv"
    fs, parquet_path, jvm = snapshots.hadoop_fs(spark, _path(data_dir, table))
    if not fs.exists(parquet_path) and fs.exists(jvm.org.apache.hadoop.fs.Path(text)):
        return reader(spark, text, fmt="csv", multi_line=True)
    return reader(spark, _path(data_dir, table))


def raw_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw employee export rows of a data folder."""
    return _read(spark, data_dir, "employees", readers.read_employees)


def typed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee rows of a data folder, typed (not written)."""
    return typed.type_employees(raw_employees(spark, data_dir))


def typed_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recruiting cost rows of a data folder, typed (not written)."""
    return typed.type_recruiting_costs(
        _read(spark, data_dir, "recruiting_costs", readers.read_recruiting_costs)
    )


def typed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary grid rows of a data folder, typed (not written)."""
    return typed.type_salary_grid(_read(spark, data_dir, "salary_grid", readers.read_salary_grid))


# Loads ---------------------------------------------------------------------------------


def load_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw export and write it as the typed employees table (replacing it)."""
    out = locations.output_dir(spark, data_dir, "typed", "employees")
    return write_table(typed_employees(spark, data_dir), out)


def load_recruiting_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the recruiting spend sheet and write it as the typed costs table."""
    out = locations.output_dir(spark, data_dir, "typed", "recruiting_costs")
    return write_table(typed_costs(spark, data_dir), out)


def load_salary_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the salary grid and write it as the typed grid table."""
    out = locations.output_dir(spark, data_dir, "typed", "salary_grid")
    return write_table(typed_grid(spark, data_dir), out)


def preview_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 25 typed employee rows, values in full."""
    return typed.preview(typed_employees(spark, data_dir), 25)


# Quality -------------------------------------------------------------------------------


def employee_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed column: values present as text and values the typed load turns to null."""
    return quality.parse_audit(raw_employees(spark, data_dir))


def quarantine_bad_employee_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean rows typed and bad rows (with their failing columns) to a quarantine table.

    Returns the quarantined rows as written.
    """
    clean, bad = quality.split_bad_rows(raw_employees(spark, data_dir))
    clean_dir = locations.output_dir(spark, data_dir, "typed", "employees_clean")
    bad_dir = locations.output_dir(spark, data_dir, "quarantine", "employees")
    # Two independent map-only writes, submitted side by side.
    _, quarantined = run_concurrently(
        [
            lambda: write_table(typed.type_employees(clean), clean_dir),
            lambda: write_table(bad, bad_dir),
        ]
    )
    return quarantined


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows present more than once, with their number of copies."""
    return duplicates.exact_duplicates(raw_employees(spark, data_dir))


def conflicting_employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees carried by more than one distinct row."""
    return duplicates.conflicting_records(raw_employees(spark, data_dir))


def cost_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost rows whose stored total is not the sum of their months."""
    return quality.cost_total_mismatch(typed_costs(spark, data_dir))


def grid_duplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions with more than one salary grid row."""
    return quality.grid_duplicate_positions(typed_grid(spark, data_dir))


def grid_hourly_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows whose hourly bands disagree with annual bands over 2,080 hours."""
    return quality.grid_hourly_consistency(typed_grid(spark, data_dir))


def source_cost_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires, cost rows and spend per source name found in either table."""
    return reconcile.source_cost_coverage(
        raw_employees(spark, data_dir), typed_costs(spark, data_dir)
    )


def grid_positions_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid rows whose position no employee row holds."""
    return reconcile.grid_positions_unfilled(
        typed_grid(spark, data_dir), raw_employees(spark, data_dir)
    )


# Roster --------------------------------------------------------------------------------


def current_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports into the roster table (newest stamp wins) and return the roster."""
    table = locations.output_dir(spark, data_dir, "roster", "current")
    rows, previous = raw_employees(spark, data_dir), read_table(spark, table)
    if previous is not None:
        rows = rows.unionByName(previous)
    return write_table(roster.current_roster(rows), table)


def roster_as_of(
    spark: SparkSession, data_dir: str, as_of: object = DEFAULT_AS_OF
) -> DataFrame:
    """The roster at a moment: each employee's latest export at or before it."""
    return roster.roster_as_of(raw_employees(spark, data_dir), as_of)


def roster_changes_between(
    spark: SparkSession,
    data_dir: str,
    t1: object = DEFAULT_CHANGES_FROM,
    t2: object = DEFAULT_CHANGES_TO,
) -> DataFrame:
    """Employees new or changed in the roster between two moments."""
    return roster.roster_changes_between(raw_employees(spark, data_dir), t1, t2)


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exports into the version history table and return it.

    Export rows that are new are stored for good, so exports may arrive in separate runs and in any
    order. The first ones are stored as they are: the history collapses copies within them, and to
    drop copies before would move every row once more. A history version has the number of the last
    stored exports that it covers; after a stop in between, the next run catches up.
    """
    exports = locations.output_dir(spark, data_dir, "roster", "exports")
    table = locations.output_dir(spark, data_dir, "roster", "history")
    rows = raw_employees(spark, data_dir)
    known = snapshots.read_versions(spark, exports)
    version = (snapshots.latest_version(spark, exports) or 0) + 1
    new = rows if known is None else rows.subtract(known)
    snapshots.write_snapshot(new, exports, version)
    rows = snapshots.read_versions(spark, exports)
    covered = snapshots.latest_version(spark, table)
    if covered is None:
        history = roster.roster_history(rows)
    else:
        history = roster.merge_history(
            spark.read.parquet(snapshots.version_path(table, covered)),
            rows,
            snapshots.read_versions(spark, exports, after=covered),
        )
    return spark.read.parquet(snapshots.write_snapshot(history, table, version))


def active_headcount_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees per department, counted once from their latest export."""
    return roster.active_headcount_by_department(raw_employees(spark, data_dir))


def approx_distinct_employees_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct employee numbers per department."""
    return roster.approx_distinct_employees_by_department(raw_employees(spark, data_dir))


def headcount_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active employees per department at the end of each month of the export history."""
    return roster.headcount_at_month_end(raw_employees(spark, data_dir))


# Reports -------------------------------------------------------------------------------


def pay_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, mean (half-even at 2 decimals) and maximum pay per lower-cased sex."""
    return reports.pay_by_gender(typed_employees(spark, data_dir))


def tenure_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean years served by leavers (rows with a termination date) per department."""
    return reports.tenure_by_department(typed_employees(spark, data_dir))


def hires_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire counts by year and month, one column per month, newest year first."""
    return reports.hires_by_month(typed_employees(spark, data_dir))


def active_by_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with exactly the active status, earliest hire first (undated rows first)."""
    return reports.active_by_seniority(typed_employees(spark, data_dir))


def cost_per_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per hire for the k cost rows with the largest non-zero stored total."""
    return reports.cost_per_hire(typed_employees(spark, data_dir), typed_costs(spark, data_dir))


def contract_days_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed days from hire to termination per lower-cased sex; no leavers gives null."""
    return reports.contract_days_by_gender(typed_employees(spark, data_dir))


def exit_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits per reason, their share of all exits (half-even, 2 decimals) and a % label."""
    return reports.exit_reason_share(typed_employees(spark, data_dir))


def performance_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean performance score per department, best first; unscored labels are skipped."""
    return reports.performance_by_department(typed_employees(spark, data_dir))


def quarterly_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per cost row summed into calendar quarters; a null month voids its quarter."""
    return reports.quarterly_costs(typed_costs(spark, data_dir))


def pay_vs_salary_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay range per position beside each of that position's annual grid bands."""
    return reports.pay_vs_salary_grid(typed_employees(spark, data_dir), typed_grid(spark, data_dir))


def positions_off_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay range and paid headcount for positions with no grid row (null position included)."""
    return reports.positions_off_grid(typed_employees(spark, data_dir), typed_grid(spark, data_dir))


def pay_for_cohort(spark: SparkSession, data_dir: str, sex_value: str = "Female") -> DataFrame:
    """Ungrouped pay range over the rows whose sex equals the value exactly (one row)."""
    return reports.pay_for_cohort(typed_employees(spark, data_dir), sex_value)


def hires_by_month_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hire counts per (year, month) with month names, newest first."""
    return reports.hires_by_month_long(typed_employees(spark, data_dir))


def spread_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's pay spread into one column per listed sex value (see spread_by_category)."""
    return reports.pay_spread_by_sex(typed_employees(spark, data_dir))


def top_hiring_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k sources with the most hires, excluded sources and null left out."""
    return reports.top_hiring_sources(raw_employees(spark, data_dir))


def cost_per_hire_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per hire for every cost row whose source has hires, zero-spend rows included."""
    return reports.cost_per_hire_all(raw_employees(spark, data_dir), typed_costs(spark, data_dir))


def contract_days_by_raw_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean signed contract days per sex value exactly as stored."""
    return reports.contract_days_by_raw_sex(typed_employees(spark, data_dir))


def exit_reason_pct_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exits per reason with the unrounded share written as text: '33.333333333333336 Pct'."""
    return reports.exit_reason_pct_text(raw_employees(spark, data_dir))


def position_pay_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay range, paid count and row count for every position, in one aggregate."""
    return reports.position_pay_headcount(typed_employees(spark, data_dir))


def exit_reason_share_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit counts and shares with reasons folded by case and surrounding spaces."""
    return reports.exit_reason_share_folded(raw_employees(spark, data_dir))


def pay_within_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees below, within and above each position's hourly band."""
    return reports.pay_within_band(typed_employees(spark, data_dir), typed_grid(spark, data_dir))


def turnover_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount, leavers and turnover per department and year, from the current roster."""
    # Only the columns turnover needs ride through the latest-row aggregate (and the scan).
    needed = ["employee_number", "exported_at", "department", "hire_date", "termination_date"]
    current = latest_per_key(raw_employees(spark, data_dir).select(*needed))
    latest_export = current.select(F.to_date(F.max("exported_at"))).scalar()
    return reports.turnover_by_year(
        current.select(
            "department",
            parse_us_date("hire_date").alias("hire_date"),
            parse_us_date("termination_date").alias("termination_date"),
        ),
        latest_export,
    )


def pay_gap_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pay of women and men per position, and the gap between them."""
    return reports.pay_gap_by_position(typed_employees(spark, data_dir))


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active direct reports per manager, from the current roster."""
    needed = ["employee_number", "exported_at", "manager_name", "status", "department"]
    return reports.span_of_control(latest_per_key(raw_employees(spark, data_dir).select(*needed)))


def tenure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenure quantiles of active staff per department, as of the latest export."""
    raw = raw_employees(spark, data_dir)
    needed = ["employee_number", "exported_at", "status", "department", "hire_date"]
    current = latest_per_key(raw.select(*needed)).select(
        "exported_at", "status", "department", parse_us_date("hire_date").alias("hire_date")
    )
    # The latest stamp overall is some employee's latest row, so the roster holds it.
    latest_export = current.select(F.to_date(F.max("exported_at"))).scalar()
    return reports.tenure_distribution(current, latest_export)


def hire_retention_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hires per recruiting source and year, and the share still employed after one year."""
    needed = ["employee_number", "exported_at", "source", "hire_date", "termination_date"]
    current = latest_per_key(raw_employees(spark, data_dir).select(*needed)).withColumns(
        {c: parse_us_date(c) for c in ("hire_date", "termination_date")}
    )
    latest_export = current.select(F.to_date(F.max("exported_at"))).scalar()
    return reports.hire_retention_by_source(current, latest_export)


def _typed_roster(spark: SparkSession, data_dir: str, *columns: str) -> tuple[DataFrame, Column]:
    """Some typed columns of the current roster, and the date of the latest export."""
    needed = ["employee_number", "exported_at", *columns]
    current = latest_per_key(raw_employees(spark, data_dir).select(*needed))
    parsed = {c: parse_us_date(c) for c in columns if c.endswith("_date")}
    parsed |= {c: parse_decimal(c) for c in columns if c == "pay_rate"}
    return current.withColumns(parsed), current.select(F.to_date(F.max("exported_at"))).scalar()


def tenure_survival_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each department's hires still employed after any length of service."""
    return reports.tenure_survival_by_department(
        *_typed_roster(spark, data_dir, "department", "hire_date", "termination_date")
    )


def org_chart_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone below each manager, direct and indirect, from the current roster."""
    needed = ["employee_number", "exported_at", "employee_name", "manager_name", "status"]
    return people.org_chart_reach(latest_per_key(raw_employees(spark, data_dir).select(*needed)))


def attrition_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each active employee leaves within a year, learned from the last year."""
    columns = ["status", "department", "source", "hire_date", "termination_date"]
    return people.attrition_risk(*_typed_roster(spark, data_dir, *columns))


def manager_at_hire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's manager as recorded on the day of hire."""
    exports = raw_employees(spark, data_dir).select(
        "employee_number", "employee_name", "position", "department", "status", "exported_at"
    )
    hires, _ = _typed_roster(spark, data_dir, "hire_date", "manager_name")
    return people.manager_at_hire(exports, hires)


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pay gap between men and women before and after allowing for position and tenure."""
    columns = ["status", "sex", "position", "department", "hire_date", "pay_rate"]
    return people.adjusted_pay_gap(*_typed_roster(spark, data_dir, *columns))


def same_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of employee numbers that are likely to belong to one person."""
    columns = ["employee_name", "birth_date", "zip", "sex", "race"]
    current, _ = _typed_roster(spark, data_dir, *columns)
    return people.same_person_records(current)


def pay_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay by state, department and position and all their totals, without small groups."""
    columns = ["status", "state", "department", "position", "pay_rate"]
    current, _ = _typed_roster(spark, data_dir, *columns)
    return people.pay_summary_cube(current)


def hiring_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which the hires from a recruiting source went up or down for good."""
    return people.hiring_shifts(*_typed_roster(spark, data_dir, "source", "hire_date"))


def shareable_roster(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Publish pay and performance by traits that at least k employees share."""
    current = typed.type_employees(roster.current_roster(raw_employees(spark, data_dir)))
    out = locations.output_dir(spark, data_dir, "published", "roster")
    return write_table(reports.shareable_roster(current, int(k)), out)


# Suites --------------------------------------------------------------------------------


def _suite(spark: SparkSession, data_dir: str, employees: DataFrame, name: str) -> DataFrame:
    base = locations.output_dir(spark, data_dir, name)
    # Typed inputs are intermediate tables: written once, read by every report.
    inputs_dir = locations.scratch_dir(spark, data_dir, name, "inputs")
    sources = {
        "employees": lambda: typed.type_employees(employees),
        "recruiting_costs": lambda: typed_costs(spark, data_dir),
        "salary_grid": lambda: typed_grid(spark, data_dir),
    }
    # Each input is typed and written once; every report then reads only its columns.
    written = run_concurrently(
        [
            (lambda name=name, make=make: write_scratch(make(), f"{inputs_dir}/{name}"))
            for name, make in sources.items()
        ]
    )
    return run_report_suite(spark, dict(zip(sources, written)), f"{base}/reports")


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three tables once, write all eleven reports, return rows per report."""
    return _suite(spark, data_dir, raw_employees(spark, data_dir), "report_suite")


def report_suite_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven reports over the current roster (one row per employee)."""
    # The roster is built once, typed and written as the suite's employee input.
    current = roster.current_roster(raw_employees(spark, data_dir))
    return _suite(spark, data_dir, current, "report_suite_current")


# Streams -------------------------------------------------------------------------------


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows as a stream: the export files of `employees.parquet`, whether that is
    one file in the data folder or a folder of part files."""
    path = _path(data_dir, "employees")
    fs, hpath, _ = snapshots.hadoop_fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return employee_stream(spark, path, file_glob="*.parquet")
    return employee_stream(spark, data_dir, file_glob="employees.parquet")


def _stream_folders(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Table and checkpoint of one stream.

    A stream never reads a file again. Where all rows are in one file, a new edition of that file
    therefore gets a table and a checkpoint of its own.
    """
    fs, path, _ = snapshots.hadoop_fs(spark, _path(data_dir, "employees"))
    edition = "parts"
    if fs.exists(path) and fs.getFileStatus(path).isFile():
        status = fs.getFileStatus(path)
        edition = f"{status.getModificationTime()}-{status.getLen()}"
    return (
        locations.output_dir(spark, data_dir, "stream", name, edition),
        locations.stream_checkpoint(spark, data_dir, f"{name}/{edition}"),
    )


def incremental_employee_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream export rows into the typed employees table; return the table once drained."""
    table, checkpoint = _stream_folders(spark, data_dir, "employees")
    ingest.start_employee_ingest(_stream(spark, data_dir), table, checkpoint).awaitTermination()
    return spark.read.parquet(table)


def employee_csv_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delimited files in `employees.csv/` into a typed table; return it once drained."""
    table = locations.output_dir(spark, data_dir, "stream", "delimited_employees")
    checkpoint = locations.stream_checkpoint(spark, data_dir, "delimited_employees")
    folder = f"{data_dir.rstrip('/')}/employees.csv"
    ingest.start_delimited_ingest(spark, folder, table, checkpoint).awaitTermination()
    rows = snapshots.read_versions(spark, table)
    return rows if rows is not None else typed.type_employees(spark.createDataFrame([], RAW_EMPLOYEES))


def roster_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed export rows into the roster table; return the roster once drained."""
    table, checkpoint = _stream_folders(spark, data_dir, "roster")
    roster_merge.start_roster_merge(_stream(spark, data_dir), table, checkpoint).awaitTermination()
    current = roster_merge.read_roster(spark, table)
    return current if current is not None else spark.createDataFrame([], RAW_EMPLOYEES)


def compact_streamed_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance: write the streamed roster as a snapshot so reads skip older changes."""
    table, _ = _stream_folders(spark, data_dir, "roster")
    compacted = roster_merge.compact_roster(spark, table)
    return compacted if compacted is not None else spark.createDataFrame([], RAW_EMPLOYEES)


def missing_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch streamed exports for active employees whom they no longer hold; return those found."""
    table, checkpoint = _stream_folders(spark, data_dir, "absences")
    absences.start_absence_reports(_stream(spark, data_dir), table, checkpoint).awaitTermination()
    columns = "employee_number long, last_exported timestamp_ntz, missing_since timestamp_ntz"
    return spark.read.schema(columns).parquet(table)


def _stream_result(spark, data_dir, name, aggregate, finish=None) -> DataFrame:
    table, checkpoint = _stream_folders(spark, data_dir, name)
    aggregates.start_result_table(aggregate, table, checkpoint, finish).awaitTermination()
    result = snapshots.read_snapshot(spark, table)
    if result is None:
        # Nothing has arrived yet: the result has no rows, in the shape it will have.
        empty = spark.createDataFrame([], aggregate.schema)
        result = finish(empty) if finish else empty
    return result


def streaming_hires_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-month hire table kept up to date from streamed rows."""
    result = _stream_result(
        spark,
        data_dir,
        "hires_by_month",
        aggregates.hires_by_month_stream(_stream(spark, data_dir)),
    )
    return result.orderBy(F.col("hire_year").desc())


def streaming_pay_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay range per gender kept up to date from streamed rows."""
    return _stream_result(
        spark, data_dir, "pay_by_gender", aggregates.pay_by_gender_stream(_stream(spark, data_dir))
    )


def streaming_exit_reason_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exit counts and shares per reason kept up to date from streamed rows."""
    return _stream_result(
        spark,
        data_dir,
        "exit_reason_share",
        aggregates.exit_counts_stream(_stream(spark, data_dir)),
        finish=aggregates.exit_shares,
    )

"""Small hand-built inputs with known answers.

All names, sources and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from headcount.schemas import MONTHS, RAW_EMPLOYEE_COLUMNS, RAW_EMPLOYEES, RECRUITING_COSTS, SALARY_GRID

STAMP = dt.datetime(2025, 6, 1, 12, 0, 0)

# name, sex, hire, termination, reason, status, department, position, pay, source, performance
EDGE_ROWS = [
    ("E1", "Female", "1/5/2010", None, "N/A - still employed", "Active", "Ops", "Tech", "20.00", "Fair", "Exceptional"),
    ("E2", "Male", "01/20/2010", "1/20/2011", "moved", "Terminated", "Ops", "Tech", "20.25", "Fair", "PIP"),
    ("E3", "male", "3/1/2011", "3/1/2013", "pay", "Terminated", "Ops", "Clerk", "20.00", "Employee Referral", "Fully Meets"),
    ("E4", "Female", "3/15/2011", "3/5/2011", "pay", "Terminated", "IT", "Clerk", "n/a", "Radio", "Unrated"),
    ("E5", None, "junk", None, None, "Active", "IT", None, "30.00", None, None),
    ("E6", "Female", "12/31/2012", None, "N/A - Has not started yet", "Future Start", "Sales", "tech", "40.00", "Web", "N/A- too early to review"),
]

EDGE_FIELDS = (
    "employee_name", "sex", "hire_date", "termination_date", "exit_reason", "status",
    "department", "position", "pay_rate", "source", "performance",
)


def raw_employee_rows(rows, fields=EDGE_FIELDS, stamp=STAMP, first_number=1000000001):
    """Full raw rows from partial tuples; unnamed columns are null."""
    out = []
    for i, values in enumerate(rows):
        record = dict.fromkeys(RAW_EMPLOYEE_COLUMNS)
        record.update(zip(fields, values))
        record["employee_number"] = record.get("employee_number") or first_number + i
        record["exported_at"] = record.get("exported_at") or stamp
        out.append(tuple(record[c] for c in RAW_EMPLOYEE_COLUMNS))
    return out


def edge_employees(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(raw_employee_rows(EDGE_ROWS), RAW_EMPLOYEES)


def edge_costs(spark: SparkSession) -> DataFrame:
    def row(source, month, total, null_month=None):
        months = [None if m == null_month else month for m in MONTHS]
        return (source, *months, total)

    rows = [
        row("Fair", 100, 1200),
        row("Print", 50, 600),
        row("Radio", 25, 300),
        row("Web", 25, 300),
        row("Employee Referral", 0, 0),
        row("Flyer", 1, 10, null_month="february"),
    ]
    return spark.createDataFrame(rows, RECRUITING_COSTS)


def edge_grid(spark: SparkSession) -> DataFrame:
    rows = [
        ("Tech", 31200, 41600, 52000, 15.0, 20.0, 25.0),
        ("Chief", 62400, 83200, 104000, 30.0, 40.0, 50.0),
    ]
    return spark.createDataFrame(rows, SALARY_GRID)

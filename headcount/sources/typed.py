"""Typing of raw rows, schema conformance and bounded previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headcount.functions.parsing import parse_decimal, parse_us_date, parse_whole_number
from headcount.schemas import (
    DATE_COLUMNS,
    DECIMAL_COLUMNS,
    RAW_EMPLOYEE_COLUMNS,
    RECRUITING_COSTS,
    SALARY_GRID,
    TYPED_EMPLOYEES,
    WHOLE_NUMBER_COLUMNS,
)
from headcount.sources.readers import bind_columns


def typed_employee_columns() -> list:
    """One expression per typed employee column, parsing the raw text columns."""
    exprs = []
    for name in RAW_EMPLOYEE_COLUMNS:
        if name in DATE_COLUMNS:
            expr = parse_us_date(name)
        elif name in WHOLE_NUMBER_COLUMNS:
            expr = parse_whole_number(name)
        elif name in DECIMAL_COLUMNS:
            expr = parse_decimal(name)
        else:
            expr = F.col(name)
        exprs.append(expr.alias(name))
    return exprs


def type_employees(raw: DataFrame) -> DataFrame:
    """Raw employee rows to typed rows, one per input row.

    Dates are read as month/day/four-digit year, zip and age as whole numbers, pay as a decimal
    number; anything else becomes null in its own column only. Text columns pass through.
    """
    bound = bind_columns(raw, RAW_EMPLOYEE_COLUMNS)
    return conform(bound.select(*typed_employee_columns()), TYPED_EMPLOYEES)


def _to_number(df: DataFrame, column: str, data_type: T.DataType):
    # Numeric input casts directly; text from a delimited sheet is parsed, spaces ignored.
    if not isinstance(df.schema[column].dataType, T.StringType):
        return F.col(column).try_cast(data_type).alias(column)
    if isinstance(data_type, T.DoubleType):
        return parse_decimal(column).alias(column)
    return parse_whole_number(column, data_type.simpleString()).alias(column)


def type_recruiting_costs(raw: DataFrame) -> DataFrame:
    """Recruiting spend rows with integer months and total; blank cells stay null."""
    bound = bind_columns(raw, RECRUITING_COSTS.fieldNames())
    return conform(
        bound.select(
            F.col("source").cast("string").alias("source"),
            *[_to_number(bound, f.name, f.dataType) for f in RECRUITING_COSTS.fields[1:]],
        ),
        RECRUITING_COSTS,
    )


def type_salary_grid(raw: DataFrame) -> DataFrame:
    """Salary band rows: annual bands as whole numbers, hourly bands as doubles, as stored."""
    bound = bind_columns(raw, SALARY_GRID.fieldNames())
    exprs = [F.col("position").cast("string").alias("position")]
    exprs += [_to_number(bound, f.name, f.dataType) for f in SALARY_GRID.fields[1:]]
    return conform(bound.select(*exprs), SALARY_GRID)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder and cast columns by name to a declared schema; a missing column fails."""
    return df.to(schema)


def preview(df: DataFrame, n: int = 25) -> DataFrame:
    """A bounded sample of at most n rows, values never cut short."""
    return df.limit(n)

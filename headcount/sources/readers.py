"""Readers for the three raw inputs, from Parquet tables or delimited exports.

Columns are always bound by name, never by position: a delimited export's header is matched
case-insensitively against the known export headers (or our own column names), and a missing
column fails the read before any job runs.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headcount.schemas import (
    EMPLOYEE_CSV_HEADERS,
    RAW_EMPLOYEE_COLUMNS,
    RAW_EMPLOYEES,
    RECRUITING_COST_CSV_HEADERS,
    RECRUITING_COSTS,
    SALARY_GRID,
    SALARY_GRID_CSV_HEADERS,
)


class MissingColumnsError(ValueError):
    """A required column is absent from the input."""


def _rows_span_lines(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether delimited text may hold a row of several lines.

    The first line of such a row has an odd number of quotes. Lines of white space alone count too:
    a reader of single lines leaves them out.
    """
    value = F.col("value")
    quotes = F.octet_length(value) - F.octet_length(F.replace(value, F.lit('"'), F.lit("")))
    blank = (value < "!") & value.rlike(r"^[\x00-\x20]+$")
    odd = (quotes % 2 == 1) | blank
    return not spark.read.text(path).where(odd).isEmpty()


def csv_scan(
    spark: SparkSession, path: str | list[str], sep: str = ",", multi_line: bool = False
) -> DataFrame:
    """Headered delimited text, every column read as a string (no type inference).

    `multi_line` accepts quoted values that contain line breaks (long free-text comments). The
    lines are then looked through first: only if there are such values, one task reads each file
    whole; otherwise large files are split. A quote inside a quoted value is doubled. An empty
    field is null, a quoted empty one is empty text.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("nullValue", "\0")
        .option("enforceSchema", False)  # files of one folder must agree on their header
        .option("multiLine", multi_line and _rows_span_lines(spark, path))
        .csv(path)
    )


def bind_columns(
    df: DataFrame,
    required: Iterable[str],
    header_map: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rename known headers to our names and keep the required columns, in order.

    Header matching ignores case and surrounding spaces. Raises MissingColumnsError naming
    every required column that is absent.
    """
    lookup = {name.lower(): name for name in required}
    for header, name in (header_map or {}).items():
        lookup[header.lower()] = name
    renamed = {}
    for column in df.columns:
        target = lookup.get(column.strip().lower())
        if target is not None and target not in renamed.values():
            renamed[column] = target
    bound = df.withColumnsRenamed(renamed) if renamed else df
    required = list(required)
    missing = [c for c in required if c not in bound.columns]
    if missing:
        raise MissingColumnsError(f"missing required column(s): {', '.join(missing)}")
    return bound.select(*required)


def _read(
    spark: SparkSession, path: str | list[str], fmt: str, sep: str, multi_line: bool = False
) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        return csv_scan(spark, path, sep, multi_line)
    raise ValueError(f"unsupported format: {fmt}")


def read_employees(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    sep: str = ";",
    exported_at: _dt.datetime | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Raw employee export rows: the id as bigint, the export stamp, everything else as text.

    A delimited export may carry no stamp column of its own; pass the time the export was
    taken as `exported_at` to stamp every row of it.
    """
    df = _read(spark, path, fmt, sep, multi_line)
    if exported_at is not None and "exported_at" not in [c.lower() for c in df.columns]:
        stamp = exported_at
        if isinstance(exported_at, _dt.datetime):
            stamp = exported_at.isoformat(sep=" ")
        df = df.withColumn("exported_at", F.lit(str(stamp)).cast(T.TimestampNTZType()))
    df = bind_columns(df, RAW_EMPLOYEE_COLUMNS, EMPLOYEE_CSV_HEADERS)
    return df.select(
        *[
            F.col(f.name).alias(f.name)
            if df.schema[f.name].dataType == f.dataType
            else F.col(f.name).try_cast(f.dataType).alias(f.name)
            for f in RAW_EMPLOYEES.fields
        ]
    )


def read_employee_files(spark: SparkSession, paths: Sequence[str], sep: str = ";") -> DataFrame:
    """Raw employee rows of delimited files that may each order their columns in their own way.

    All lines are looked through at once, and files with the same header are read together. If
    values hold line breaks, each file is read by itself, as only those with such values must be
    read whole.
    """
    if _rows_span_lines(spark, list(paths)):
        files = [read_employees(spark, path, "csv", sep, multi_line=True) for path in paths]
    else:
        alike = defaultdict(list)
        for path in paths:
            alike[tuple(csv_scan(spark, path, sep).columns)].append(path)
        files = [read_employees(spark, group, "csv", sep) for group in alike.values()]
    return reduce(DataFrame.unionByName, files)


def read_recruiting_costs(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Recruiting spend rows, bound by name (text columns are typed by the load step)."""
    df = _read(spark, path, fmt, sep, multi_line)
    return bind_columns(df, RECRUITING_COSTS.fieldNames(), RECRUITING_COST_CSV_HEADERS)


def read_salary_grid(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Salary band rows, bound by name (text columns are typed by the load step)."""
    df = _read(spark, path, fmt, sep, multi_line)
    return bind_columns(df, SALARY_GRID.fieldNames(), SALARY_GRID_CSV_HEADERS)

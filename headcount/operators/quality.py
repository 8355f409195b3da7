"""Data quality checks on the raw inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headcount.functions.parsing import parse_decimal, parse_us_date, parse_whole_number
from headcount.schemas import DATE_COLUMNS, HOURS_PER_YEAR, MONTHS

# Columns the typed load parses, with their parser.
PARSED_COLUMNS = {
    "birth_date": parse_us_date,
    "hire_date": parse_us_date,
    "termination_date": parse_us_date,
    "zip": parse_whole_number,
    "age": parse_whole_number,
    "pay_rate": parse_decimal,
}

# Columns whose unreadable values send a row to quarantine, in reporting order.
QUARANTINE_COLUMNS = (*DATE_COLUMNS, "pay_rate")


def unparsed(name: str) -> Column:
    """True where the raw value is present but the typed load makes it null."""
    return F.col(name).isNotNull() & PARSED_COLUMNS[name](name).isNull()


def parse_audit(raw: DataFrame) -> DataFrame:
    """Per parsed column: values present as text, and those the typed load turns to null.

    All twelve counts come from one pass with a global partial aggregate; the six result rows
    are then unfolded from that single row.
    """
    aggs = []
    for name in PARSED_COLUMNS:
        aggs.append(F.count(name).alias(f"present_{name}"))
        aggs.append(F.count_if(unparsed(name)).alias(f"unparsed_{name}"))
    counts = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"present_{name}").alias("present"),
                F.col(f"unparsed_{name}").alias("unparsed"),
            )
            for name in PARSED_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


def has_bad_value(columns=QUARANTINE_COLUMNS) -> Column:
    """True where any of the columns is present but unreadable (never null)."""
    checks = [unparsed(c) for c in columns]
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def bad_value_flags(columns=QUARANTINE_COLUMNS) -> Column:
    """Names of the columns whose value is present but unreadable, in the given order.

    Built by concatenating one-element arrays, which stays inside generated code (a lambda
    filter over the array would be evaluated row by row outside it).
    """
    none = F.array().cast("array<string>")
    return F.concat(*[F.when(unparsed(c), F.array(F.lit(c))).otherwise(none) for c in columns])


def split_bad_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (clean raw rows, bad raw rows with a `bad_columns` array).

    Rows are split on a plain boolean; the array of failing column names is built only for
    the bad rows.
    """
    bad = raw.where(has_bad_value()).withColumn("bad_columns", bad_value_flags())
    clean = raw.where(~has_bad_value())
    return clean, bad


def cost_total_mismatch(costs: DataFrame) -> DataFrame:
    """Cost rows whose stored total is not the exact sum of their months (or either is null)."""
    month_sum = sum((F.col(m).cast("bigint") for m in MONTHS[1:]), F.col(MONTHS[0]).cast("bigint"))
    difference = F.col("total_cost").cast("bigint") - F.col("month_sum")
    return (
        costs.select("source", "total_cost", month_sum.alias("month_sum"))
        .withColumn("difference", difference)
        .where(F.col("difference").isNull() | (F.col("difference") != 0))
    )


def grid_duplicate_positions(grid: DataFrame) -> DataFrame:
    """Positions with more than one grid row, and how many distinct annual bands they hold."""
    band = F.struct("annual_min", "annual_mid", "annual_max")
    return (
        grid.groupBy("position")
        .agg(
            F.count(F.lit(1)).alias("band_rows"),
            F.count_distinct(band).alias("distinct_bands"),
        )
        .where(F.col("band_rows") > 1)
    )


def grid_hourly_consistency(
    grid: DataFrame, hours: int = HOURS_PER_YEAR, tolerance: float = 0.006
) -> DataFrame:
    """Grid rows whose hourly bands are null or differ from annual / hours by the tolerance."""
    off = None
    for band in ("min", "mid", "max"):
        hourly, annual = F.col(f"hourly_{band}"), F.col(f"annual_{band}")
        check = hourly.isNull() | (F.abs(hourly - annual / F.lit(float(hours))) >= tolerance)
        off = check if off is None else off | check
    return grid.where(off)

"""Derived measures shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from headcount.schemas import DAYS_PER_YEAR, PERFORMANCE_SCALE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gender(sex: Column | str = "sex") -> Column:
    """Gender as the lower-cased sex label; spaces are kept, so 'Male ' stays distinct."""
    return F.lower(_col(sex))


def contract_days(
    termination: Column | str = "termination_date", hire: Column | str = "hire_date"
) -> Column:
    """Signed days from hire to termination; null when either date is missing."""
    return F.datediff(_col(termination), _col(hire))


def tenure_years(
    termination: Column | str = "termination_date",
    hire: Column | str = "hire_date",
    days_per_year: int = DAYS_PER_YEAR,
) -> Column:
    """Years served, as contract days over a fixed year length; negative spans are kept."""
    return contract_days(termination, hire) / F.lit(float(days_per_year))


def performance_score(
    label: Column | str = "performance", scale: dict[str, int] | None = None
) -> Column:
    """Ordinal score of a rating label; labels outside the scale (and null) give null."""
    label = _col(label)
    scale = PERFORMANCE_SCALE if scale is None else scale
    expr = None
    for name, score in scale.items():
        expr = (F if expr is None else expr).when(label == F.lit(name), F.lit(score))
    return expr


def pct_label(pct: Column | str) -> Column:
    """A percentage as its shortest decimal text plus '%': 25.0%, 33.33%, 0.0%."""
    return F.concat(_col(pct).cast("string"), F.lit("%"))


def pct_text(pct: Column | str, template: str = "%s Pct") -> Column:
    """A percentage written into a printf-style template, unrounded and without an exponent."""
    text = _col(pct).cast("string")
    digits = F.rtrim(_col(pct).cast("decimal(38,30)").cast("string"), F.lit("0"))
    return F.format_string(template, F.when(text.contains("E-"), digits).otherwise(text))


def value_if_key_null(key: Column | str, value: Column | str) -> Column:
    """The value where the key is null, 0 where it is not; a null value stays null."""
    key, value = _col(key), _col(value)
    return F.when(key.isNull() | value.isNull(), value).otherwise(F.lit(0))

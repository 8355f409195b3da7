"""Column expressions: text parsing and the derived measures the reports share."""

from headcount.functions.columns import (
    contract_days,
    gender,
    pct_label,
    pct_text,
    performance_score,
    tenure_years,
    value_if_key_null,
)
from headcount.functions.parsing import parse_decimal, parse_us_date, parse_whole_number

__all__ = [
    "contract_days",
    "gender",
    "parse_decimal",
    "parse_us_date",
    "parse_whole_number",
    "pct_label",
    "pct_text",
    "performance_score",
    "tenure_years",
    "value_if_key_null",
]

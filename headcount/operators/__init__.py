"""Reusable table steps: latest row per key, statistics, duplicates, histories, checks."""

from headcount.operators.duplicates import conflicting_records, exact_duplicates
from headcount.operators.history import version_history
from headcount.operators.latest import latest_per_key, latest_pair_per_key
from headcount.operators.quality import (
    bad_value_flags,
    cost_total_mismatch,
    grid_duplicate_positions,
    grid_hourly_consistency,
    parse_audit,
    split_bad_rows,
)
from headcount.operators.stats import (
    month_pivot,
    range_stats,
    share_of_total,
    spread_by_category,
    top_k,
)

__all__ = [
    "bad_value_flags",
    "conflicting_records",
    "cost_total_mismatch",
    "exact_duplicates",
    "grid_duplicate_positions",
    "grid_hourly_consistency",
    "latest_pair_per_key",
    "latest_per_key",
    "month_pivot",
    "parse_audit",
    "range_stats",
    "share_of_total",
    "split_bad_rows",
    "spread_by_category",
    "top_k",
    "version_history",
]

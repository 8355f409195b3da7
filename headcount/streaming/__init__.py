"""Structured Streaming jobs: incremental ingest, roster merge and continuously kept reports."""

from headcount.streaming.aggregates import (
    exit_counts_stream,
    hires_by_month_stream,
    pay_by_gender_stream,
    start_result_table,
)
from headcount.streaming.ingest import start_employee_ingest
from headcount.streaming.roster_merge import (
    compact_roster,
    merge_into_roster,
    read_roster,
    roster_state,
    start_roster_merge,
)
from headcount.streaming.sources import employee_stream

__all__ = [
    "compact_roster",
    "employee_stream",
    "exit_counts_stream",
    "hires_by_month_stream",
    "merge_into_roster",
    "pay_by_gender_stream",
    "read_roster",
    "roster_state",
    "start_employee_ingest",
    "start_result_table",
    "start_roster_merge",
]

"""Reading raw exports, typing them, and writing typed tables."""

from headcount.sources.locations import (
    checkpoint_root,
    dataset_slot,
    output_dir,
    scratch_dir,
    tables_root,
)
from headcount.sources.readers import (
    MissingColumnsError,
    bind_columns,
    csv_scan,
    read_employees,
    read_recruiting_costs,
    read_salary_grid,
)
from headcount.sources.typed import (
    conform,
    preview,
    type_employees,
    type_recruiting_costs,
    type_salary_grid,
)

__all__ = [
    "MissingColumnsError",
    "bind_columns",
    "checkpoint_root",
    "conform",
    "csv_scan",
    "dataset_slot",
    "output_dir",
    "preview",
    "read_employees",
    "read_recruiting_costs",
    "read_salary_grid",
    "scratch_dir",
    "tables_root",
    "type_employees",
    "type_recruiting_costs",
    "type_salary_grid",
]

"""DuckDB statements that state independently what several queries return.

Each `<query>.sql` file here reads the raw tables as views named `employees`,
`recruiting_costs` and `salary_grid` and returns that query's rows; the test suite compares
the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to SQL text, for every statement in this folder."""
    folder = resources.files(__name__)
    return {
        item.name[: -len(".sql")]: item.read_text(encoding="utf-8")
        for item in sorted(folder.iterdir(), key=lambda p: p.name)
        if item.name.endswith(".sql")
    }

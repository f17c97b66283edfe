"""DuckDB statements that state what the reports return, one file per report.

Each ``<name>.sql`` reads the tables as views named after them and computes
the same result as the Spark report of that name, written plainly from the
report's definition. Tests compare both.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map report name to its SQL text."""
    folder = resources.files(__name__)
    return {entry.name[:-4]: entry.read_text() for entry in folder.iterdir() if entry.name.endswith(".sql")}

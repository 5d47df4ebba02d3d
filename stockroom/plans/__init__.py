"""Jobs: each takes a SparkSession and the folder holding the stock tables and returns a DataFrame.

Reference SQL that states what a job returns lies in `sql/`, named for what it computes.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """Text of the reference SQL file `sql/<name>.sql`."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")

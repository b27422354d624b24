"""Reference SQL for DuckDB, one ``.sql`` file per query beside the plans.

Each file states what its query returns over the tables registered as views
under their own names (``viewers``, ``ratings``, ``films``, ...).  Tests run
them in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, for every query with a reference."""
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

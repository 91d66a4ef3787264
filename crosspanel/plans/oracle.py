"""Reference SQL of the jobs, for checking them with DuckDB.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name
returns, over the landed tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """``{job name: SQL}`` for every job with a reference SQL file."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}

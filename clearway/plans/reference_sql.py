"""Reference SQL of the queries, for testing them against another engine.

Each ``sql/<query>.sql`` file states in DuckDB SQL what one query returns,
over the input tables registered as views under their own names.  The shared
views of ``sql/common.sql`` (current lines, prepared lines, loaded tariff and
so on) are put in front of every query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
COMMON = "common"


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for query ``name``."""
    common = (SQL_DIR / f"{COMMON}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {common.strip()}\nSELECT * FROM (\n{body.strip()}\n) AS result"


def oracle_queries() -> dict[str, str]:
    """Reference SQL of every query that has a file."""
    return {p.stem: reference_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != COMMON}

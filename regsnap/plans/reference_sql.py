"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<name>.sql`` file computes one query's result from the raw
tables, registered as views under their own names; the shared parsing of
raw lines into silver rows is in ``sql/_silver.sql`` and is prepended to
every query.  Tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> full DuckDB SQL."""
    if not SQL_DIR.exists():
        return {}
    prefix = _read("_silver").strip()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        # A body either continues the shared WITH list (", name AS (...) SELECT ...")
        # or is the final SELECT.
        out[path.stem] = f"{prefix}\n{path.read_text().strip()}"
    return out

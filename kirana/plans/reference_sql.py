"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<job>.sql`` file beside this module is the body of one job's reference
query. Bodies read the raw tables as views named after them and may use the
common CTEs of ``clean_lines.sql`` (``current_rows``, ``typed``, ``checked``,
``clean``, ``sales``), which are prepended: a body is either a final
``SELECT`` or further CTEs starting with a comma. A body whose first line is
``--standalone`` is a complete query on its own; one whose first line is
``--recursive`` may define recursive CTEs. The test-suite runs every job and
its reference query over the same tables and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_PREFIX_FILE = "clean_lines.sql"


def reference_sql(name: str) -> str:
    """Complete reference query of job ``name``."""
    body = (_SQL_DIR / f"{name}.sql").read_text()
    stripped = body.lstrip()
    if stripped.startswith("--standalone"):
        return body
    prefix = (_SQL_DIR / _PREFIX_FILE).read_text()
    if stripped.startswith("--recursive"):
        prefix = prefix.replace("WITH current_rows AS", "WITH RECURSIVE current_rows AS", 1)
    return prefix + "\n" + body


def reference_queries() -> dict[str, str]:
    """All reference queries, keyed by job name."""
    return {p.stem: reference_sql(p.stem)
            for p in sorted(_SQL_DIR.glob("*.sql")) if p.name != _PREFIX_FILE}

"""Reference SQL (DuckDB dialect) for queries whose results plain SQL can state.

Each ``sql/<query>.sql`` file holds the query body; it runs after the shared
``changes_feed.sql`` prefix (and ``capture_run_ranges.sql`` for run-coverage
queries) with the feed tables registered as views under their own names.
These are independent statements of the same results, used to check the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX = "changes_feed"
RUN_RANGES = "capture_run_ranges"
USES_RUN_RANGES = {"connector_run_capture", "missed_changes_between_runs"}


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql(query: str) -> str:
    parts = [_read(PREFIX)]
    if query in USES_RUN_RANGES:
        parts.append(_read(RUN_RANGES))
    parts.append(_read(query))
    return "\n".join(parts)


def reference_queries() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in (PREFIX, RUN_RANGES))
    return {n: reference_sql(n) for n in names}

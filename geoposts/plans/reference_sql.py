"""Reference SQL (DuckDB dialect) stating what some named analyses return.

Each ``sql/<name>.sql`` file computes one analysis over views named after the
tables (``post_records``, ``post_feed``, ``sample_lines``).  Files that read
clean posts use the ``posts`` (or ``flat``) relations of ``clean_posts.sql``,
which states the load rules in SQL over a ``raw_posts`` relation: the raw
records by default, or the relation a ``<name>.raw.sql`` file defines (from
the shared ``feed_versions.sql`` relations, for instance).  The tests run
each file in DuckDB and compare it with the Spark analysis of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
_USES_CLEAN = re.compile(r"\b(posts|flat)\b")


SHARED = {"clean_posts", "feed_versions"}


def available() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED and "." not in p.stem)


def _relations(name: str) -> str:
    return "\n".join(
        line for line in (SQL_DIR / f"{name}.sql").read_text().strip().splitlines() if not line.startswith("--")
    )


def reference_sql(name: str) -> str:
    """Standalone DuckDB SQL for the analysis ``name``."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    if not _USES_CLEAN.search(body):
        return body
    raw_file = SQL_DIR / f"{name}.raw.sql"
    if raw_file.exists():
        raw = _relations("feed_versions") + ",\n" + raw_file.read_text().strip()
    else:
        raw = "raw_posts AS (SELECT * FROM post_records)"
    return f"WITH {raw},\n{_relations('clean_posts')},\nanswer AS (\n{body}\n)\nSELECT * FROM answer"

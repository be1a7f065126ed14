"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``reference_sql/<name>.sql`` file reads the delivered tables as views
named after them.  ``{{other}}`` inside a file inserts another file's query,
so shared steps (flags, thresholds, priorities) are written once.  The SQL is
a test oracle: it states the result, not how the Spark jobs compute it.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "reference_sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    """The reference query ``name`` with its includes expanded."""
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as handle:
        text = "\n".join(line for line in handle.read().splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text).strip()


def reference_queries() -> dict[str, str]:
    """Every reference query, by query name."""
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
    return {name: reference_sql(name) for name in names}

"""Reference SQL of the queries, for DuckDB over the same tables.

Each ``sql/<query>.sql`` file continues the WITH clause in
``sql/clean_profile.sql`` (header check, clean profile, KPIs, reader list,
accounts and raw profile, written independently of the Spark operators), so
a query's reference text is that prefix followed by its own file. Tests run
both engines and compare the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
BASE = "clean_profile"


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != BASE)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement of one query."""
    with open(os.path.join(SQL_DIR, f"{BASE}.sql")) as f:
        base = f.read().rstrip()
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        tail = f.read().strip()
    return f"{base}\n{tail}"

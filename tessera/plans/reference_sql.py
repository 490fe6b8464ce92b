"""DuckDB SQL that states what each named query returns.

One ``.sql`` file per query sits in the ``sql`` folder next to this module,
named after the query. The SQL reads the input tables as views under their
table names; the test suite runs it on DuckDB and compares with Spark.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}

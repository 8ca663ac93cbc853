"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each ``<job>.sql`` reads the input tables as views named after them. The tests compare the
Spark job with DuckDB running this text over the same Parquet files.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}

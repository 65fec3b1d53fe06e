"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file reads the data folder's tables as views under their own names.  The test
suite runs them next to the Spark jobs and compares the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

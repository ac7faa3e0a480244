"""End-to-end queries over a folder of landed tables.

Each query is a function of ``(spark, root)``. Next to the modules, a
``<query>.sql`` file holds an independent DuckDB statement of what the query
returns, over the tables registered as views under their names; the test
suite compares the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB reference statement of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))

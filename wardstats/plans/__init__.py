"""Runnable jobs: each takes ``(spark, location)`` and returns a DataFrame.

``location`` is the folder holding one Parquet dataset per table.  Reference SQL
for a job, where its result can be stated in SQL, lives in ``sql/<job>.sql``
and is written for DuckDB over views named like the tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

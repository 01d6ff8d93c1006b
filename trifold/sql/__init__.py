"""Reference SQL for the jobs, one file per job, in DuckDB's dialect.

Each file states what the job of the same name in :mod:`trifold.jobs`
returns, as plain joins and aggregates over views named after the tables.
The tests run both and compare; the SQL shares no algorithm with the jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

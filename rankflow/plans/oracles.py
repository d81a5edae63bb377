"""Oracle SQL for the jobs, as DuckDB queries over the input tables.

Each ``sql/<job>.sql`` file states, independently of the Spark plan, what the
job of that name returns; the tests run it against views named after the
tables and compare results.  Jobs whose output is an estimate, a fitted model
or a stream have no file here and are tested by their properties instead.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    folder = resources.files("rankflow.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    return (resources.files("rankflow.plans") / "sql" / f"{name}.sql").read_text()

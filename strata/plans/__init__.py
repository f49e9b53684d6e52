"""Jobs and reports.  ``reference_sql(name)`` returns the plain SQL that states
what a report returns, over the input tables registered under their names; the
test suite runs it in DuckDB and compares."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql"))

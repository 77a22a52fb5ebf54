"""Sales questions and jobs built from the generic operators.

Each query has, where its result can be stated in SQL, a reference statement in
``salescope/plans/sql/<name>.sql`` written for DuckDB over the same tables registered as
views under their table names.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

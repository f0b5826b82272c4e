"""Reference SQL that states, in plain DuckDB SQL over the input tables, what a job returns.

Each ``sql/<job>.sql`` file computes the same rows as the Spark job of that name, written
the obvious single-machine way (full joins, no salting, no pre-aggregation). The test
suite runs both and compares them; the files are not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when the job has none."""
    path = resources.files("quarry.plans").joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("quarry.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))

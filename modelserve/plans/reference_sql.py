"""DuckDB SQL stating the result of the jobs that plain SQL can express.

Each file in ``sql/`` is named after the job it states and reads the stored
tables as views of the same names.  The SQL is an independent statement of
each job's result, used to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("modelserve.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("modelserve.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))

"""Reference SQL (DuckDB dialect) stating what some jobs return, one ``<job>.sql`` file per job.

The statements read the input tables as views named after them; tests compare each job
with its statement.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("quarry.plans").iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return resources.files("quarry.plans").joinpath(f"{name}.sql").read_text()

"""Independent DuckDB SQL for the jobs whose result SQL can state exactly.

Each ``<job>.sql`` reads the raw tables, registered as views under their table
names, and returns what the job of the same name returns.  The test suite runs
both and compares them.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))

"""DuckDB statements stating what several jobs return, used by the tests.

Each ``<job>.sql`` file runs over views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def oracle_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def oracle_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()

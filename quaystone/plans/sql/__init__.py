"""DuckDB statements that state what some jobs return, used to test the jobs.

Each ``<job>.sql`` file is one SELECT over the raw tables registered as views
under their own names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

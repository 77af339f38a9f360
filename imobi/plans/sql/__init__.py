"""Reference SQL of the reports, one file per report, written for DuckDB
over views named after the tables (listings, listing_events).  The tests
compare each report with the result of its SQL."""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of the SQL file ``name``.sql in this folder."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))

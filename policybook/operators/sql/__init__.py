"""SQL statements that state what a query returns, over views named after the tables.

They serve as independent checks of the DataFrame jobs: the same question asked in
plain SQL of another engine must give the same rows.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Every query that has an SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))

"""DuckDB SQL that states what a query returns, one ``NAME.sql`` file per query.

The statements read the raw tables as views named ``trip_records``,
``trip_resends`` and ``weather_files`` and serve as independent checks of
the Spark jobs of the same name. A statement marked ``-- partial:`` leaves
out a column it cannot state, such as a load time.
"""

from __future__ import annotations

from importlib import resources

PARTIAL_MARK = "-- partial:"


def statements() -> dict[str, str]:
    """Every statement of this folder by query name."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def is_partial(sql: str) -> bool:
    return PARTIAL_MARK in sql


def oracle_queries() -> dict[str, str]:
    """Statements that give every column of their query's result."""
    return {name: sql for name, sql in statements().items() if not is_partial(sql)}

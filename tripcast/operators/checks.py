"""Data checks run before a load.

Each check is a cheap action: column checks read only the schema, emptiness
reads a single row, and key checks push ``IS NULL`` filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """A check failed; the message says which one and why."""


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Required names absent from the frame (exact, case-sensitive)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_required_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail, naming them, when required columns are missing."""
    missing = missing_columns(df, required)
    if missing:
        raise DataCheckError(f"missing required columns: {', '.join(missing)}")


def check_not_empty(df: DataFrame, what: str = "input") -> None:
    """Fail when the frame has no rows."""
    if df.isEmpty():
        raise DataCheckError(f"{what} is empty")


def null_key_rows(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Rows with a NULL in any key column."""
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else cond | c
    return df.filter(cond)


def check_key_not_null(df: DataFrame, keys: Iterable[str], what: str = "input") -> None:
    """Fail when any row has a NULL key column."""
    keys = list(keys)
    if not null_key_rows(df.select(*keys), keys).isEmpty():
        raise DataCheckError(f"{what} has rows with a NULL key ({', '.join(keys)})")


def primary_key_violations(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keys that occur more than once or contain a NULL, with their row counts."""
    keys = list(keys)
    any_null = None
    for k in keys:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.filter((F.col("row_count") > 1) | any_null)


def check_primary_key(df: DataFrame, keys: Iterable[str], what: str = "input") -> None:
    """Fail when keys repeat or contain a NULL."""
    if not primary_key_violations(df, keys).isEmpty():
        raise DataCheckError(f"{what} violates its key ({', '.join(keys)})")


def check_max_length(df: DataFrame, limits: dict[str, int], what: str = "input") -> None:
    """Fail when a string column holds a value longer than its limit."""
    cond = None
    for c, n in limits.items():
        x = F.length(F.col(c)) > n
        cond = x if cond is None else cond | x
    if cond is not None and not df.filter(cond).isEmpty():
        raise DataCheckError(f"{what} has values longer than allowed: {limits}")


def observe_rows(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """Count rows as they flow through the next action instead of rescanning."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def observed_rows(obs: Observation) -> int:
    """The row count gathered by :func:`observe_rows` after its action ran."""
    return int(obs.get.get("rows", 0))

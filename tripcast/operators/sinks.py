"""Sinks outside the Parquet warehouse: a JDBC database and published views.

A JDBC append is committed per partition, so it is not all-or-nothing; the
number of partitions sets the number of concurrent database connections.
Connection settings come from the caller, never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_writers(df: DataFrame, writers: int) -> DataFrame:
    """Spread rows evenly over ``writers`` tasks, one connection each."""
    return df.repartition(writers)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    mode: str = "append",
    writers: int = 8,
    batch_size: int = 10_000,
    truncate: bool = True,
) -> None:
    """Write to a database table over JDBC.

    ``mode="overwrite"`` with ``truncate`` empties the table and keeps its
    definition (keys, types) instead of dropping and recreating it.
    """
    opts = dict(properties)
    opts.setdefault("batchsize", str(batch_size))
    if mode == "overwrite" and truncate:
        opts["truncate"] = "true"
    spread_for_writers(df, writers).write.jdbc(url, table, mode=mode, properties=opts)


def publish_view(df: DataFrame, name: str) -> None:
    """Publish a frame under a name for SQL (a pass-through staging view)."""
    df.createOrReplaceTempView(name)

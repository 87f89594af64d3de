"""Exact quantiles per group.

Equal values are counted first, so a group that holds a large share of the rows
comes down to its different values before anything is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int], size: str) -> DataFrame:
    """Per group the number of rows, as ``size``, and for each name in ``percents`` the smallest
    value with at least that share of the group's values at or below it.

    ``value`` has no NULLs; a NULL in ``keys`` is a group like others.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__rows"))
    group = Window.partitionBy(*keys)
    placed = counted.withColumn("__upto", F.sum("__rows").over(group.orderBy(value))).withColumn("__all", F.sum("__rows").over(group))
    reached = lambda percent: F.min(F.when(100 * F.col("__upto") >= percent * F.col("__all"), F.col(value)))
    return placed.groupBy(*keys).agg(F.sum("__rows").alias(size), *(reached(p).alias(name) for name, p in percents.items()))

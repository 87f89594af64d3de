"""Top-k and share helpers over small aggregated results.

They run after an aggregation whose groups come from a bounded domain
(zones, hours of the day, bands), so the single-partition window used for
positions and totals only ever sees a few hundred rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based gapless position."""
    first = df.orderBy(*order).limit(k)
    return first.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_share(df: DataFrame, count_col: str, share_col: str = "share", total: Column | None = None) -> DataFrame:
    """Add ``count / total``; the total defaults to the sum of counts over all groups."""
    denominator = total if total is not None else F.sum(count_col).over(Window.partitionBy())
    return df.withColumn(share_col, F.col(count_col).cast("double") / denominator.cast("double"))

"""Keep one row per key, chosen by a fixed survivor rule.

The survivor is the row that is largest in the order columns taken in turn,
with NULL lowest and NaN highest; any further columns break the remaining
ties, so the survivor never depends on input order.

It is computed as ``max(struct(order..., rest...))`` per key. That is an
aggregate, so Spark combines rows map-side before the shuffle: a key holding
a large share of the rows collapses to one row per input partition instead of
landing whole in one task, as a window over the key would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BEST = "__best"


def keep_best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the largest by ``order``; returns keys, order and carry columns."""
    fields = list(dict.fromkeys([*order, *carry]))
    fields = [f for f in fields if f not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(f) for f in fields])).alias(_BEST))
    return best.select(*keys, *[F.col(f"{_BEST}.{f}").alias(f) for f in fields])


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Rows with every column equal (NULL equal to NULL, NaN to NaN) kept once."""
    return df.dropDuplicates()

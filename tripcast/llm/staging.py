"""Intermediate tables in the shared folder, and row places within large groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.session import new_run_dir


def fresh_dir(spark, job: str) -> str:
    """A new folder under the shared folder; Spark removes it when the session's JVM ends."""
    path = new_run_dir(spark, job)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(target)
    return path


def in_small_batches(df: DataFrame, rows: int = 1000) -> DataFrame:
    """Let the session hand Python at most ``rows`` rows, and 4 MB or the last row beyond, at a time; returns ``df``.

    Texts can be long, and tables sorted by size have their longest ones together.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(setting)) <= rows:
        conf.set(setting, str(rows))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    return df


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Later steps then read one fixed result: nothing upstream runs twice, and a
    lost executor costs a re-read instead of a re-computation.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def summed(df: DataFrame, shape: tuple[int, ...], measure: Callable[[pd.DataFrame], np.ndarray], rows_at_once: int = 256) -> np.ndarray:
    """The sum of ``measure`` (an array of ``shape``) over all rows of ``df``, taken a few rows at a time.

    Each partition adds up its own rows; Spark adds up the partitions, cell by
    cell, so only one array reaches the driver.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for rows in batches:
            for i in range(0, len(rows), rows_at_once):
                total += measure(rows.iloc[i : i + rows_at_once])
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "value": total.ravel()[cells]})

    found = in_small_batches(df).mapInPandas(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(shape)
    total.ravel()[found["cell"].to_numpy(int)] = found["value"]
    return total


def first_by_hash(df: DataFrame, label: str, number: int) -> DataFrame:
    """The ``number`` rows of each ``label`` value that come first by a hash of ``doc_id``.

    A label's count tells below which hash they lie, so few other rows meet in
    the task that puts them in order, however many rows and partitions there are.
    """
    place = F.xxhash64("doc_id")
    ample = number + 6 * number**0.5 + 20
    counts = df.groupBy(F.col(label).alias("of_label")).agg((F.least(F.lit(1.0), ample / F.count("*")) * 2.0**64 - 2.0**63).alias("most"))
    near = df.join(counts, F.col(label) == F.col("of_label")).where(place <= F.col("most"))
    order = Window.partitionBy(label).orderBy(place, "doc_id")
    return near.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= number).select(*df.columns)


def with_places(df: DataFrame, group: str, order: Sequence[str], place: str = "place") -> DataFrame:
    """Add each row's place (long, from 0) within its ``group`` value, in the order of ``order``.

    Rows are sorted across all partitions by range, so a group that holds most
    of the table is spread over many tasks; a window would put it in one. The
    place is the row's global place less that of its group's first row. Only
    one row per partition meets in a single task. Rows equal in ``group`` and
    ``order`` get different places in an arbitrary but fixed order.
    """
    row_bits = (1 << 33) - 1
    keys = [f"by{i}" for i in range(len(order))]
    lined = staged(
        df.select(F.struct("*").alias("row"), F.col(group).alias("group"), *(F.col(c).alias(k) for c, k in zip(order, keys)))
        .repartitionByRange("group", *keys)
        .sortWithinPartitions("group", *keys)
        .select("row", "group", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit(row_bits)).alias("line")),
        "places",
    )
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lined.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    starts = (
        lined.groupBy("part", "group").agg(F.min("line").alias("line")).join(F.broadcast(parts), "part")
        .groupBy(F.col("group").alias("of_group")).agg(F.min(F.col("before") + F.col("line")).alias("start"))
    )
    return (
        lined.join(F.broadcast(parts), "part")
        .join(F.broadcast(starts), F.col("group").eqNullSafe(F.col("of_group")))  # else every row is shuffled by its group
        .select("row.*", (F.col("before") + F.col("line") - F.col("start")).alias(place))
    )

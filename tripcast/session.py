"""Session settings shared by every job.

Trip times are wall-clock times without a zone and weather times are epoch
seconds; both are interpreted in UTC, so the jobs pin the session time zone.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app_name: str = "tripcast", master: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Interpret every timestamp in UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster this must be set (``spark.checkpoint.dir``) to storage that
    every executor reaches. In local mode an unset folder is replaced by a
    fresh temporary one, which is also registered as the checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running the jobs"
        )
    folder = tempfile.mkdtemp(prefix="tripcast-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/tripcast/{job}-{uuid.uuid4().hex[:12]}"


# Bytes of shuffle data per task the partition count aims at, and how much
# larger rows are in a shuffle than in compressed Parquet.
TARGET_SHUFFLE_PARTITION_BYTES = 256 * 1024 * 1024
PARQUET_EXPANSION = 3


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total size of the files under ``paths``, from the file system's metadata."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    return int(total)


def size_shuffles(spark: SparkSession, paths: list[str], target_bytes: int = TARGET_SHUFFLE_PARTITION_BYTES) -> int:
    """Raise the shuffle partition count so a shuffle of the inputs fits tasks of ``target_bytes``.

    Adaptive execution merges partitions that turn out small, but it does not
    split ordinary ones, so the starting count must cover the largest shuffle.
    The count is only ever raised. Returns the count in effect.
    """
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = math.ceil(input_bytes(spark, paths) * PARQUET_EXPANSION / target_bytes)
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
        return wanted
    return current

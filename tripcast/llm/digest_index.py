"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.staging import fresh_dir, staged

SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: str = "text"):
    """SHA-256 of the text without white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, "").cast("binary"), 256))


class DigestIndex:
    """A table of the digests seen so far, bucketed and sorted by digest.

    Its folder outlives the session: opening it again goes on with what it
    holds, in the number of buckets that it was made with. Joins with it shuffle
    only the new side, as long as the session has no more shuffle partitions
    than buckets.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.name = f"text_digests_{uuid.uuid4().hex[:12]}"
        path = path or fresh_dir(spark, "digests")
        self.buckets = self.stored_buckets(path, buckets)
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT, keep_line BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )

    def stored_buckets(self, path: str, asked: int | None) -> int:
        """The bucket count noted in the index's folder; a new index notes the one asked for, or the session's."""
        path_of = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path_of(path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        noted = [int(name.removeprefix("_buckets_")) for name in names if name.startswith("_buckets_")]
        if noted and asked not in (None, noted[0]):
            raise ValueError(f"the index has {noted[0]} buckets, not {asked}")
        if not noted:
            noted = [asked or int(self.spark.conf.get("spark.sql.shuffle.partitions"))]
            files.create(path_of(folder, f"_buckets_{noted[0]}")).close()
        return noted[0]

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, entries: DataFrame) -> None:
        entries.select("digest", "keep_id", "keep_line", "batch").repartition(self.buckets, "digest").write.insertInto(self.name)


def find_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Find the copies among ``docs`` (``doc_id``, ``text``) and what the index knows, and add the new texts to it.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``
    (rows of this batch with that text), ``kept`` and ``text_sha256``. Of equal
    new texts, the row with the most characters in its original text stays, then
    the one with the smallest id; a null id comes last, and one of wholly equal
    rows stays. If the index has the text already, none stays and ``keep_id`` is
    the one kept earlier. Null texts are empty ones. Other columns aren't read.

    A batch with a name can be run again after a failure: what it had added
    itself doesn't count as known, so it gives the same rows.

    Texts are read once. Copies are combined by digest before the shuffle, new
    digests come from a sort-merge anti-join, and adaptive execution splits a
    text that very many rows share when rows learn their group.
    """
    seen = staged(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("size"), F.monotonically_increasing_id().alias("line"),
        ),
        "digests-seen",
    )
    best = F.min(F.struct(-F.col("size"), F.col("doc_id").isNull(), F.col("doc_id").alias("doc_id"), F.col("line").alias("line")))
    groups = seen.groupBy("digest").agg(F.count("*").alias("group_size"), best.alias("best"))
    own = batch or uuid.uuid4().hex
    older = index.table().where(F.col("batch") != own)
    first = groups.hint("merge").join(older, "digest", "left_anti").select("digest", "group_size", F.col("best.doc_id").alias("keep_id"), F.col("best.line").alias("keep_line"))
    new = staged(first, "digests-new")
    missing = new.hint("merge").join(index.table(), "digest", "left_anti") if batch else new
    index.append(missing.withColumn("batch", F.lit(own)))
    # Written first, so that the last join has plain shuffles on both sides, which can be split.
    known = seen.groupBy("digest").agg(F.count("*").alias("group_size")).join(older.select("digest", "keep_id"), "digest")
    resolved = staged(new.unionByName(known.withColumn("keep_line", F.lit(None).cast("long"))), "digests-known")
    return seen.join(resolved, "digest").select(
        "doc_id", "keep_id", "group_size", F.coalesce(F.col("line") == F.col("keep_line"), F.lit(False)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns.

    Id and digest together are one key that is never null, so texts are shuffled
    once, both to find the rows that stay and to keep one of wholly equal rows.
    """
    key = lambda doc, digest: F.concat(F.unhex(digest), F.coalesce(F.col(doc).cast("long").cast("string"), F.lit("")).cast("binary"))
    kept = find_copies(docs, index, batch).where("kept").select(key("doc_id", "text_sha256").alias("key"))
    rows = docs.select(F.struct("*").alias("doc"), key("doc_id", F.hex(text_digest())).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")

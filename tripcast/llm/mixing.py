"""Mix documents of several sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripcast.llm.staging import with_places

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``, ``rate``.

    ``sizes`` has one row per source. Sources in code-point order, null last,
    take ``weights`` in turn and share ``budget`` times all words by weight. No
    target exceeds ``most`` times its source; what a full source cannot take is
    shared by weight among the others, until none is above its limit. Sorted by
    limit per weight, the full sources come first, so one pass over running
    sums finds the level at which the rest share.
    """
    everywhere = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("turn") % len(weights) + 1).cast("int"))
    filled = Window.orderBy("limit_per_weight", "turn").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("limit").over(filled), F.lit(0.0))) / (
        F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    )
    return (
        sizes.withColumn("turn", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("limit_per_weight", F.col("limit") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everywhere) * F.lit(float(budget)))
        .withColumn("level", level)
        .withColumn("full", F.col("level") >= F.col("limit_per_weight"))
        .withColumn("shared", F.max(F.when(~F.col("full"), F.col("level"))).over(everywhere))
        .withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(F.col("shared") * F.col("weight")))
        .select("source", "source_size", "target", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("rate"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    most: float = 2.0,
    keep: Sequence[str] = ("doc_id",),
    seed: int = 17,
) -> DataFrame:
    """Say how often the mix takes each document; built-in expressions only.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Returns one row per row
    of ``docs``: ``doc`` (a struct of the columns ``keep``), ``size`` (words of
    the text), ``source_size``, ``target`` (words wanted from its source) and
    ``copies``. Each document of a source is expected target/source_size times.
    Documents stand in order of size and id; with the expected copies summed
    along that order and one random offset per source, a document is taken once
    for each whole number that its step crosses. As neighbours have like sizes,
    a source's words miss their target by less than its longest document.

    A null text has no words. Null sources are one source. Repeated rows are
    documents of their own, ties in size go by id, and an empty table gives no
    rows. Other columns, whatever their names, stay inside ``doc``.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*keep).alias("doc"), words.alias("size"), "source", "doc_id")
    placed = with_places(rows, "source", ["size", "doc_id"])
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, most)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    targets = targets.withColumn("offset", offset).withColumnRenamed("source", "of_source")
    upto = lambda place: F.floor(place * F.col("rate") + F.col("offset"))
    return placed.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc", "size", "source_size", "target", (upto(F.col("place") + 1) - upto(F.col("place"))).cast("long").alias("copies")
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as ``mix_sources`` takes it, with the columns of ``docs``."""
    taken = mix_sources(docs, keep=docs.columns, **settings)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")

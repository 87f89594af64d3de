"""The stages of the corpus pipeline, in order, over a small table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import documents


def test_unlabelled_documents_stay(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == docs.count() - 3  # the texts without a letter


def test_stages_hand_on_documents(spark):
    docs = table = documents(spark)
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == table.columns
        counts.append(docs.count())
    assert counts[0] == table.count() - 3  # the texts without a letter
    assert counts[1] < counts[0] and counts[2] <= counts[1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in docs.collect()}


def test_columns_named_like_the_stages_own_are_handed_on(spark):
    own = {"score": 42.0, "lang_pred": "x", "rejected": True, "size": 7, "copies": 9, "digest": "d", "place": 3, "print": 5, "key": "k"}
    table = documents(spark, 40).drop("size", "doc").select("*", *(F.lit(v).alias(c) for c, v in own.items()))
    docs = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert docs.columns == table.columns and docs.count() > 0
    assert docs.select(*own).distinct().collect() == [tuple(own.values())]


def test_stages_take_an_empty_table(spark):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0


def test_mixing_joins_no_documents_by_source(spark):
    """Few sources hold all texts, so dealing texts out by source fills a few tasks' memory."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mixed = corpus_pipeline.mix(spark, documents(spark), "")
        plan = mixed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan

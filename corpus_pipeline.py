"""Prepare a training corpus from a table of documents.

Texts without a known language go, then exact and near copies; sources are
mixed to their target weights, and the mix is packed into sequences. Each stage
is written to the shared folder and read back by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.digest_index import DigestIndex, without_copies
from tripcast.llm.language import fit_languages, identify_languages
from tripcast.llm.mixing import mixed_documents
from tripcast.llm.packing import pack
from tripcast.llm.simhash import without_near_copies
from tripcast.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the language model, learnt from the labelled ones, rejects."""
    rows = docs.select("text", F.struct("*").alias("doc"))  # columns named like the model's own stay as they are
    return identify_languages(rows, fit_languages(docs)).where("NOT rejected").select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the texts that are equal but for white space."""
    return without_copies(docs, DigestIndex(spark))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link at four bits or fewer."""
    return without_near_copies(docs, words=4, distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the mix's tokens into sequences of 1,024."""
    return pack(docs)


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

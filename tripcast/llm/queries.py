"""The operators applied to whole tables: each function takes a session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.llm.alignment import align_tokens
from tripcast.llm.collocations import collocations
from tripcast.llm.digest_index import DigestIndex, find_copies
from tripcast.llm.language import fit_languages, identify_languages
from tripcast.llm.licences import scan_licences
from tripcast.llm.mixing import mix_sources
from tripcast.llm.packing import pack
from tripcast.llm.quality import BASE, MEASURES, STANDARD, fails, ledger
from tripcast.llm.repeats import remove_repeats
from tripcast.llm.simhash import near_copies
from tripcast.llm.toxicity import fit_toxicity, score_toxicity
from tripcast.llm.vector_search import top_matches
from tripcast.llm.warc import archive_round_trip


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int):
    """A stable part number of each document, for holding some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a training mix takes, its sources weighing 3, 1 and 2 in turn."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return scan_licences(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return top_matches(table(spark, folder, "embeddings"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, tokenised, in training sequences of 1,024 tokens."""
    return pack(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from three quarters of them; the rest is held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", (fold(4) == 2).alias("held_out"))
    model = fit_languages(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, equal payloads stored once."""
    return archive_round_trip(table(spark, folder, "pages")).drop("url")


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that are equal but for white space, and which one stays."""
    return find_copies(table(spark, folder, "documents"), DigestIndex(spark))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", (fold(5) == 0).alias("held_out"))
    labels = table(spark, folder, "labels").where(fold(5) != 0)
    model = fit_toxicity(docs.where("NOT held_out"), labels)
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 400-byte strings that occur elsewhere too."""
    return remove_repeats(table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint over four-word shingles and its group within four bits."""
    return near_copies(table(spark, folder, "documents"), words=4, distance=4)


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in each document, and how common its links are in all of them."""
    return align_tokens(table(spark, folder, "documents"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measurements and whether the standard policy keeps it."""
    marked = ledger(table(spark, folder, "documents"))
    return marked.select("doc_id", *MEASURES, "failures", fails(BASE).alias("base_failed"), (~fails(STANDARD)).alias("kept"))


def fixed_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(table(spark, folder, "documents"))

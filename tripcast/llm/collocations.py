"""Find fixed phrases in a corpus from a weighted graph of its longest word sequences."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.staging import in_small_batches, staged, with_places

# A-Z in lower case, a line feed for what ends a piece, and spaces for tabs.
MARKS = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b | 32 if 65 <= b <= 90 else b for b in range(256))
SCORE_SCALE = 1_000_000
BUCKET_BYTES = 1 << 23  # of text, whose word sequences are added up together


def first_words(phrase: Column, number: Column) -> Column:
    return F.call_function("substring_index", phrase, F.lit(" "), number.cast("int"))


def last_words(phrase: Column, number: Column) -> Column:
    return first_words(phrase, -number)


def word_count(phrase: Column) -> Column:
    return F.length(phrase) - F.length(F.translate(phrase, " ", "")) + 1


def word_marks(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order, a line feed after each piece; empty strings may stand between them."""
    return (text or b"").translate(MARKS).replace(b"\n", b" \n ").split(b" ") + [b"\n"]


def packed(rows: pa.Table) -> bytes:
    """The rows as a compressed Arrow stream."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(rows)
    return out.getvalue().to_pybytes()


def numbered(grams: pa.Table) -> pa.Table:
    """The rows with each column but ``count`` as numbers into its different values."""
    return pa.table({name: column if name == "count" else column.dictionary_encode() for name, column in zip(grams.column_names, grams.columns)})


def gram_counts(docs: DataFrame, longest: int, buckets: int, words_at_once: int = 1 << 20) -> DataFrame:
    """Count every sequence of ``longest`` words within a piece, and the shorter ones that end a piece.

    Exactly one sequence starts at each word, so nothing else of the texts is
    needed for the counts of shorter phrases. Each task numbers the words it
    meets and adds up equal sequences, ``words_at_once`` words at a time.
    Returns ``bucket`` and ``grams``, packed rows of ``lang``, a column for each
    word (null behind a piece's end) and ``count``; sequences that differ in
    no more than their last word share a bucket.
    """
    places = [f"w{k}" for k in range(longest)]

    def counted(langs: dict[str, int], words: dict[bytes, int], ids: list[np.ndarray], of: list[int]) -> pa.RecordBatch:
        lang = np.repeat(np.array(of, np.int32), [len(i) for i in ids])
        marks = np.concatenate([*ids, np.zeros(longest, np.int32)])
        going, columns = True, {}
        for k, place in enumerate(places):
            going = going & (marks[k : k + len(lang)] > 0)
            columns[place] = np.where(going, marks[k : k + len(lang)], 0)
        starts = columns["w0"] > 0
        grams = pa.table({"lang": lang[starts]} | {place: column[starts] for place, column in columns.items()})
        grams = grams.group_by(grams.column_names, use_threads=False).aggregate([([], "count_all")])
        spelt = [b"", *list(words)[2:]]
        hashes, bucket = np.array([crc32(word) for word in spelt], np.uint64), np.zeros(len(grams), np.uint64)
        for place in places[:-1]:
            bucket = bucket * np.uint64(1_000_003) + hashes[grams[place].to_numpy()]
        bucket = (bucket % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((grams["w0"].to_numpy(), bucket))  # equal words side by side pack well
        grams, names = grams.take(order), pa.array([None, *spelt[1:]], pa.large_binary())
        ends, found = np.searchsorted(bucket[order], np.arange(buckets + 1)), []
        for start, end in zip(ends, ends[1:]):
            part = grams.slice(start, end - start)
            texts = {"lang": pa.array(list(langs)).take(part["lang"])} | {place: names.take(part[place]) for place in places}
            found.append(packed(pa.table(texts | {"count": part["count_all"]})))
        return pa.record_batch({"bucket": np.arange(buckets), "grams": pa.array(found, pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def fresh() -> tuple:
            words = defaultdict(lambda: len(words) - 1, {b"": -1, b"\n": 0})
            return {}, words, [], []

        (langs, words, ids, of), size = fresh(), 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                marks = word_marks(text.as_py())
                marks = np.fromiter(map(words.__getitem__, marks), np.int32, len(marks))
                ids.append(marks[marks >= 0])
                of.append(langs.setdefault(lang, len(langs)))
                size += len(ids[-1])
                if size >= words_at_once:
                    yield counted(langs, words, ids, of)
                    (langs, words, ids, of), size = fresh(), 0
        if ids:
            yield counted(langs, words, ids, of)

    texts = docs.select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return in_small_batches(texts).mapInArrow(count, "bucket long, grams binary")


def added_up(blocks: pa.ChunkedArray, longest: int, least: int) -> pa.Table:
    """The counts of a bucket's phrases of each length, from its packed rows.

    Each different word is held once and sequences are numbers, so a bucket
    takes a fraction of the memory that its words would.
    """
    places = [f"w{k}" for k in range(longest)]
    rows = pa.concat_tables(numbered(pa.ipc.open_stream(block.as_buffer()).read_all()) for block in blocks)
    if not len(rows):
        return pa.table({"lang": pa.array([], pa.string()), "phrase": pa.array([], pa.binary()), "count": pa.array([], pa.int64())})
    rows = rows.unify_dictionaries()
    columns = {key: rows[key].combine_chunks() for key in ("lang", *places)}
    names = {key: column.dictionary for key, column in columns.items()}
    rows = pa.table({key: column.indices for key, column in columns.items()} | {"count": rows["count"]})
    found = []
    for n in range(longest, 0, -1):
        keys = ["lang", *places[:n]]
        rows = rows.select([*keys, "count"]).group_by(keys, use_threads=False).aggregate([("count", "sum")]).rename_columns([*keys, "count"])
        whole = pc.is_valid(rows[places[n - 1]])
        if n > 1 and n >= longest - 1:  # no other bucket adds to these
            whole = pc.and_(whole, pc.greater_equal(rows["count"], least))
        part = rows.filter(whole)
        words = {key: names[key].take(part[key].combine_chunks()) for key in keys}
        phrase = pc.binary_join_element_wise(*(words[place] for place in places[:n]), pa.scalar(b" ", pa.large_binary()))
        found.append(pa.table({"lang": words["lang"], "phrase": phrase.cast(pa.binary()), "count": part["count"]}))
    return pa.concat_tables(found)


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """The counts of all words, and of all phrases up to ``longest`` words that occur ``least`` times or more.

    The longest sequences are edges between the phrases that they begin and end
    with. What flows through such a node is its count: the edges that leave it
    and the pieces that end there. The same holds for each shorter length.
    The edges that leave a node share a bucket, so both are added up there; only
    frequent phrases and the shares of shorter ones are dealt out again.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def counted(blocks: pa.Table) -> pa.Table:
        return added_up(blocks["grams"], longest, least)

    grams = gram_counts(docs, longest, 1 + size // BUCKET_BYTES)
    found = grams.groupBy("bucket").applyInArrow(counted, "lang string, phrase binary, count long")
    counts = found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("count").alias("count")).withColumn("words", word_count(F.col("phrase")))
    return staged(counts.where((F.col("count") >= least) | (F.col("words") == 1)), "phrase-counts")


def passage_lengths(edges: DataFrame, longest: int) -> DataFrame:
    """How many words the unbranched path through each edge (``lang``, ``phrase``) joins.

    Two edges belong to one path if the node between them has no other edge.
    Each edge points to the one before it; pointers are doubled until all
    reach their path's first edge, so a path of n edges takes log n rounds.
    What never does lies on a ring, and its edges stay single.
    """
    inner = F.lit(longest - 1)
    sides = edges.select("lang", F.explode(F.array(
        F.struct(last_words(F.col("phrase"), inner).alias("node"), F.col("phrase").alias("before"), F.lit(None).cast("string").alias("after")),
        F.struct(first_words(F.col("phrase"), inner).alias("node"), F.lit(None).cast("string").alias("before"), F.col("phrase").alias("after")),
    )).alias("side")).select("lang", "side.*")
    through = sides.groupBy("lang", "node").agg(F.count("before").alias("into"), F.count("after").alias("out"), F.max("before").alias("first"), F.max("after").alias("phrase"))
    path = staged(
        through.where("into = 1 AND out = 1 AND first != phrase").select("lang", "phrase", "first", F.lit(1).cast("long").alias("steps")), "paths"
    )
    left, before = path.count(), -1
    while left != before:
        ahead = path.select("lang", F.col("phrase").alias("first"), F.col("first").alias("further"), F.col("steps").alias("more"))
        path = staged(
            path.join(ahead, ["lang", "first"], "left").select(
                "lang", "phrase", F.coalesce("further", "first").alias("first"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")
            ),
            "paths",
        )
        starts = path.select("lang", F.col("phrase").alias("first")).distinct()
        left, before = path.join(starts, ["lang", "first"], "left_semi").count(), left
    ended = path.join(starts, ["lang", "first"], "left_anti")
    length = ended.groupBy("lang", "first").agg((F.max("steps") + longest).alias("passage_words"))
    firsts = length.select("lang", F.col("first").alias("phrase"), "passage_words")
    return ended.join(length, ["lang", "first"]).select("lang", "phrase", "passage_words").unionByName(firsts)


def cut_scores(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The weakest cut of each phrase: how much more often its parts meet than their own counts explain.

    Whole numbers of up to 38 digits keep the scores exact for counts below 10^16.
    """
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumn("left_part", first_words(F.col("phrase"), F.col("k"))).withColumn("right_part", last_words(F.col("phrase"), F.col("words") - F.col("k")))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("count").alias(count))
    scored = cuts.join(part("left_part", "l"), ["lang", "left_part"]).join(part("right_part", "r"), ["lang", "right_part"])
    wide = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
    score = F.expr(f"CAST(CAST(count AS DECIMAL(16, 0)) * CAST(count AS DECIMAL(16, 0)) * {SCORE_SCALE} AS DECIMAL(38, 0)) DIV ({wide('l')} * {wide('r')})")
    return scored.withColumn("score", score).groupBy("lang", "phrase", "words", "count").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, share: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` fixed phrases of each language, of 2 to ``longest`` words that occur ``least`` times or more.

    ``docs`` has ``text`` and ``lang``. Texts are cut into pieces at punctuation and
    line ends, and phrases lie within a piece. A phrase's score is a million
    times its count squared over the product of its two parts' counts, rounded
    down, at the cut where that is lowest. A phrase goes if a longer one that
    holds it has ``share`` percent of its count. Returns ``lang`` (``und`` for
    null), ``rank``, ``phrase``, ``a`` (its count), ``l`` and ``r`` (its parts'), ``n``
    (all words of the language), ``score`` and ``passage_words``, the length of the
    unbranched path of frequent phrases that it lies in. Null and empty texts
    have no words; repeated rows count each; ties go to the more frequent phrase,
    then to the smaller text; an empty table gives no rows; other columns aren't read.
    """
    counts = phrase_counts(docs, longest, least)
    frequent = counts.where(F.col("count") >= least)
    phrases = frequent.where("words > 1")
    passages = passage_lengths(phrases.where(F.col("words") == longest), longest)
    phrases = staged(phrases.join(passages, ["lang", "phrase"], "left").withColumn("passage_words", F.coalesce("passage_words", F.col("words").cast("long"))), "phrases")
    # A longer phrase is never more frequent than one within it, so those with one word more decide.
    inner = F.col("words") - 1
    within = phrases.where("words > 2").select(
        "lang", F.explode(F.array(first_words(F.col("phrase"), inner), last_words(F.col("phrase"), inner))).alias("phrase"), "count", "passage_words"
    ).groupBy("lang", "phrase").agg(F.max("count").alias("longer"), F.max("passage_words").alias("longer_words"))
    kept = cut_scores(phrases.drop("passage_words"), frequent).join(phrases.select("lang", "phrase", "passage_words"), ["lang", "phrase"])
    kept = kept.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("count"), F.lit(True)))
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("count").alias("n"))
    found = kept.join(totals, "lang").select(
        "lang", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score", F.greatest("passage_words", "longer_words").alias("passage_words"),
        (-F.col("cut.score")).alias("by_score"), (-F.col("count")).alias("by_count"),
    )
    ranked = with_places(found, "lang", ["by_score", "by_count", "phrase"]).where(F.col("place") < top)
    return ranked.select("lang", (F.col("place") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage_words")

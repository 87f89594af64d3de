"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.staging import in_small_batches, staged, with_places

# The split rule of byte-level BPE vocabularies of this family.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DOUBLE_SPACE = re.compile(r"\s\s")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_of_character() -> dict[str, int]:
    """The byte that each character stands for in the vocabulary files of byte-level tokenizers."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokens(dict):
    """Token ids, as little-endian 32-bit bytes, of a space and the characters up to the next space.

    The split rule never joins characters across a single space, so a text's
    ids are those of its stretches between spaces, and frequent stretches are
    encoded once. The vocabulary is the given file's. Its added tokens are found
    in a text first, get their own id, and part what is around them.
    """

    MOST = 200_000  # remembered stretches, the first ones met; frequent ones are soon among them

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        vocabulary = content["model"]["vocab"]
        self.added = {t["content"]: struct.pack("<I", t["id"]) for t in content["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.parts = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})").split
        byte = byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token) and token not in self.added}
        self.encode = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def plain(self, text: str) -> bytes:
        ids = self.encode(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, stretch: str) -> bytes:
        ids = self.plain(" " + stretch)
        if len(self) < self.MOST:
            self[stretch] = ids
        return ids

    def ids(self, text: str) -> bytes:
        return b"".join([self.added[part] if i % 2 else self.ordinary(part) for i, part in enumerate(self.parts(text))])

    def ordinary(self, text: str) -> bytes:
        if DOUBLE_SPACE.search(text):
            return self.plain(text)
        first, *rest = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, rest))


@functools.cache
def tokens(path: str) -> Tokens:
    return Tokens(path)


def token_pieces(docs: DataFrame, path: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Tokenise every document, end it with the id ``end`` and cut it where it exceeds ``capacity``.

    Only longer documents are cut; their first piece takes the remainder, so
    the others fill a sequence each.
    """
    last = struct.pack("<I", end)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens(path).ids
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + last
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc, i, a, b - a, zlib.crc32(memoryview(ids)[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences of ``capacity``.

    Pieces above a third of the capacity come first: at most two of them fit a
    sequence, so each of the longest takes the longest partner that fits. The
    shorter ones, longest first, go where the least room is left. Sequences
    filled alike are handled as one run, so the work depends on the number of
    different lengths only, at most ``capacity``.

    Returns runs (length, first, count, sequence, each, offset): the pieces of
    that length from number ``first`` on fill sequences from ``sequence`` on,
    ``each`` in one, from ``offset`` on.
    """
    runs, made = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: (first sequence, number of them)
    used: dict[int, int] = defaultdict(int)
    left = dict(counts)

    def put(length: int, number: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, used[length], number, sequence, each, offset))
        used[length] += number
        left[length] -= number

    large = sorted((n for n in counts if 3 * n > capacity), reverse=True)
    for a in large:
        while left[a]:
            b = next((b for b in large if b <= min(a, capacity - a) and left[b] > (a == b)), None)
            number = left[a] if b is None else left[a] // 2 if a == b else min(left[a], left[b])
            put(a, number, made, 1, 0)
            if b:
                put(b, number, made, 1, a)
            room[capacity - a - (b or 0)].append((made, number))
            made += number
    for a in sorted((n for n in counts if 3 * n <= capacity), reverse=True):
        while left[a]:
            gap = next((g for g in range(a, capacity + 1) if room[g]), None)
            if gap is None:
                gap, new = capacity, -(-left[a] // (capacity // a))
                room[gap].append((made, new))
                made += new
            sequence, number = room[gap].pop()
            each = min(gap // a, left[a])
            full = min(number, left[a] // each)
            put(a, full * each, sequence, each, capacity - gap)
            room[gap - each * a].append((sequence, full))
            if number > full:
                room[gap].append((sequence + full, number - full))
    return runs


def pack(docs: DataFrame, path: str | None = None, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best fit finds.

    ``docs`` has ``doc_id`` and ``text``. Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` (tokens of its document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id``
    and ``offset`` (its place in the sequence, without gaps from 0).

    Only the number of pieces of each length, at most ``capacity`` rows, comes
    to the driver, where the plan is made; pieces then find their sequence by
    their place among those of equal length. A null text is empty and gives one
    piece with the end token. Repeated rows are packed once each. An empty table
    gives no rows; other columns are not read.
    """
    pieces = staged(token_pieces(docs, path or tokenizer_file(), capacity, end), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = pieces.sparkSession.createDataFrame(
        plan_sequences(counts, capacity), "of_length long, first long, number long, sequence long, each long, at long"
    )
    within = F.col("place") - F.col("first")
    fits = (F.col("length") == F.col("of_length")) & (within >= 0) & (within < F.col("number"))
    return with_places(pieces, "length", ["doc_id", "piece"]).join(F.broadcast(runs), fits).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(within / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("at") + within % F.col("each") * F.col("length")).alias("offset"),
    )

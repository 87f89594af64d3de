"""Remove passages that occur more than once anywhere in a table of texts."""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.staging import in_small_batches, staged

BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 64 << 20
# Every whole number below PERIOD is the difference of two of these, modulo PERIOD.
PERIOD = 183
COVER = (0, 12, 19, 20, 22, 43, 60, 71, 76, 85, 89, 115, 121, 168)
MIX = np.uint64(0x9E3779B97F4A7C15)
RUN = 8
ANCHOR = 128  # bytes of the substring that brings equal strings to one bucket
BLOCKS = "block string, ids array<long>, sizes array<long>, data binary, marks binary, done_ids array<long>, done_sizes array<long>, done_digests array<string>"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


@functools.lru_cache(maxsize=4)
def powers(base: int, bits: int) -> np.ndarray:
    """The first 2**``bits`` powers of ``base``, modulo 2**64."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def scrambled_runs(data: bytes) -> np.ndarray:
    """A number for the ``RUN`` bytes from each place.

    Sums of single bytes' numbers agree for texts built from two alternating
    characters; those of scrambled runs don't.
    """
    letters = np.frombuffer(data, np.uint8)
    runs = np.zeros(max(0, len(data) - RUN + 1), np.uint64)
    for k in range(RUN):
        runs <<= np.uint64(8)
        runs |= letters[k : k + len(runs)]
    for shift in (32, 29):
        runs ^= runs >> np.uint64(shift)
        runs *= MIX
    runs ^= runs >> np.uint64(32)
    return runs


def window_prints(data: bytes, length: int, at: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the ``length`` bytes from each place in ``at``, from running sums."""
    base, bits = int(MIX), max(len(data).bit_length(), BLOCK_BYTES.bit_length())
    runs = scrambled_runs(data)
    runs *= powers(base, bits)[: len(runs)]
    sums = np.zeros(len(runs) + 1, np.uint64)
    np.cumsum(runs, out=sums[1:], dtype=np.uint64)
    prints = (sums[at + length - RUN + 1] - sums[at]) * powers(pow(base, -1, 1 << 64), bits)[at]
    prints = (prints ^ (prints >> np.uint64(32))) * MIX
    return prints ^ (prints >> np.uint64(29))


def pack_marks(marks: np.ndarray) -> bytes:
    return zstandard.compress(np.packbits(marks).tobytes())


def unpack_marks(packed: bytes, number: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zstandard.decompress(packed), np.uint8), count=number).astype(bool)


def cover_places(sizes: np.ndarray, length: int) -> np.ndarray:
    """Places of the cover sample, counted from each text's start, from which the text has ``length`` bytes."""
    sample = (np.arange(sizes.max(initial=0) // PERIOD + 1)[:, None] * PERIOD + COVER).ravel()
    number = np.searchsorted(sample, sizes - length, side="right")
    return np.concatenate([sample[:0], *(sample[:n] + end - size for n, end, size in zip(number, np.cumsum(sizes), sizes) if n)])


def spread(begins: np.ndarray, length: int, number: int) -> np.ndarray:
    """Marks ``length`` places from each of ``begins``, which differ, on."""
    edges = np.zeros(number + length + 1, np.int32)
    edges[begins] += 1
    edges[begins + length] -= 1
    return np.cumsum(edges)[:number] > 0


def starts_near(samples: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Marks the places from which a repeated string could start, given the repeated cover samples."""
    ends = np.cumsum(sizes)
    number = int(ends[-1]) if len(ends) else 0
    near = spread(samples + 1, PERIOD, number + PERIOD)[PERIOD:]  # up to PERIOD - 1 places before a sample
    return near & (np.arange(number) + length <= np.repeat(ends, sizes))


def into_blocks(docs: DataFrame) -> DataFrame:
    """Texts as UTF-8, some megabytes to a compressed block."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0

        def block() -> pd.DataFrame:
            row = (uuid.uuid4().hex, ids, [len(t) for t in texts], zstandard.compress(b"".join(texts)), b"", [], [], [])
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

        for rows in batches:
            for doc, text in zip(rows["doc_id"].astype("Int64").astype(object).where(rows["doc_id"].notna(), None), rows["text"]):
                ids.append(doc)
                texts.append((text or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size = [], [], 0
        if ids:
            yield block()

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(gather, BLOCKS)


def distinct_prints(found: np.ndarray, buckets: int) -> tuple[np.ndarray, ...]:
    """A block's different fingerprints by bucket: values, their buckets, their order, which one each of ``found`` is, how many."""
    value, which, number = np.unique(found, return_inverse=True, return_counts=True)
    bucket = (value % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return value[order], bucket[order], order, which, number


def with_answers(blocks: DataFrame, send: Callable, compare: Callable, message: str) -> DataFrame:
    """Add ``flags`` to each block: what ``compare`` says, a bucket at a time, to the messages that ``send`` makes of the blocks."""
    sent = blocks.mapInPandas(send, f"bucket int, block string, {message}")
    answers = sent.groupBy("bucket").applyInPandas(compare, "bucket int, block string, flags binary")
    answers = answers.groupBy("block").agg(F.collect_list(F.struct("bucket", "flags")).alias("flags"))
    return blocks.join(answers, "block", "left")


def answer(rows: pd.DataFrame, flags: np.ndarray, numbers: list[int]) -> pd.DataFrame:
    """``flags`` as bits, ``numbers`` of them for each of a bucket's messages."""
    return pd.DataFrame({"bucket": rows["bucket"], "block": rows["block"], "flags": [np.packbits(f).tobytes() for f in np.split(flags, np.cumsum(numbers)[:-1])]})


def with_repeated(blocks: DataFrame, prints: Callable[[pd.Series], tuple[np.ndarray, np.ndarray]], buckets: int, width: int) -> DataFrame:
    """Add ``flags`` to each block: which of its ``prints`` occur more than once in all blocks.

    ``prints`` gives places and 64-bit fingerprints of a block. They go to the
    bucket that their low bits name, where one bucket at a time is sorted; a
    bit for each comes back. ``width`` bytes of a fingerprint travel, once per
    block however often it occurs there, so a passage that fills a large part of
    the table doesn't fill one bucket.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                _, found = prints(row)
                value, bucket, *_ = distinct_prints(found, buckets)
                raw = value.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                some = np.flatnonzero(np.diff(cuts))
                yield pd.DataFrame({"bucket": some, "block": row["block"], "prints": [raw[cuts[b] : cuts[b + 1]].tobytes() for b in some]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        raw = np.frombuffer(b"".join(rows["prints"]), np.uint8).reshape(-1, width)
        value = np.zeros((len(raw), 8), np.uint8)
        value[:, :width] = raw
        value = value.view("<u8").ravel()
        order = np.argsort(value)
        same = value[order][1:] == value[order][:-1]
        flags = np.zeros(len(value), bool)
        flags[order[1:][same]] = flags[order[:-1][same]] = True
        return answer(rows, flags, [len(p) // width for p in rows["prints"]])

    return with_answers(blocks, send, compare, "prints binary")


def flagged(row: pd.Series, found: np.ndarray, buckets: int) -> np.ndarray:
    """Which fingerprints repeat, within the block or by the bits that came back."""
    _, bucket, order, which, number = distinct_prints(found, buckets)
    sent, repeated = np.bincount(bucket, minlength=buckets), number > 1
    for reply in row["flags"] if row["flags"] is not None else []:
        first = np.searchsorted(bucket, reply["bucket"])
        bits = np.unpackbits(np.frombuffer(reply["flags"], np.uint8), count=sent[reply["bucket"]]).astype(bool)
        repeated[order[first : first + len(bits)][bits]] = True
    return repeated[which]


def least_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` values from each place."""
    number = len(values) - width + 1
    if number < 1:
        return values[:0]
    rows = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    to_end = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(to_end[:number], from_start[width - 1 : width - 1 + number])


def spans_by_anchor(data: bytes, places: np.ndarray, length: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring ``places`` whose strings have one anchor: their begins, numbers of places, and buckets.

    A string's anchor is its substring of ``ANCHOR`` bytes with the smallest
    hash, the first of equals. Equal strings have equal anchors, and neighbours
    mostly share one, so they travel as one piece of text.
    """
    if not len(places):
        return places, places, places
    number = len(data) - ANCHOR + 1
    hashes = window_prints(data, ANCHOR, np.arange(number)) >> np.uint64(32) << np.uint64(32)
    anchors = least_within(hashes | np.arange(number, dtype=np.uint64), length - ANCHOR + 1)[places]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(places) != 1) | (anchors[1:] != anchors[:-1])]))
    return places[first], np.diff(np.append(first, len(places))), ((anchors[first] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def distinct_spans(data: bytes, places: np.ndarray, length: int, buckets: int) -> tuple:
    """A block's different spans in the order of their buckets, with these; and where each span begins, which one it is, how often that occurs."""
    begins, numbers, bucket = spans_by_anchor(data, places, length, buckets)
    order = np.argsort(bucket, kind="stable")
    seen: dict[bytes, int] = {}
    which = np.array([seen.setdefault(data[b : b + n + length - 1], len(seen)) for b, n in zip(begins[order], numbers[order])], np.int64)
    _, first = np.unique(which, return_index=True)
    return list(seen), bucket[order][first], begins[order], which, np.bincount(which, minlength=len(seen))


def ranges(begins: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The whole numbers from each of ``begins``, as many as ``numbers`` says, one range after the other."""
    return np.repeat(begins - np.cumsum(numbers) + numbers, numbers) + np.arange(numbers.sum())


def equal_strings(data: bytes, places: np.ndarray, prints: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings from ``places``, in rising order, occur more than once, by their bytes.

    ``prints`` are equal for equal strings. Each string is compared with the
    first that has its fingerprint, a run of neighbours at once. Where different
    strings share one, all with that fingerprint are counted by their bytes.
    """
    _, first, which = np.unique(prints, return_index=True, return_inverse=True)
    later = np.flatnonzero(first[which] != np.arange(len(places)))
    flags = np.zeros(len(places), bool)
    flags[later] = flags[first[which[later]]] = True
    if not len(later):
        return flags
    a, b = places[later], places[first[which[later]]]
    cuts = np.concatenate([[0], np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1, [len(later)]])
    unlike = [which[later[i:j]] for i, j in zip(cuts[:-1], cuts[1:]) if data[a[i] : a[j - 1] + length] != data[b[i] : b[j - 1] + length]]
    if unlike:
        doubtful = np.flatnonzero(np.isin(which, np.concatenate(unlike)))
        for _, group in groupby(doubtful[np.argsort(which[doubtful], kind="stable")], key=which.__getitem__):
            group = list(group)
            strings = [data[places[i] : places[i] + length] for i in group]
            number = Counter(strings)
            flags[group] = [number[s] > 1 for s in strings]
    return flags


def with_confirmed(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    """Add ``flags`` to each block: which of its marked strings occur more than once, by their bytes.

    Each different span travels once per block, to the bucket that its anchor names.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                spans, bucket, *_ = distinct_spans(*marked(row), length, buckets)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                parts = [(b, spans[cuts[b] : cuts[b + 1]]) for b in np.flatnonzero(np.diff(cuts))]
                sent = [(b, row["block"], list(map(len, part)), zstandard.compress(b"".join(part))) for b, part in parts]
                yield pd.DataFrame(sent, columns=["bucket", "block", "sizes", "spans"])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        texts, places, prints, before = [], [], [], 0
        for sizes, packed in zip(rows["sizes"], rows["spans"]):
            text, sizes = zstandard.decompress(packed), np.asarray(sizes, np.int64)
            own = ranges(np.cumsum(sizes) - sizes, sizes - length + 1)
            texts.append(text)
            places.append(own + before)
            prints.append(window_prints(text, length, own))
            before += len(text)
        flags = equal_strings(b"".join(texts), np.concatenate(places), np.concatenate(prints), length)
        return answer(rows, flags, list(map(len, places)))

    return with_answers(blocks, send, compare, "sizes array<int>, spans binary")


def marked(row: pd.Series) -> tuple[bytes, np.ndarray]:
    """A block's text and its marked places."""
    return zstandard.decompress(row["data"]), np.flatnonzero(unpack_marks(row["marks"], int(sum(row["sizes"]))))


def confirmed(row: pd.Series, length: int, buckets: int) -> np.ndarray:
    """The marked places whose strings repeat, within the block or by the bits that came back."""
    spans, bucket, begins, which, number = distinct_spans(*marked(row), length, buckets)
    sizes = np.array([len(s) - length + 1 for s in spans], np.int64)
    starts, sent = np.cumsum(sizes) - sizes, np.bincount(bucket, sizes, minlength=buckets).astype(np.int64)
    repeated = np.repeat(number > 1, sizes)
    for reply in row["flags"] if row["flags"] is not None else []:
        first, many = starts[np.searchsorted(bucket, reply["bucket"])], sent[reply["bucket"]]
        repeated[first : first + many] |= np.unpackbits(np.frombuffer(reply["flags"], np.uint8), count=many).astype(bool)
    return ranges(begins, sizes[which])[repeated[ranges(starts[which], sizes[which])]]


def narrowed(row: pd.Series, marks: np.ndarray) -> dict:
    """The block with new ``marks``; texts without any are finished."""
    data, sizes = zstandard.decompress(row["data"]), np.asarray(row["sizes"], np.int64)
    ends = np.cumsum(sizes)
    open_ = np.diff(np.concatenate([[0], np.cumsum(marks)])[np.concatenate([[0], ends])]) > 0
    texts, ids = [data[e - s : e] for s, e in zip(sizes, ends)], row["ids"]
    went, stay = np.flatnonzero(~open_), np.flatnonzero(open_)
    return {
        "block": row["block"], "ids": [ids[i] for i in stay], "sizes": sizes[stay], "data": zstandard.compress(b"".join(texts[i] for i in stay)),
        "marks": pack_marks(marks[np.repeat(open_, sizes)]), "done_ids": [*row["done_ids"], *(ids[i] for i in went)],
        "done_sizes": [*row["done_sizes"], *sizes[went]], "done_digests": [*row["done_digests"], *(hashlib.sha256(texts[i]).hexdigest() for i in went)],
    }


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts anywhere else.

    ``docs`` has ``doc_id`` and ``text``. Returns per row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256`` (of
    the bytes that stay). Strings are compared as UTF-8 bytes within whole
    texts, never across two, and the first of them goes too. A null text is
    empty; repeated rows remove each other if they are long enough; an empty
    table gives no rows; other columns aren't read.

    A difference cover bounds the work: of two equal strings, some place in the
    first ``PERIOD`` bytes belongs to the sample in both. So the sample's
    substrings are ranked first, as repeated or not, and only strings that
    start shortly before a repeated one are sorted, one bucket of them at a time.
    Both steps go by fingerprints; the strings that they leave are then compared
    byte by byte, so nothing goes because two fingerprints happen to agree.
    """
    if length < 2 * PERIOD:
        raise ValueError(f"strings of at least {2 * PERIOD} bytes can be compared")
    core = length - PERIOD + 1
    blocks = staged(into_blocks(docs), "text-blocks")
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    buckets = 256
    while buckets * BUCKET_BYTES < 4 * total:
        buckets *= 2

    def samples(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        places = cover_places(np.asarray(row["sizes"], np.int64), core)
        return places, window_prints(zstandard.decompress(row["data"]), core, places)

    def strings(row: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        data, places = marked(row)
        return places, window_prints(data, length, places)

    def near_samples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                places, found = samples(row)
                yield pd.DataFrame([narrowed(row, starts_near(places[flagged(row, found, buckets)], np.asarray(row["sizes"], np.int64), length))])

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                places, found = strings(row)
                marks = np.zeros(int(sum(row["sizes"])), bool)
                marks[places[flagged(row, found, buckets)]] = True
                yield pd.DataFrame([narrowed(row, marks)])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                out = [(i, n, 0, 0, d) for i, n, d in zip(row["done_ids"], row["done_sizes"], row["done_digests"])]
                data, sizes = np.frombuffer(zstandard.decompress(row["data"]), np.uint8), np.asarray(row["sizes"], np.int64)
                gone = spread(confirmed(row, length, buckets), length, len(data))
                for i, n, end in zip(row["ids"], sizes, np.cumsum(sizes)):
                    own = gone[end - n : end]
                    runs = np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1)
                    out.append((i, n, np.count_nonzero(own), runs, hashlib.sha256(data[end - n : end][~own].tobytes()).hexdigest()))
                yield pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")]).astype({"doc_id": "Int64"})

    candidates = staged(with_repeated(blocks, samples, buckets, 4).mapInPandas(near_samples, BLOCKS), "text-candidates")
    matches = staged(with_repeated(candidates, strings, buckets, 5).mapInPandas(alike, BLOCKS), "text-matches")
    return with_confirmed(matches, length, buckets).mapInPandas(cut, RESULT)

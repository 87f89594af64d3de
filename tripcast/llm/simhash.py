"""Near-duplicate texts by SimHash, compared around the anchors of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcast.llm.staging import in_small_batches, staged

LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))
AT_ONCE = 1 << 16  # shingles whose bits are counted together
# 64 bits in three stretches: fingerprints that differ in up to five bits differ in at most one bit of some stretch.
STRETCHES = ((0, 22), (22, 21), (43, 21))
REACH = 5
SEGMENT_ROWS = 400_000
PAIRS_AT_ONCE = 500_000


def simhash(text: str | None, words: int = 4) -> int:
    """The 64-bit fingerprint (signed) of a text: each bit by majority over the hashes of its word shingles."""
    found = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = [0, *(ends[: len(found) - words] + 1).tolist()] if len(found) > words else [0]
    ends = ends[words - 1 :].tolist() or [len(joined)]
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), AT_ONCE):
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in zip(starts[i : i + AT_ONCE], ends[i : i + AT_ONCE])])
        set_bits += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(starts)).view(">i8")[0])


def masks_by_syndrome() -> np.ndarray:
    """Changes that lead from a stretch to each anchor within two bits, by the syndrome of its low 15 bits.

    Anchors are the words of a code whose low 15 bits form the perfect Hamming
    code of that length and whose other bits are free, so one lies within one
    bit of any value: its home, given first. -1 fills up the rows.
    """
    flips = lambda n: [0, *(1 << i for i in range(n)), *((1 << i) | (1 << j) for i, j in combinations(range(n), 2))]
    rows = []
    for syndrome in range(16):
        row = [m for m in flips(22) if np.bitwise_xor.reduce([i + 1 for i in range(15) if m >> i & 1] or [0]) == syndrome]
        rows.append(sorted(row, key=lambda m: (m.bit_count(), m >> 15 != 0, m)))
    return np.array([r + [-1] * (max(map(len, rows)) - len(r)) for r in rows])


MASKS = masks_by_syndrome()
SYNDROMES = np.bitwise_xor.reduce([((np.arange(1 << 15) >> i) & 1) * (i + 1) for i in range(15)])


def anchors(prints: np.ndarray) -> pd.DataFrame:
    """Each fingerprint beside every anchor within covering radius plus threshold; ``home`` marks its nearest one."""
    out = []
    for number, (low, width) in enumerate(STRETCHES):
        value = (prints.view(np.uint64) >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1)
        masks = MASKS[SYNDROMES[value & 0x7FFF]]
        row, column = np.nonzero((masks >= 0) & (masks < 1 << width))
        out.append(pd.DataFrame({"anchor": (value[row] ^ masks[row, column]) | (number << 22), "print": prints[row], "home": column == 0}))
    return pd.concat(out)


def components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest number that each of ``size`` nodes reaches over the links a-b."""
    label = np.arange(size)
    while (apart := label[a] != label[b]).any():
        x, y = label[a[apart]], label[b[apart]]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (further := label[label]).tobytes() != label.tobytes():
            label = further
    return label


def link_segment(rows: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Compare fingerprints that share an anchor; returns one link per fingerprint to the first of its group here."""
    rows = rows.sort_values("anchor", kind="stable")
    prints, node = np.unique(rows["print"].to_numpy(), return_inverse=True)
    _, first, size = np.unique(rows["anchor"].to_numpy(), return_index=True, return_counts=True)
    group = np.repeat(np.arange(len(first)), size)
    homes = np.flatnonzero(rows["home"].to_numpy())
    todo = np.cumsum(size[group[homes]])
    label = np.arange(len(prints))
    begin = 0
    while begin < len(homes):
        done = todo[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(todo, done + PAIRS_AT_ONCE)))
        part = homes[begin:end]
        many = size[group[part]]
        left = np.repeat(part, many)
        right = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first[group[part]], many)
        a, b = node[left], node[right]
        near = np.flatnonzero((a != b) & (np.bitwise_count((prints[a] ^ prints[b]).view(np.uint64)) <= distance))
        all_a, all_b = np.concatenate([np.arange(len(prints)), a[near]]), np.concatenate([label, b[near]])
        label = components(len(prints), all_a, all_b)
        begin = end
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return pd.DataFrame({"a": prints[linked], "b": prints[label[linked]]})


def connected(links: DataFrame) -> DataFrame:
    """For every linked node ``a`` the smallest node ``b`` it reaches, over links of any table size.

    In turns, every node hands its smallest neighbour to its larger and then to
    its smaller ones, until each component is a star around its smallest node.
    A node's neighbours are never brought together: minima are combined before
    the shuffle and joined back to the links.
    """
    edges, before = staged(links.select("a", "b"), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges
        before = state
        both = edges.union(edges.select(F.col("b"), F.col("a"))).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
        edges = staged(smaller.select("e.*").where("a <> b").distinct(), "links")


def linked_groups(marked: DataFrame, distance: int, first: Column) -> DataFrame:
    """Group the fingerprints in ``print`` that link at ``distance`` bits or fewer, over any number of links.

    Returns each fingerprint once, with ``first`` (an aggregate over its rows)
    and ``root``, the same for all of its group.

    Equal fingerprints are one from the start, so only different ones are
    compared: each is sent to the anchors near it, and meets there all that
    could lie within ``distance``. A group of anchors returns a link per
    fingerprint, not all pairs.
    """
    if not 0 <= distance <= REACH:
        raise ValueError(f"fingerprints can be compared up to {REACH} bits, not {distance}")

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield anchors(rows["print"].to_numpy())

    groups = staged(marked.groupBy("print").agg(first.alias("first")), "fingerprint-groups")
    segments = groups.count() * 45 // SEGMENT_ROWS + 1
    near = groups.select("print").mapInPandas(spread, "anchor long, print long, home boolean")
    links = (
        near.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(segments)).alias("segment"))
        .applyInPandas(lambda rows: link_segment(rows, distance), "a long, b long").distinct()
    )
    joined = groups.join(connected(links).withColumnRenamed("a", "print"), "print", "left")
    return joined.select("print", "first", F.coalesce("b", "print").alias("root"))


def fingerprints(docs: DataFrame, words: int, *more: Column) -> DataFrame:
    """``doc_id``, the fingerprint as ``print``, and the columns ``more`` of every row."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, words)).astype("int64")

    return staged(in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), prints("text").alias("print"), *more), "fingerprints")


def near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """Group the texts of ``docs`` (``doc_id``, ``text``) whose fingerprints link at ``distance`` bits or fewer.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id in its group, over
    any number of links. Texts are lower-cased in A-Z and parted at white space.
    One with fewer than ``words`` words counts as one shingle; a null text or one
    without words has fingerprint zero, which links like any other. A null id is
    in its group but never names one. An empty table gives no rows; other
    columns aren't read. ``distance`` can be 5 at most.
    """
    marked = fingerprints(docs, words)
    rooted = linked_groups(marked, distance, F.min("doc_id"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("print", "root").join(names, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """One row of each group of near copies, the one with the smallest id, with all its columns.

    Rows are told apart by id and text together, so different texts stay though
    they share an id or have none. A row without an id stays only where its
    whole group has none.
    """
    key = F.unhex(F.sha2(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(" "), F.coalesce("text", F.lit(""))), 256))
    marked = fingerprints(docs, words, key.alias("key"))
    rooted = linked_groups(marked, distance, F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")))
    first = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    return docs.select(F.struct("*").alias("doc"), key.alias("key")).join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")

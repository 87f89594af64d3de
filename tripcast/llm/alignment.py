"""Align the tokens of a byte-level tokenizer with those of a sentencepiece model."""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.packing import byte_of_character
from tripcast.llm.staging import in_small_batches, staged

BLOCK_CHARACTERS = 6 << 20  # at least, and up to one batch more
# No token of either kind reaches over a space that follows a word, so texts are cut there. A text's last space
# stays with its word, as the sentencepiece model has no tokens for it alone.
CUT = re.compile(r"(?<=\S)(?= [\s\S])")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
FIGURES = ("n_a", "n_b", "n_groups", "n_links")
BLOCKS = (
    "block long, ids array<long>, digests array<string>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
    "sizes array<long>, stretches binary, widths binary, links binary, pairs array<long>, times array<long>"
)


def tokenizer_files() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


class Aligner:
    """Aligns texts stretch by stretch; each different stretch is tokenised once until ``forget`` is called.

    ``known`` gives a stretch's place in ``groups``, its aligned groups as text
    (None where bytes get lost), and in what ``of_places`` returns.
    """

    BATCH_CHARACTERS = 50_000

    def __init__(self, a_file: str, b_file: str):
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_file(a_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        with open(a_file, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        byte = byte_of_character()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.b_bytes = [self.piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([*map(len, known)], np.int64) for known in (self.a_bytes, self.b_bytes))
        self.signed = [f"{i}{sign}" for number, last in ((len(self.a_bytes), "|"), (len(self.b_bytes), ";")) for i in range(number) for sign in (",", last)]
        self.signed_sizes = np.array([*map(len, self.signed)], np.int64)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []
        self.figures: list[np.ndarray] = []
        self.links: list[np.ndarray] = []

    @staticmethod
    def piece_bytes(piece: str) -> bytes:
        single = BYTE_PIECE.fullmatch(piece)
        return bytes([int(single[1], 16)]) if single else piece.replace("▁", " ").encode()

    def group_texts(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, common: np.ndarray, cuts: np.ndarray) -> list[str]:
        """Every id with the sign that follows it, group by group, those of A first; cut after so many ids, without the last sign."""
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = 2 * a + (common[a_group] == a_ends)
        order[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = 2 * (b + len(self.a_bytes)) + (common[b_group] == b_ends)
        written, ends = "".join([self.signed[i] for i in order.tolist()]), np.cumsum(self.signed_sizes[order])[cuts - 1].tolist()
        return [written[start : end - 1] for start, end in zip([0, *ends], ends)]

    def remember(self, stretches: list[str], groups: list[str | None], figures: np.ndarray, links: np.ndarray) -> None:
        self.known.update(zip(stretches, range(len(self.groups), len(self.groups) + len(stretches))))
        self.groups += groups
        self.figures.append(figures.astype(np.int32))
        self.links.append(links)

    def align(self, stretches: list[str]) -> None:
        """Remember the alignment of ``stretches``, which are tokenised as one text.

        The sentencepiece model is given the text without its first space and adds
        it. Tokens that give back the text's bytes end where their own bytes do.
        """
        text = "".join(stretches)
        data = text.encode()
        a, b = self.a.encode(text, add_special_tokens=False).ids, self.b.encode(text[1:])
        if b"".join([self.a_bytes[i] for i in a]) != data or b"".join([self.b_bytes[i] for i in b]) != data:
            if len(stretches) == 1:
                self.remember(stretches, [None], np.zeros((1, len(FIGURES))), np.zeros(0, np.int64))
            else:
                for stretch in stretches:
                    self.align([stretch])
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        # Each piece between neighbouring ends lies in one token of either kind: a link.
        every = np.union1d(a_ends, b_ends)
        keys = a[np.searchsorted(a_ends, every)] << 32 | b[np.searchsorted(b_ends, every)]
        edges = np.cumsum([*map(len, stretches if len(data) == len(text) else map(str.encode, stretches))])
        before = np.stack([np.searchsorted(ends, edges, side="right") for ends in (a_ends, b_ends, common, every)], axis=1)
        groups = self.group_texts(a, a_ends, b, b_ends, common, before[:, 0] + before[:, 1])
        self.remember(stretches, groups, np.diff(before, axis=0, prepend=0), keys)

    def prepare(self, stretches: set[str]) -> None:
        """Make sure that all of ``stretches`` are remembered."""
        batch, size = [], 0
        for stretch in stretches - self.known.keys():
            batch.append(stretch)
            size += len(stretch)
            if size > self.BATCH_CHARACTERS or stretch[-1].isspace():  # a space at its end would join the next one's
                self.align(batch)
                batch, size = [], 0
        if batch:
            self.align(batch)

    def of_places(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The figures of the stretches at ``places``, in rising order, and a key for each pair of their linked ids."""
        figures = np.concatenate([np.zeros((0, len(FIGURES)), np.int32), *self.figures])
        chosen = np.zeros(len(figures), bool)
        chosen[places] = True
        links = np.concatenate([np.zeros(0, np.int64), *self.links])
        return figures[places].astype(np.int64), links[np.repeat(chosen, figures[:, FIGURES.index("n_links")])]


@functools.cache
def aligner(a_file: str, b_file: str) -> Aligner:
    return Aligner(a_file, b_file)


def pack_numbers(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.asarray(numbers, np.int32).tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.int32)


class Block:
    """Aligned texts of some megabytes, with their different stretches and linked pairs listed once."""

    def __init__(self, number: int, tool: Aligner):
        self.number, self.tool, self.characters = number, tool, 0
        self.stretches: list[int] = []
        self.rows: list[tuple] = []

    def add(self, doc: int | None, text: str, stretches: list[str]) -> None:
        self.characters += len(text)
        places = [*map(self.tool.known.__getitem__, stretches)]
        groups = [*map(self.tool.groups.__getitem__, places)]
        if not groups or None in groups:
            self.rows.append((doc, "", 0))
        else:
            self.stretches += places
            self.rows.append((doc, hashlib.sha256(";".join(groups).encode()).hexdigest(), len(places)))

    def row(self) -> pd.DataFrame:
        """The finished block; its stretches are forgotten, so that a waiting process holds no memory for them."""
        ids, digests, sizes = map(list, zip(*self.rows))
        stretches = np.array(self.stretches, np.int64)
        often = np.bincount(stretches, minlength=len(self.tool.groups))
        places = np.flatnonzero(often)
        figures, links = self.tool.of_places(places)
        self.tool.forget()
        stretches, widths = (np.cumsum(often > 0) - 1)[stretches], figures[:, FIGURES.index("n_links")]
        pairs, which = np.unique(links, return_inverse=True)
        counts = np.bincount(which, np.repeat(often[places], widths), minlength=len(pairs)).astype(np.int64)
        sums = [sum_runs(of[stretches], np.array(sizes)) for of in figures.T]
        values = (self.number, ids, digests, *sums, sizes, pack_numbers(stretches), pack_numbers(widths), pack_numbers(which), pairs, counts)
        return pd.DataFrame([values], columns=[c.split()[0] for c in BLOCKS.split(", ")])


def sum_runs(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sums of consecutive runs of ``values`` with the given sizes."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)])


def aligned_blocks(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    """Align every text; texts come in blocks so that a pair is counted, and its count looked up, once per block."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool, number = aligner(*files), TaskContext.get().partitionId() << 32
        block = Block(number, tool)
        for rows in batches:
            ids = rows["doc_id"].astype("Int64").astype(object).where(rows["doc_id"].notna(), None)
            texts = [text or "" for text in rows["text"]]
            cut = [CUT.split(" " + text) if text else [] for text in texts]
            tool.prepare({s for stretches in cut for s in stretches})
            for doc, text, stretches in zip(ids, texts, cut):
                block.add(doc, text, stretches)
            if block.characters >= BLOCK_CHARACTERS:
                yield block.row()
                block = Block(block.number + 1, tool)
        if block.rows:
            yield block.row()

    return in_small_batches(docs).select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(align, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """Each linked pair of ids with its links in all texts and whether no other pair of its second id has more."""
    counts = (
        blocks.select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
        .groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links"))
        .withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    )
    counts = staged(counts, "pair-counts")
    return counts.join(counts.groupBy("b").agg(F.max("links").alias("most")), "b").select("pair", "links", (F.col("links") == F.col("most")).alias("best"))


def align_tokens(docs: DataFrame, files: tuple[str, str] | None = None) -> DataFrame:
    """Align two tokenizers' tokens over all texts and count how often their ids are linked.

    ``docs`` has ``doc_id`` and ``text``; ``files`` names a byte-level tokenizer (A)
    and a sentencepiece model (B). Both read the text with a space before it.
    Tokens are cut into groups where both kinds end at the same byte; an A and a
    B token are linked where their bytes overlap. Returns for each row ``doc_id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most
    frequent of its B id in all texts), ``count_sum`` (its links' pair counts,
    added up) and ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3`` and so on). Null and
    empty texts, and those whose tokens don't give back their bytes, have
    zeros and an empty digest. Repeated rows count each; an empty table gives
    no rows; other columns aren't read.
    """
    blocks = staged(aligned_blocks(docs, files or tokenizer_files()), "aligned-texts")
    asked = blocks.select("block", F.posexplode("pairs").alias("at", "pair"))
    answers = asked.join(pair_counts(blocks), "pair").groupBy("block").agg(F.collect_list(F.struct("at", "links", "best")).alias("answers"))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for _, row in rows.iterrows():
                found = row["answers"] if row["answers"] is not None else []
                links, best = np.zeros((2, len(found)), np.int64)
                at = np.array([f["at"] for f in found], np.int64)
                links[at], best[at] = [f["links"] for f in found], [f["best"] for f in found]
                which, widths, stretches = (unpack_numbers(row[c]) for c in ("links", "widths", "stretches"))
                sums = [sum_runs(sum_runs(of[which], widths)[stretches], row["sizes"]) for of in (best, links)]
                out = pd.DataFrame({"doc_id": row["ids"], **{c: row[c] for c in FIGURES}, "n_best": sums[0], "count_sum": sums[1], "groups_sha256": row["digests"]})
                yield out.astype({"doc_id": "Int64"})

    done = blocks.drop("pairs", "times").join(answers, "block", "left")
    return done.mapInPandas(finish, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")

"""Identify the language of texts by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.staging import first_by_hash, in_small_batches, summed

UNKNOWN = "und"
FEATURES = 1 << 12  # buckets that three-byte sequences are hashed to
ROWS_AT_ONCE = 256
PASSAGES = [1 << i for i in range(10)]  # words in the passages that show how near short texts come
SIZES = 40  # text lengths are told apart by the power of two
STEPS = 1 << 10  # steps between 0 and 1 in which passages' scores are counted
# ASCII letters in lower case; other ASCII characters become spaces, bytes of further letters stay.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def gram_counts(texts: list[str]) -> np.ndarray:
    """How often each bucket's three-byte sequences occur in each whole text, one row per text."""
    coded = [b" " + b" ".join((t or "").encode("utf-8", "replace").translate(LETTERS).split()) + b" " for t in texts]
    data = np.frombuffer(b"".join(coded) + b"  ", np.uint8).astype(np.uint32)
    ends = np.cumsum([len(c) for c in coded])
    hashed = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    hashed = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    cell = np.repeat(np.arange(len(coded)) * FEATURES, np.diff(ends, prepend=0)) + hashed
    inside = np.ones(len(cell), bool)
    inside[ends - 1] = inside[ends - 2] = False  # these would reach into the next text
    return np.bincount(cell[inside], minlength=len(coded) * FEATURES).reshape(len(coded), FEATURES).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def size_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int)


def passages(text: str | None) -> list[str]:
    """Passages of several lengths from the middle of a text, without those that have no letter."""
    words = (text or "").split()
    middle = [" ".join(words[(len(words) - n) // 2 :][:n])[: 20 * n] for n in PASSAGES if n <= len(words)]
    return [p for p in middle if has_letter(p)]


@dataclass
class LanguageModel:
    """Centroids of unit TF-IDF vectors; ``languages[i]`` is the language of ``centroids[i]``.

    ``least[i]`` has, by text length, the score below which a text nearest to
    that centroid is in no learned language.
    """

    languages: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        rows, filled = np.zeros_like(counts), np.flatnonzero(counts)  # most are zero
        rows.ravel()[filled] = np.log1p(counts.ravel()[filled])
        return unit(rows * self.idf)

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """Per text: ``lang_pred``, ``score`` (cosine with the nearest centroid) and ``rejected``."""
        found, scores, far = [], [], []
        for i in range(0, len(texts), ROWS_AT_ONCE):
            counts = gram_counts(texts[i : i + ROWS_AT_ONCE])
            near = self.vectors(counts) @ self.centroids.T
            nearest = near.argmax(axis=1)
            found.append(self.languages[nearest])
            scores.append(near.max(axis=1))
            far.append(scores[-1] < self.least[nearest, size_class(counts)])
        lettered = np.array([has_letter(t) for t in texts], bool)
        languages = np.where(lettered, np.concatenate(found), UNKNOWN) if texts else []
        score = np.where(lettered, np.clip(np.concatenate(scores), 0, 1), 0.0).astype(float) if texts else []
        return pd.DataFrame({"lang_pred": languages, "score": score, "rejected": ~lettered | np.concatenate(far) if texts else lettered})


def centres(rows: np.ndarray, number: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced start rows."""
    middle = rows[np.linspace(0, len(rows) - 1, min(number, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ middle.T).argmax(axis=1)
        middle = unit(np.stack([rows[nearest == k].sum(axis=0) if (nearest == k).any() else middle[k] for k in range(len(middle))]))
    return middle


def learn_centroids(rows: np.ndarray, of: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """The centroids of each language in ``of``, and the language of each centroid."""
    groups = [(lang, centres(rows[of == lang], clusters)) for lang in sorted(set(of))]
    return np.array([lang for lang, c in groups for _ in c], object), np.concatenate([c for _, c in groups]).astype(np.float32)


def least_scores(passages: np.ndarray, enough: int = 10) -> np.ndarray:
    """By length, half the score that all but one in a hundred passages of a language reach.

    ``passages[length, step]`` counts them. Lengths with fewer than ``enough``
    passages take the limit of their neighbours. Longer texts score higher, so no
    limit exceeds that of a longer text. Without any passages the limit is zero.
    """
    known = [k for k in range(SIZES) if passages[k].sum() >= enough]
    if not known:
        return np.zeros(SIZES)
    limits = np.array([np.searchsorted(passages[k].cumsum(), 0.01 * (passages[k].sum() - 1), "right") for k in known]) / STEPS / 2
    return np.interp(range(SIZES), known, np.minimum.accumulate(limits[::-1])[::-1])


def fit_languages(labelled: DataFrame, per_language: int = 200, clusters: int = 4) -> LanguageModel:
    """Learn centroids from every row of ``labelled`` (``doc_id``, ``text``, ``lang``).

    K-means starts from the ``per_language`` documents of each language that come
    first by a hash of their id; its last step, which gives the centroids, takes
    every text. So do the weights of rare sequences, and how near a text must
    come to a language: each half of the texts is compared with centroids of the
    other half, by length, as short texts share less with any centroid.
    Without any labelled text nothing is known to be far, so the model rejects
    only texts without a letter and calls all others ``und``.
    """
    texts = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    chosen = first_by_hash(labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang"), "lang", per_language).select("doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for i in range(0, len(rows), ROWS_AT_ONCE):
                part = rows.iloc[i : i + ROWS_AT_ONCE]
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang": part["lang"], "counts": [c.tobytes() for c in gram_counts(list(part["text"]))]})

    first = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
        .join(F.broadcast(chosen), "doc_id", "left_semi")
        .mapInPandas(count, "doc_id long, lang string, counts binary").toPandas().sort_values(["lang", "doc_id", "counts"])
    )
    if first.empty:
        return LanguageModel(np.array([UNKNOWN], object), np.zeros((1, FEATURES), np.float32), np.ones(FEATURES, np.float32), np.zeros((1, SIZES)))

    def presence(rows: pd.DataFrame) -> np.ndarray:
        return np.append((gram_counts(list(rows["text"])) > 0).sum(axis=0), len(rows))

    *having, number = summed(texts, (FEATURES + 1,), presence)
    model = LanguageModel(np.array([]), np.array([]), np.log((1 + number) / (1 + np.array(having))).astype(np.float32) + 0.1, np.array([]))
    starts = model.vectors(np.stack([np.frombuffer(c, np.float32) for c in first["counts"]]))
    languages, centroids = learn_centroids(starts, first["lang"].to_numpy(), clusters)

    def members(rows: pd.DataFrame) -> np.ndarray:
        rows = rows[rows["lang"].isin(languages)]
        vectors = model.vectors(gram_counts(list(rows["text"])))
        nearest = np.where(rows["lang"].to_numpy()[:, None] == languages, vectors @ centroids.T, -1).argmax(axis=1)
        belongs = np.arange(2 * len(centroids))[:, None] == rows["half"].to_numpy() * len(centroids) + nearest
        return (belongs.astype(np.float32) @ vectors).reshape(2, *centroids.shape)

    halves = summed(texts, (2, *centroids.shape), members)
    filled = halves.any(axis=(0, 2))
    model.languages, halves = languages[filled], halves[:, filled]
    model.centroids = unit(halves.sum(axis=0)).astype(np.float32)
    others, names = unit(halves[::-1].reshape(-1, FEATURES)).reshape(halves.shape).astype(np.float32), sorted(set(model.languages))

    def nearness(rows: pd.DataFrame) -> np.ndarray:
        total = np.zeros((len(names), SIZES, STEPS + 1))
        taken = rows["text"].map(passages).explode().dropna()
        of, half = rows["lang"].loc[taken.index].to_numpy(), rows["half"].loc[taken.index].to_numpy()
        for i in range(0, len(taken), ROWS_AT_ONCE):
            part, own, other = gram_counts(list(taken.iloc[i : i + ROWS_AT_ONCE])), of[i : i + ROWS_AT_ONCE], half[i : i + ROWS_AT_ONCE]
            vectors = model.vectors(part)
            near = np.where(other[:, None] == 0, vectors @ others[0].T, vectors @ others[1].T)
            near = np.where(own[:, None] == model.languages, near, 0).max(axis=1)
            compared = near > 0  # the other half may lack the language
            step = (np.clip(near, 0, 1) * STEPS).astype(int)
            np.add.at(total, (np.searchsorted(names, own)[compared], size_class(part)[compared], step[compared]), 1)
        return total

    least = dict(zip(names, map(least_scores, summed(texts, (len(names), SIZES, STEPS + 1), nearness))))
    model.least = np.stack([least[lang] for lang in model.languages])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs``, read from ``text`` alone.

    A text that is null or has no letter is ``und``, scores 0 and is rejected.
    So is, with its nearest language and score, one that is farther from it than
    that language's own texts of such length are.
    Texts of any length are read whole. Ties go to the language first in
    alphabetical order, repeated rows get equal answers, an empty table gives
    no rows, and columns named like the added ones are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return known.value.predict(list(texts))

    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return in_small_batches(docs).select(*kept, nearest("text").alias("nearest")).select(*kept, "nearest.*")

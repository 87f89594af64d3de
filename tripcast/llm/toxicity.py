"""Score texts for toxicity with a small convolutional network over hashed words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.language import UNKNOWN, LanguageModel, fit_languages
from tripcast.llm.staging import first_by_hash, in_small_batches, staged, summed

# A-Z in lower case; ASCII characters other than letters part words.
WORDS = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# Scripts without spaces between words: each character counts as a word, and the wider filters read them together.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
BUCKETS = 1 << 16  # hashed words and parts of words; bucket 0 fills up the last stretch
PARTS = 4
WIDTHS = (1, 2, 3)
STRETCH = 16  # words that a filter's largest response is taken over
AT_ONCE = STRETCH << 11  # words convolved together
SIZE, FILTERS = 8, 6  # of an embedding, and for each width
TOGETHER = 1 << 18  # words of the texts that one training step takes, unless a single text has more
ENOUGH = 12_000  # fewer texts than this are trained on more than once
FURTHEST, STEPS = 64, 64  # logits are counted up to this one, in so many steps from one whole number to the next


class WordParts(dict):
    """Buckets of a word (UTF-8) and of its parts, four 16-bit numbers in one.

    The whole word has an embedding of its own, so different words stay apart;
    its first five and eight and its last five characters have others, which
    inflections and compounds share. A word's embedding is the sum.
    """

    MOST = 300_000  # remembered words; the memory starts anew beyond it

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.MOST:
            self.clear()
        letters = word.decode("utf-8", "replace")
        parts = (word, letters[:5].encode(), letters[:8].encode(), letters[-5:].encode())
        packed = self[word] = sum((crc32(part, kind) % (BUCKETS - 1) + 1) << 16 * kind for kind, part in enumerate(parts))
        return packed


PARTS_OF = WordParts()


def word_ids(text: str | None) -> np.ndarray:
    """The buckets of each word, one row per word."""
    text = text or ""
    spaced = text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)
    words = spaced.encode("utf-8", "replace").translate(WORDS).split()
    return np.fromiter(map(PARTS_OF.__getitem__, words), "<u8", len(words)).view("<u2").reshape(-1, PARTS)


def filled(ids: np.ndarray) -> np.ndarray:
    """``ids`` with zeros up to whole stretches, one at least."""
    return np.concatenate([ids, np.zeros((-len(ids) % STRETCH if len(ids) else STRETCH, PARTS), ids.dtype)])


def shares(ids: np.ndarray) -> np.ndarray:
    """The share of a text's words in each of its stretches."""
    full = np.full(max(1, -(-len(ids) // STRETCH)), float(STRETCH))
    full[-1] -= len(full) * STRETCH - max(1, len(ids))
    return full / full.sum()


@dataclass
class ToxicityModel:
    """Word embeddings, filters of several widths, the output weights, and a threshold per language."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # per width: (width, embedding size, filters)
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    languages: LanguageModel | None = None

    def __post_init__(self):
        self.responses = np.concatenate([self.embeddings @ part for f in self.filters for part in f], axis=1)

    def logit(self, ids: np.ndarray) -> float:
        """Over the whole text; each filter's response to a word is looked up, not computed anew."""
        if not len(ids):
            return -30.0  # nothing in it can be toxic
        padded, share, total = np.concatenate([filled(ids), np.zeros((max(WIDTHS), PARTS), ids.dtype)]), shares(ids), 0.0
        many = self.filters[0].shape[2]
        for i in range(0, len(padded) - max(WIDTHS), AT_ONCE):
            n = min(AT_ONCE, len(padded) - max(WIDTHS) - i)
            column, pooled = 0, []
            responses = sum(self.responses[part] for part in padded[i : i + n + max(WIDTHS)].T)
            for width in WIDTHS:
                response = 0
                for k in range(width):
                    response = response + responses[k : k + n, column : column + many]
                    column += many
                pooled.append(response.reshape(-1, STRETCH, many).max(axis=1))
            total += share[i // STRETCH : (i + n) // STRETCH] @ np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights
        return float(total) + self.bias

    def scores(self, texts: list[str]) -> np.ndarray:
        """0 to 1; the threshold of the text's predicted language lies at one half."""
        logits = np.array([self.logit(word_ids(t)) for t in texts])
        if self.languages is not None and len(texts):
            logits = logits - np.array([self.thresholds.get(lang, 0.0) for lang in self.languages.predict(texts)["lang_pred"]])
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def parts(network: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Views of a network's embeddings, filters, output weights and bias, which lie in the rows of one table."""
    sizes = [*(width * SIZE * FILTERS for width in WIDTHS), FILTERS * len(WIDTHS), 1]
    *kernels, weights, bias, _ = np.split(network[BUCKETS:].reshape(-1), np.cumsum(sizes))
    return network[:BUCKETS], [k.reshape(-1, SIZE, FILTERS) for k in kernels], weights, bias


def untrained(rng: np.random.Generator) -> np.ndarray:
    values = sum(WIDTHS) * SIZE * FILTERS + FILTERS * len(WIDTHS) + 1
    network = np.zeros((BUCKETS - -values // SIZE, SIZE), np.float32)
    embeddings, kernels, weights, _ = parts(network)
    embeddings[1:] = rng.normal(0, 0.1, (BUCKETS, SIZE))[1:]
    for kernel in kernels:
        kernel[:] = rng.normal(0, 0.5, kernel.shape)
    weights[:] = rng.normal(0, 0.5, weights.shape)
    return network


def step(p: np.ndarray, seen: np.ndarray, gradient: np.ndarray, rows=slice(None), rate: float = 0.1) -> None:
    seen[rows] += gradient**2
    p[rows] -= rate * gradient / np.sqrt(seen[rows])


def sums_by(group: np.ndarray, rows: np.ndarray, groups: int) -> np.ndarray:
    """The sum of the ``rows`` of each group."""
    return np.stack([np.bincount(group, column, groups) for column in rows.T], axis=1).astype(np.float32)


def train(network: np.ndarray, seen: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, toxic: float, rng: np.random.Generator, batch: int = 32, decay: float = 1e-3) -> None:
    """Train ``network`` once on each text's word ids, by gradient descent with per-weight step sizes.

    ``seen`` has the sums of squared gradients, which set these sizes. ``toxic``
    is the share of toxic texts; both labels weigh the same in total.
    A filter's response is the largest within each stretch, averaged over the
    text, so it tells how much of a text is toxic. Max pooling passes a gradient
    back only to the words with the largest response.
    """
    (embeddings, kernels, weights, bias), (seen_embeddings, seen_kernels, seen_weights, seen_bias) = parts(network), parts(seen)
    balance, order, start = np.array([0.5 / (1 - toxic), 0.5 / toxic]), rng.permutation(len(texts)), 0
    lengths = np.cumsum([len(texts[i]) for i in order])
    while start < len(order):
        most = np.searchsorted(lengths, TOGETHER + (lengths[start - 1] if start else 0), "right")
        chosen = order[start : min(start + batch, max(start + 1, most))]
        start += len(chosen)
        ids = np.concatenate([*(filled(texts[i]) for i in chosen), np.zeros((max(WIDTHS), PARTS), np.uint16)])
        share = [shares(texts[i]) for i in chosen]
        of, share = np.repeat(np.arange(len(chosen)), [len(s) for s in share]), np.concatenate(share).astype(np.float32)
        n, begin = len(of) * STRETCH, (np.arange(len(of)) * STRETCH)[:, None]
        inputs, pooled, tops = sum(embeddings[part] for part in ids.T), [], []
        for kernel in kernels:
            response = sum(inputs[k : k + n] @ part for k, part in enumerate(kernel))
            tops.append(response.reshape(-1, STRETCH, FILTERS).argmax(axis=1) + begin)
            pooled.append(np.take_along_axis(response, tops[-1], axis=0))
        hidden = np.concatenate(pooled, axis=1)
        active = sums_by(of, np.maximum(hidden, 0) * share[:, None], len(chosen))
        error = (1 / (1 + np.exp(-np.clip(active @ weights + bias, -30, 30))) - labels[chosen]) * balance[labels[chosen]] / len(chosen)
        back = ((error[of] * share)[:, None] * weights * (hidden > 0)).astype(np.float32)
        step(weights, seen_weights, active.T @ error + decay * weights)
        step(bias, seen_bias, np.array([error.sum()]))
        touched, changes = [], []
        for j, (kernel, top) in enumerate(zip(kernels, tops)):
            part, gradient = back[:, j * FILTERS : (j + 1) * FILTERS], decay * kernel
            for k in range(len(kernel)):
                gradient[k] += np.einsum("sfe,sf->ef", inputs[top + k], part)
                touched.append((top + k).ravel())
                changes.append((part[:, :, None] * kernel[k].T[None]).reshape(-1, SIZE))
            step(kernel, seen_kernels[j], gradient)
        words, where = np.unique(np.concatenate(touched), return_inverse=True)
        change = sums_by(where, np.concatenate(changes), len(words))
        rows, where = np.unique(ids[words], return_inverse=True)
        total = decay * embeddings[rows] + sums_by(where.reshape(-1), np.repeat(change, PARTS, axis=0), len(rows))
        total[rows == 0] = 0
        step(embeddings, seen_embeddings, total, rows)


def threshold(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap that parts two counts of texts by logit with the fewest errors, a false alarm counting double."""
    places = np.flatnonzero(clean + toxic)
    missed = np.concatenate([[0], np.cumsum(toxic[places])])
    alarms = np.concatenate([np.cumsum(clean[places][::-1])[::-1], [0]])
    cost = missed + 2 * alarms
    at = int(np.flatnonzero(cost == cost.min()).mean())
    padded = np.concatenate([[places[0] - STEPS], places, [places[-1] + STEPS]])
    return float((padded[at] + padded[at + 1]) / 2 / STEPS - FURTHEST)


def train_on_all(marked: DataFrame, network: np.ndarray, seen: np.ndarray, toxic: float, epochs: int) -> np.ndarray:
    """Train ``network`` further on every row of ``marked`` (``text``, ``toxic``), ``epochs`` times on each.

    Each partition trains a copy on its own rows. Of each weight, the mean over
    the partitions that changed it counts, by their numbers of rows.
    """
    start = marked.sparkSession.sparkContext.broadcast((network, seen))
    columns = [f"v{i}" for i in range(SIZE)]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (own, own_seen), rng, number = (a.copy() for a in start.value), np.random.default_rng(5), 0
        for rows in batches:
            ids, labels = [word_ids(t) for t in rows["text"]], rows["toxic"].to_numpy()
            for _ in range(epochs):
                train(own, own_seen, ids, labels, toxic, rng)
            number += len(rows)
        changed = np.flatnonzero((own != start.value[0]).any(axis=1))
        yield pd.DataFrame(own[changed].astype(float), columns=columns).assign(place=changed, number=number)

    trained = in_small_batches(marked).mapInPandas(learn, ", ".join(f"{c} double" for c in columns) + ", place long, number long")
    means = trained.groupBy("place").agg(*((F.sum(F.col(c) * F.col("number")) / F.sum("number")).alias(c) for c in columns)).toPandas()
    network = network.copy()
    network[means["place"].to_numpy(int)] = means[columns]
    return network


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 1500, most_words: int = 5_000, epochs: int = 12) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``, ``lang``) as ``labels`` (``doc_id``, ``toxic``) marks them.

    Every labelled text trains the network. So that all partitions set out from
    one point, it is first trained in numpy on the ``per_label`` documents of
    each label that come first by a hash of their id, without those of over
    ``most_words`` words. Then each partition goes on with all of its texts, once
    or, where there are few, up to ``epochs`` times. Last,
    each predicted language gets the threshold that parts all its labelled texts
    best, or the common one where it has a single label. Without both labels
    every text scores below one half.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marked = staged(docs.where("text IS NOT NULL").select("doc_id", "text").join(known, "doc_id"), "labelled-texts")
    count, toxic = marked.agg(F.count("*"), F.avg("toxic")).first()
    if not count or toxic in (0, 1):
        return ToxicityModel(np.zeros((BUCKETS, 1), np.float32), [np.zeros((w, 1, 1), np.float32) for w in WIDTHS], np.zeros(len(WIDTHS), np.float32), -5.0)
    chosen = first_by_hash(marked.select("doc_id", "toxic"), "toxic", per_label).distinct()
    first = marked.join(F.broadcast(chosen), ["doc_id", "toxic"], "left_semi")
    first = first.where(F.regexp_count("text", F.lit(r"\s+")) < most_words).toPandas().sort_values(["doc_id", "toxic", "text"])
    rng = np.random.default_rng(5)
    network = untrained(rng)
    seen, ids, marks = np.full_like(network, 1e-4), [word_ids(t) for t in first["text"]], first["toxic"].to_numpy()
    for _ in range(epochs if 0 < marks.mean() < 1 else 0):
        train(network, seen, ids, marks, marks.mean(), rng)
    again = min(epochs, -(-ENOUGH // count))
    embeddings, kernels, weights, bias = parts(train_on_all(marked, network, seen, toxic, again))
    model = ToxicityModel(embeddings, kernels, weights, float(bias[0]), languages=fit_languages(docs))
    names = sorted({*model.languages.languages, UNKNOWN})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def logits(rows: pd.DataFrame) -> np.ndarray:
        texts, total = list(rows["text"]), np.zeros((len(names), 2, 2 * FURTHEST * STEPS + 1))
        found = np.clip([shared.value.logit(word_ids(t)) for t in texts], -FURTHEST, FURTHEST)
        spoken = np.searchsorted(names, shared.value.languages.predict(texts)["lang_pred"].to_numpy(str))
        np.add.at(total, (spoken, rows["toxic"].to_numpy(), np.rint((found + FURTHEST) * STEPS).astype(int)), 1)
        return total

    counts = summed(marked, (len(names), 2, 2 * FURTHEST * STEPS + 1), logits)
    common = threshold(*counts.sum(axis=0))
    model.thresholds = {lang: threshold(*own) if own.any(axis=1).all() else common for lang, own in zip(names, counts)}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from one half on) to every row of ``docs``, read from ``text`` alone.

    Texts are read whole; a null text or one without a word scores next to 0.
    Repeated rows get equal scores, an empty table gives no rows, and columns
    named like the added ones are replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(known.value.scores(list(texts)), dtype=float)

    scored = in_small_batches(docs).withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Exact top-k inner-product search with block-at-a-time pruning."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HITS = "query_id long, vec_id long, score long"


def stacked(vectors: pd.Series) -> np.ndarray:
    """Whole-number vectors as rows; a shorter vector has zeros in the places it lacks."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def wide(rows: np.ndarray, width: int) -> np.ndarray:
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products: in doubles where every sum stays below 2**53, else in whole numbers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def best(hits: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest scores of each query, ties to the smaller id."""
    hits = hits.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return hits[hits.groupby("query_id").cumcount() < k]


def search_tile(ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, asked: np.ndarray, k: int, block_rows: int) -> pd.DataFrame:
    """Search one range of vectors for one set of queries.

    Like vectors are first brought together, so that a block of consecutive
    rows has narrow limits in each dimension. A query cannot score more in a
    block than the sum, over dimensions, of its value times the block's limit
    on that side. Each query meets the blocks in falling order of that bound,
    scores them from their vectors, and is done once the next bound lies below
    its k-th score.
    """
    # Vectors lie near one of a few spread-out members; order by that member, then by id.
    guides = rows[:: max(1, len(rows) // 32)]
    order = np.lexsort((ids, products(rows, guides).argmax(axis=1)))
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(rows), block_rows)
    high, low = np.maximum.reduceat(rows, starts), np.minimum.reduceat(rows, starts)
    bound = products(np.maximum(asked, 0), high) + products(np.minimum(asked, 0), low)
    turn = np.argsort(-bound, axis=1, kind="stable")
    found = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
    least = np.full(len(queries), np.iinfo(np.int64).min)
    for step in range(len(starts)):
        block = turn[:, step]
        open_ = bound[np.arange(len(queries)), block] >= least
        if not open_.any():
            break
        new = [found]
        for b in np.unique(block[open_]):
            who = np.flatnonzero(open_ & (block == b))
            part = slice(starts[b], starts[b] + block_rows)
            scores = products(asked[who], rows[part])
            q, v = np.nonzero((scores >= least[who][:, None]) & (ids[part][None, :] != queries[who][:, None]))
            new.append(pd.DataFrame({"query_id": queries[who][q], "vec_id": ids[part][v], "score": scores[q, v]}))
        found = best(pd.concat(new), k)
        full = found.groupby("query_id")["score"].agg(["size", "min"])
        full = full[full["size"] == k]["min"]
        least[np.searchsorted(queries, full.index)] = full
    return found


def top_matches(
    vectors: DataFrame, is_query: str = "vec_id % 100 = 0", k: int = 10, scale: int = 1024,
    range_rows: int = 8192, query_rows: int = 2048, block_rows: int = 256,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query``
    holds are the queries, and every other row is a candidate. Components become
    floor(``scale`` * x), so scores are exact. Ties go to the smaller id, and a
    query with fewer candidates gets them all. Vectors that are null or hold a
    null, a NaN or an infinity take no part; nor do null ids. Repeated ids are
    rows of their own as candidates and one query, with the first vector in
    order. Other columns aren't read; an empty table gives no rows.

    Queries and vectors are cut into parts of bounded size, and each pair of
    parts is one group that prunes on its own, so no task holds either side
    whole. Only ``k`` rows per query leave a group.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = usable.select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))
    asked = rows.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    sizes = rows.agg(F.count("*").alias("all"), F.count_if(F.expr(is_query)).alias("asked")).first()
    ranges, parts = -(-sizes["all"] // range_rows) or 1, -(-sizes["asked"] // query_rows) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    # A repeated id may be very frequent, so rows are dealt by id and vector together.
    by_range = F.pmod(F.xxhash64("vec_id", "vector", F.monotonically_increasing_id()), F.lit(ranges)).cast("int")
    left = asked.withColumn("part", deal(parts)).withColumn("range", every(ranges))
    right = rows.withColumn("range", by_range).withColumn("part", every(parts))

    def tile(questions: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if questions.empty or candidates.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        questions = questions.sort_values("vec_id")
        a, b = stacked(questions["vector"]), stacked(candidates["vector"])
        width = max(a.shape[1], b.shape[1], 1)
        return search_tile(candidates["vec_id"].to_numpy(), wide(b, width), questions["vec_id"].to_numpy(), wide(a, width), k, block_rows)

    hits = left.groupBy("part", "range").cogroup(right.groupBy("part", "range")).applyInPandas(tile, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

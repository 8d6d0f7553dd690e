"""Exact top-k by inner product with the threshold algorithm.

Each block of candidates has one list a dimension, sorted by that component. A
query reads all lists in step, from the end that suits the sign of its own
component, and scores every candidate that it meets. The components at the
current depth bound the score of all candidates not met yet; once that bound is
below the kth best score, none of them can matter.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.llm.blocks import best_matches, best_of, matches, usable, whole_numbers
from siteprofile.llm.common import read

FIRST_DEPTH = 16


def threshold_index(c: np.ndarray, c_ids: np.ndarray, k: int):
    """Sort a block's components; returns the search for each query's best ``k`` candidates.

    ``c_ids`` ascend. The depth of a search doubles from step to step, so few steps are needed.
    """
    lists = np.argsort(c, axis=0, kind="stable")

    def search(queries: np.ndarray, q_ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Positions and integer scores of the best candidates of each query."""
        q, own = whole_numbers(queries, c)
        return [_best_by_threshold(vector, own, c_ids == i, lists, k) for vector, i in zip(q, q_ids)]

    return search


def _best_by_threshold(vector: np.ndarray, c: np.ndarray, met: np.ndarray, lists: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    n, used = len(c), np.flatnonzero(vector)
    at, scores = np.zeros(0, np.int64), np.zeros(0, c.dtype)
    low, high = 0, min(FIRST_DEPTH, n)
    while True:
        order = np.where(vector[used] > 0, lists[n - high : n - low][::-1][:, used], lists[low:high][:, used])
        new = np.zeros(n, bool)
        new[order.ravel()] = True
        new = np.flatnonzero(new & ~met) if len(used) else np.flatnonzero(~met)
        met[new] = True
        at, scores = np.concatenate([at, new]), np.concatenate([scores, c[new] @ vector])
        best = best_of(-scores, at, k)
        at, scores = at[best], scores[best]
        bound = (vector[used] * c[order[-1], used]).sum()
        if high == n or not len(used) or len(at) == k and bound < scores[-1]:
            return at, scores
        low, high = high, min(2 * high, n)


def top_inner_products(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's ``k`` highest inner products over components ``floor(scale * x)``: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are null, empty or
    hold a null or non-finite component take no part, nor do rows without an id.
    Ties go to the smaller ``vec_id``; rows that repeat an id count once. A query
    with fewer candidates gets them all. Scores beyond 64 bits stop at their limits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select("vec_id", whole.alias("vector"))

    def index(block):
        search = threshold_index(block["vector"], block["vec_id"], k)
        return lambda asked: matches(asked["vec_id"], block["vec_id"], search(asked["vector"], asked["vec_id"]))

    return best_matches(rows, is_query, index, k, "long", largest_first=True)


def embedding_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest integer inner products of every hundredth embedding with all others."""
    return top_inner_products(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

"""Approximate nearest neighbours by a few random projections and a kd-tree.

Vectors are projected to a few dimensions with normal (2-stable) random
directions, and each block indexes its projections in a kd-tree. A query meets
the tree's leaves in order of their distance in the projected space and verifies
the vectors there. The squared projected distance over the squared true distance
follows a chi-square law. The search ends when a vector nearer than the kth found
would, with high probability, have been met already.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.llm.blocks import best_matches, best_of, matches, usable
from siteprofile.llm.common import read

PROJECTIONS = 8
LEAF = 32
#: Chance of having met any one true neighbour when the search ends: the expected recall at least.
CONFIDENCE = 0.97


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value below which a chi-square variable with an even number of ``degrees`` falls with chance ``p``."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
    low, high = 0.0, 1.0
    while below(high) < p:
        high *= 2
    for _ in range(80):
        mid = (low + high) / 2
        low, high = (mid, high) if below(mid) < p else (low, mid)
    return high


def kd_leaves(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split at the median of the widest dimension until at most ``leaf`` points remain.

    Returns the points' order, the leaves' bounds in it, and the lower and upper corner of each leaf's box.
    """
    order, bounds, waiting = np.arange(len(points)), [], [(0, len(points))]
    while waiting:
        a, b = waiting.pop()
        if b - a <= leaf:
            bounds.append((a, b))
            continue
        own = points[order[a:b]]
        middle = (b - a) // 2
        order[a:b] = order[a:b][np.argpartition(own[:, np.ptp(own, axis=0).argmax()], middle)]
        waiting += [(a, a + middle), (a + middle, b)]
    bounds = np.array(sorted(bounds))
    sorted_points = points[order]
    return order, bounds, np.minimum.reduceat(sorted_points, bounds[:, 0]), np.maximum.reduceat(sorted_points, bounds[:, 0])


def projected_index(c: np.ndarray, c_ids: np.ndarray, k: int, confidence: float = CONFIDENCE, seed: int = 5):
    """Index a block's projections; returns the search for each query's ``k`` nearest candidates. ``c_ids`` ascend.

    Equal vectors stand in the tree once. The first ``k + 1`` of them can be a query's neighbours, so ties at any
    distance are settled by id, however many copies there are.
    """
    _, first, copy_of = np.unique(c, axis=0, return_index=True, return_inverse=True)
    by_copy = np.argsort(copy_of.ravel(), kind="stable")
    copies = np.append(np.searchsorted(copy_of.ravel()[by_copy], np.arange(len(first))), len(c))
    distinct = c[first]
    directions = np.random.default_rng(seed).standard_normal((c.shape[1], PROJECTIONS))
    order, bounds, low, high = kd_leaves(distinct @ directions)
    limit = chi_square_quantile(confidence, PROJECTIONS)

    def search(queries: np.ndarray, q_ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Positions and Euclidean distances of the candidates found for each query."""
        return [nearest(*asked) for asked in zip(queries, q_ids, queries @ directions)]

    def nearest(vector: np.ndarray, own: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        gap = (np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(1)
        leaves = np.argsort(gap, kind="stable")
        found, distances = np.zeros(0, np.int64), np.zeros(0)
        done, step = 0, 4
        while done < len(leaves) and (len(found) < k or gap[leaves[done]] <= limit * distances[-1] ** 2):
            take = leaves[done : done + step]
            points = np.concatenate([order[a:b] for a, b in bounds[take]])
            away = np.sqrt(((distinct[points] - vector) ** 2).sum(1))
            near = points if len(points) <= k else points[away <= np.partition(away, k)[k]]
            away = away if len(points) <= k else away[away <= np.partition(away, k)[k]]
            same = [by_copy[copies[p] : copies[p + 1]][: k + 1] for p in near]
            new, away = np.concatenate(same), np.repeat(away, [len(s) for s in same])
            other = c_ids[new] != own
            found, distances = np.concatenate([found, new[other]]), np.concatenate([distances, away[other]])
            best = best_of(distances, found, k)
            found, distances = found[best], distances[best]
            done, step = done + step, step * 2
        return found, distances

    return search


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 10) -> DataFrame:
    """Each query's ``k`` nearest vectors found, by Euclidean distance: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are null, empty, all
    zero or hold a null or non-finite component take no part, nor do rows without
    an id. Every other row is indexed. Ties go to the smaller ``vec_id``; rows
    that repeat an id count once. A query with fewer candidates gets them all.
    """
    vector = F.transform("embedding", lambda x: x.cast("double")).alias("vector")
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).where(F.exists("embedding", lambda x: x != 0)).select("vec_id", vector)

    def index(block):
        search = projected_index(block["vector"], block["vec_id"], k)
        return lambda asked: matches(asked["vec_id"], block["vec_id"], search(asked["vector"], asked["vec_id"]))

    return best_matches(rows, is_query, index, k, "double", largest_first=False)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one."""
    return nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

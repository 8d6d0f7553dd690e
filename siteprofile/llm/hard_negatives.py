"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are split into two halves, and each half has a small codebook. The pair of
nearest codewords names a vector's cell. For an anchor, every codeword bounds its
half of the score of all vectors in its cells: the product with the codeword plus
the anchor's length times the codeword's radius. A heap visits the cells in order
of the two bounds' sum. Once that sum falls below what is still wanted, the answer
is certain, and the other cells are left alone.

The first search finds each anchor's positives, its best matches of the same label.
The second finds the best rows of other labels whose score lies in a window below
each positive's.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteprofile.llm.blocks import as_long, best_of, one_per_id, search_blocks, usable, whole_numbers
from siteprofile.session import stored

CODEWORDS = 16
#: Vectors of a block that its codebooks are fitted to, at most; every vector is indexed.
SAMPLE = 4096
FIRST_ROWS = 256


def codebook(points: np.ndarray, words: int = CODEWORDS, rounds: int = 6, seed: int = 3) -> np.ndarray:
    """Cluster centres of a sample of ``points``."""
    rng = np.random.default_rng(seed)
    points = points[rng.permutation(len(points))[:SAMPLE]]
    centres = points[:words].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(0)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)


class CellIndex:
    """A block's vectors by cell, with the codewords and radii of both halves."""

    def __init__(self, vectors: np.ndarray):
        middle = vectors.shape[1] // 2
        self.parts, codes = [slice(0, middle), slice(middle, None)], []
        self.centres, self.radii = [], []
        for part in self.parts:
            own = vectors[:, part]
            centres = codebook(own)
            nearest = _nearest(own, centres)
            radii = np.zeros(len(centres))
            np.maximum.at(radii, nearest, np.sqrt(((own - centres[nearest]) ** 2).sum(1)))
            codes.append(nearest)
            self.centres.append(centres)
            self.radii.append(radii)
        cell = codes[0] * len(self.centres[1]) + codes[1]
        self.order = np.argsort(cell, kind="stable")
        self.bounds = np.searchsorted(cell[self.order], np.arange(len(self.centres[0]) * len(self.centres[1]) + 1))

    def visit(self, q: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows in order of their cells' bounds, in growing portions, each with a bound on the scores of all later rows."""
        sums = [c @ q[p] + np.sqrt((q[p] ** 2).sum()) * r for p, c, r in zip(self.parts, self.centres, self.radii)]
        first, second = (np.argsort(-s, kind="stable") for s in sums)
        a, b = (s[o] * 1.0 for s, o in zip(sums, (first, second)))
        slack = 1e-9 * (np.abs(a).max() + np.abs(b).max()) + 1e-9  # above the rounding of the sums
        heap, rows, size, wanted = [(-(a[0] + b[0]), 0, 0)], [], 0, FIRST_ROWS
        while heap:
            _, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-(a[i + 1] + b[0]), i + 1, 0))
            if j + 1 < len(b):
                heapq.heappush(heap, (-(a[i] + b[j + 1]), i, j + 1))
            cell = first[i] * len(b) + second[j]
            rows.append(self.order[self.bounds[cell] : self.bounds[cell + 1]])
            size += len(rows[-1])
            if size >= wanted or not heap:
                yield np.concatenate(rows), -heap[0][0] + slack if heap else -np.inf
                rows, size, wanted = [], 0, 2 * wanted


def _positives(index: CellIndex, block: dict, n: int):
    """The search for the ``n`` best rows of each anchor's own label."""

    def search(asked: dict) -> dict:
        out = []
        queries, vectors = whole_numbers(asked["vector"], block["vector"])
        for anchor, label, plain, q in zip(asked["vec_id"].tolist(), asked["label"], asked["vector"], queries):
            at, scores = np.zeros(0, np.int64), np.zeros(0, q.dtype)
            for rows, bound in index.visit(plain):
                rows = rows[(block["label"][rows] == label) & (block["vec_id"][rows] != anchor)]
                at, scores = np.concatenate([at, rows]), np.concatenate([scores, vectors[rows] @ q])
                best = best_of(-scores, at, n)
                at, scores = at[best], scores[best]
                if len(at) == n and bound < scores[-1]:
                    break
            out += zip([anchor] * len(at), block["vec_id"][at].tolist(), as_long(scores).tolist())
        return _columns(out, "anchor_id", "positive_id", "score")

    return search


def _negatives(index: CellIndex, block: dict, n: int, low: int, high: int):
    """The search for the ``n`` best rows of other labels in the window below each of an anchor's positive scores."""

    def search(asked: dict) -> dict:
        out = []
        queries, vectors = whole_numbers(asked["vector"], block["vector"], spare=100)
        for anchor, label, limits, plain, q in zip(asked["vec_id"].tolist(), asked["label"], asked["positive_scores"], asked["vector"], queries):
            found = {p: (np.zeros(0, np.int64), np.zeros(0, q.dtype)) for p in limits if low * p <= high * p}
            open_windows = set(found)
            for rows, bound in index.visit(plain):
                rows = rows[block["label"][rows] != label]
                new = vectors[rows] @ q
                for p in [*open_windows]:
                    fits = (low * p <= 100 * new) & (100 * new <= high * p)
                    at, scores = np.concatenate([found[p][0], rows[fits]]), np.concatenate([found[p][1], new[fits]])
                    best = best_of(-scores, at, n)
                    found[p] = at[best], scores[best]
                    if 100 * bound < low * p or len(best) == n and bound < scores[best[-1]]:
                        open_windows.remove(p)
                if not open_windows:
                    break
            for p, (at, scores) in found.items():
                out += zip([anchor] * len(at), [p] * len(at), block["vec_id"][at].tolist(), as_long(scores).tolist())
        return _columns(out, "anchor_id", "positive_score", "negative_id", "negative_score")

    return search


def _columns(rows: list[tuple], *names: str) -> dict:
    return {name: np.array([r[k] for r in rows], np.int64) for k, name in enumerate(names)}


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """The hardest negatives of each anchor that are still clearly below a positive.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Scores are inner products over components
    ``floor(scale * x)``. An anchor's positives are its ``positives`` best matches of the same label. For each of
    them, up to ``negatives`` rows of another label are returned, best first, whose score is at least ``low`` and at
    most ``high`` percent of the positive's: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Rows with a null label, id or vector, an empty vector, or a null or non-finite component take no part. Ties go to
    the smaller ``vec_id``, and rows that repeat an id count once. A positive without such rows, as any with a score
    below 0, gives none.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = one_per_id(rows.select("vec_id", whole, F.col("label").cast("long").alias("label")))
    anchors = rows.where(is_anchor)

    found = search_blocks(rows, anchors, lambda block: _positives(CellIndex(block["vector"]), block, positives), "anchor_id long, positive_id long, score long")
    best = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "positive_id"))
    pairs = found.withColumn("place", best).where(F.col("place") <= positives).select("anchor_id", "positive_id", F.col("score").alias("positive_score"))
    pairs = stored(pairs, "positives")

    limits = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    asked = anchors.join(limits, "vec_id")
    schema = "anchor_id long, positive_score long, negative_id long, negative_score long"
    candidates = rows.withColumn("positive_scores", F.expr("cast(null as array<long>)"))
    found = search_blocks(candidates, asked, lambda block: _negatives(CellIndex(block["vector"]), block, negatives, low, high), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.col("negative_score").desc(), "negative_id"))
    hardest = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return pairs.join(hardest, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

"""Quality classifier: gradient-boosted trees over statistics of a document's text.

Statistics are worked out for whole chunks of texts at once. Trees are grown on
histograms of at most 64 bins a statistic. They are stored as full binary trees
in flat arrays, so scoring is a few array lookups for all rows and trees together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from siteprofile.llm.common import read, row_texts, substring_hashes, text_chunks, whole_rows, word_ranges

#: Labelled documents to learn from, at most. Their statistics are all that reaches the driver (2 MB).
MOST_LABELLED = 20_000
STATISTICS = (
    "log_words", "word_length", "word_length_spread", "capitals", "digits", "marks", "signs", "beyond_ascii",
    "line_breaks", "distinct_words", "repeated_next", "commonest_word", "words_with_signs", "capital_words", "log_line_length",
)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text; all zero for texts without words."""
    size = np.diff(offsets)

    def share(mask: np.ndarray) -> np.ndarray:
        return _sums(mask, offsets) / np.maximum(size, 1)

    starts, ends, bounds = word_ranges(data, offsets)
    n = np.diff(bounds)
    some = np.maximum(n, 1)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    capital = letter & (data < 97)
    digit = (data >= 48) & (data <= 57)
    mark = np.isin(data, np.frombuffer(b".,;:'\"?-()", np.uint8))
    sign = (data > 32) & (data < 127) & ~(letter | digit | mark)
    length = (ends - starts).astype(float)
    mean = _sums(length, bounds) / some
    spread = np.sqrt(np.maximum(_sums(length**2, bounds) / some - mean**2, 0))
    hashes = substring_hashes(data, starts, ends)
    text = np.repeat(np.arange(len(n)), n)
    same_text = text[1:] == text[:-1]
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & same_text]) if len(hashes) else np.zeros(0, bool)
    # Words of a text in one run: the text above, 44 bits of the hash below.
    ordered = np.sort((text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, bool)
    runs = np.diff(np.append(np.flatnonzero(new), len(ordered)))
    most = np.zeros(len(n))
    np.maximum.at(most, (ordered[new] >> np.uint64(44)).astype(np.int64), runs)
    signs, capitals = (np.concatenate([[0], np.cumsum(m)]) for m in (sign, capital))
    lines = _sums(data == 10, offsets)
    columns = [
        np.log1p(n), mean, spread, share(capital), share(digit), share(mark), share(sign), share(data > 127),
        lines / some, _sums(new, bounds) / some, _sums(again, bounds) / some, most / some,
        _sums(signs[ends] > signs[starts], bounds) / some, _sums(capitals[ends] - capitals[starts] > 1, bounds) / some, np.log1p(n / (lines + 1)),
    ]
    return np.where(n[:, None] > 0, np.column_stack(columns), 0.0)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)


@dataclass
class Forest:
    """Full binary trees of equal depth; row t of each array is a tree, level by level."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = np.arange(len(self.feature)), self.feature.shape[1]
        node = np.zeros((len(x), len(trees)), np.int64)
        rows = np.arange(len(x))[:, None]
        for _ in range(inner.bit_length()):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.threshold[trees, node])
        return 1 / (1 + np.exp(-(self.start + self.value[trees, node - inner].sum(1))))


def fit_forest(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 2.0) -> Forest:
    """Boost trees on the logistic loss. With one kind of label only, or no rows, scores are constant."""
    inner, leaves = 2**depth - 1, 2**depth
    share = (y.sum() + 1) / (len(y) + 2)
    forest = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), float(np.log(share / (1 - share))))
    if not len(y):
        return forest
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
    margin = np.full(len(y), forest.start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f, c in enumerate(cuts):
                if not len(c):
                    continue
                key = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(key, w, width * bins).reshape(width, bins).cumsum(1) for w in (gradient, curvature))
                gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                gain = np.where((h > 1) & (h[:, -1:] - h > 1), gain, 0)[:, : len(c)]
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best
                best = np.where(better, gain[np.arange(width), at], best)
                nodes = first + np.flatnonzero(better)
                forest.feature[t, nodes], forest.threshold[t, nodes] = f, c[at[better]]
            node = 2 * node + 1 + (x[np.arange(len(y)), forest.feature[t, node]] > forest.threshold[t, node])
        leaf = node - inner
        forest.value[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, curvature, leaves) + ridge)
        margin += forest.value[t, leaf]
    return forest


def held_out(doc_id: Column) -> Column:
    """Documents kept out of learning: a third, chosen by a checksum of their id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Forest:
    """Fit on up to ``most`` labelled documents, chosen by a hash of their id; those held out take no part."""
    known = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("_quality"))
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "_quality").limit(most))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_chunks(batch):
                x = text_statistics(data, offsets)
                part = batch.column(1).slice(lo, len(x))
                yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), part], ["x", "y"])

    rows = docs.select("doc_id", "text").join(known, "doc_id").select("text", F.col("_quality").cast("double")).mapInArrow(run, "x array<double>, y double").limit(2 * most).toArrow()
    x = rows.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    return fit_forest(x, rows.column("y").to_numpy())


def _scored(rows: DataFrame, forest: Forest, texts: Callable[[pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """The first column of ``rows`` and its text's ``score``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_chunks(texts(batch)):
                scores = forest.scores(text_statistics(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, len(scores)), pa.array(scores)], [name, "score"])

    name = rows.columns[0]
    return rows.mapInArrow(run, StructType([StructField(name, rows.schema[0].dataType), StructField("score", DoubleType())]))


def score_quality(docs: DataFrame, forest: Forest) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better).

    Null and empty texts are scored like texts without words; repeated rows each give a row.
    """
    return _scored(docs.select("doc_id", "text"), forest, lambda batch: batch)


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject (score of 0.5 or more), with their columns as they were."""
    scored = _scored(whole_rows(docs), learn_quality(docs, labels), lambda batch: row_texts(batch.column(0)))
    return scored.where("score >= 0.5").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class of every document."""
    docs = read(spark, folder, "documents")
    scored = score_quality(docs, learn_quality(docs, read(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

"""Search a stated query set over all vectors, block by block.

Vectors are dealt to blocks of bounded size, and every query is sent to every
block. A task indexes its block once, streams the queries past it and returns
each one's best candidates there; the best of all blocks follow from a ranking
for each query. No pair of rows is ever written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteprofile.session import stored

#: Vectors in a block at most, on average. Small tables get smaller blocks, down to ``FEWEST``, so that all cores have work.
MOST, FEWEST = 32_768, 2_048

#: The columns of some rows: ``vector`` is a matrix, the others are arrays.
Rows = dict[str, np.ndarray]
#: Indexes a block's rows, in order of ``vec_id``, and returns the search that answers a batch of queries.
Indexer = Callable[[Rows], Callable[[Rows], dict]]


def usable(vector: Column) -> Column:
    """Not null, not empty, and every component a finite number."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf"))
    return vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False)))


def one_per_id(vectors: DataFrame) -> DataFrame:
    """One row for each ``vec_id``, written down; of rows that repeat an id the smallest counts."""
    rest = [c for c in vectors.columns if c != "vec_id"]
    return stored(vectors.groupBy("vec_id").agg(F.min(F.struct(*rest)).alias("row")).select("vec_id", "row.*"), "vectors")


def _by_length(parts: list[pa.RecordBatch]) -> Iterator[tuple[int, Rows]]:
    """Rows with vectors of one length at a time."""
    table = pa.Table.from_batches(parts).combine_chunks()
    lengths = table.column("vector").combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    for n in np.unique(lengths).tolist():
        rows = table.filter(pa.array(lengths == n)).combine_chunks()
        columns = {c: np.array(rows.column(c).to_pylist(), object) if pa.types.is_list(rows.schema.field(c).type) else rows.column(c).to_numpy() for c in rows.column_names if c != "vector"}
        flat = pa.concat_arrays(rows.column("vector").chunks).flatten().to_numpy(zero_copy_only=False)
        yield n, columns | {"vector": flat.reshape(-1, n)}


def search_blocks(candidates: DataFrame, queries: DataFrame, index: Indexer, schema: str) -> DataFrame:
    """What ``index`` finds for every query in every block of candidates, as rows of ``schema``.

    Both tables have ``vec_id``, ``vector`` (doubles) and the same further columns. Vectors meet only those of their length.
    """
    n, cores = candidates.count(), int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-n // MOST), min(cores, n // FEWEST))
    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    columns = candidates.columns
    rows = candidates.select(own, F.lit(False).alias("asks"), *columns).unionByName(queries.select(every, F.lit(True).alias("asks"), *columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, searches = None, [], None
        for batch in batches:
            key = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy(zero_copy_only=False)
            edges = [0, *(np.flatnonzero(np.diff(key)) + 1).tolist(), len(key)]
            for lo, hi in zip(edges[:-1], edges[1:]):
                if hi == lo:
                    continue
                if key[lo] // 2 != block:
                    block, parts, searches = key[lo] // 2, [], None
                part = batch.slice(lo, hi - lo).select(columns)
                if not key[lo] % 2:
                    parts.append(part)
                elif parts or searches:
                    if searches is None:
                        searches, parts = {length: index(own) for length, own in _by_length(parts)}, []
                    for length, asked in _by_length([part]):
                        if length in searches:
                            yield pa.RecordBatch.from_pydict(searches[length](asked), found)

    from pyspark.sql.pandas.types import to_arrow_schema

    found = to_arrow_schema(candidates.sparkSession.createDataFrame([], schema).schema)
    return rows.repartitionById(blocks, "block").sortWithinPartitions("block", "asks", "vec_id").mapInArrow(run, schema)


def best_matches(vectors: DataFrame, is_query: Column, index: Indexer, k: int, score_type: str, largest_first: bool) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``.

    ``vectors`` has ``vec_id`` and ``vector``. A row is no candidate for its own id, and rows that repeat an id count once.
    """
    vectors = one_per_id(vectors)
    found = search_blocks(vectors, vectors.where(is_query), index, f"query_id long, vec_id long, score {score_type}")
    order = F.col("score").desc() if largest_first else F.col("score")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matches(query_ids: np.ndarray, vec_ids: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]]) -> dict:
    """Columns for the positions and scores found for each query."""
    at = np.concatenate([a for a, _ in best])
    return {"query_id": np.repeat(query_ids, [len(a) for a, _ in best]), "vec_id": vec_ids[at], "score": as_long(np.concatenate([s for _, s in best]))}


def best_of(scores: np.ndarray, positions: np.ndarray, k: int) -> np.ndarray:
    """Indices of the ``k`` smallest ``(score, position)`` pairs, in order."""
    if len(scores) > k:
        limit = np.partition(scores, k - 1)[k - 1]
        near = np.flatnonzero(scores <= limit)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((positions[near], scores[near]))][:k]


def whole_numbers(a: np.ndarray, b: np.ndarray, spare: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Two matrices of whole numbers in a form in which products of their rows, times ``spare``, are exact.

    Sums below 2**53 are exact in doubles; larger ones are worked out in Python's integers.
    """
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] * spare < 2.0**53:
        return a, b
    return tuple(np.vectorize(int, otypes=[object])(m) for m in (a, b))


def as_long(scores: np.ndarray) -> np.ndarray:
    """Python's integers as 64-bit ones, those beyond the range at its ends; other numbers stay."""
    return scores if scores.dtype != object else np.clip(scores, -(1 << 63), (1 << 63) - 1).astype(np.int64)

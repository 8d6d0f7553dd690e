"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteprofile.session import stored

#: Edges that one task connects by itself, which takes some 100 MB.
TASK_EDGES = 1_000_000


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges (a, b)`` but the roots themselves; a root is its component's smallest node.

    Nodes are longs, and ``edges`` is read twice. Tasks first connect the edges
    that they happen to hold, which leaves at most one edge for each node of a task.
    If there were several tasks, two steps then alternate until nothing changes:
    every node hands its larger neighbours, then its smaller ones, to the smallest
    of them. The number of rounds grows with the logarithm of a component's width.
    Rows at hot nodes are only grouped with partial results or joined, never gathered.
    """
    edges, seen = edges.where("a <> b").select("a", "b"), None
    tasks = edges.count() // TASK_EDGES + 1
    edges = stored(edges.coalesce(tasks).mapInArrow(_connect_parts, "a long, b long"), "connected-parts")
    while tasks > 1:
        both = edges.select("a", "b").union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("b"))
        others = down.join(least.withColumnRenamed("b", "m"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(least.union(others).distinct(), "components")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _connect_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect up to ``TASK_EDGES`` edges at a time."""
    parts, n = [], 0
    for batch in batches:
        if n + batch.num_rows > TASK_EDGES and parts:
            yield _stars(parts)
            parts, n = [], 0
        parts.append(batch)
        n += batch.num_rows
    if n:
        yield _stars(parts)


def _stars(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One edge from every node to the smallest that its edges lead to, which has none itself."""
    ends = [np.concatenate([part.column(k).to_numpy() for part in parts]) for k in (0, 1)]
    nodes, places = np.unique(np.concatenate(ends), return_inverse=True)
    a, b = places.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    own = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[root[own]])], ["a", "b"])

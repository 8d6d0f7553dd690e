"""Near-duplicate documents: SetSketch registers find candidates, full shingle sets decide.

A text's set holds the hashes of its word shingles. A register is the smallest
of exponentially distributed values of the set's members, kept as a whole power
of ``POWER``; two sets agree in a register about as often as their similarity
says, and the register of a union is the larger of two. Runs of registers (bands)
are hashed to buckets, and sets that share a bucket are candidates.

A bucket may hold a third of all sets, so its pairs are never listed. First every
set is compared with the most central one of each of its buckets, which connects
most of a group at once. Sets that share a bucket and are still not connected are
then compared in tiles: a task holds two blocks of sets, works out which are
similar, and returns one link for any two components. Every pair of a bucket is
compared or already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.llm.common import lower_ascii, mix, read, substring_hashes, text_chunks, word_ranges
from siteprofile.operators.components import components
from siteprofile.session import stored

#: A pair at similarity 0.8 shares none of 40 bands of 6 registers in 5 of a million cases, at 0.9 in none of 10**13.
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
RATE, POWER, LARGEST = 20.0, 1.001, (1 << 16) - 1
#: Pairs whose estimate lies this far below the threshold (over 5 standard errors) are not compared in full.
MARGIN = 0.15
#: Sets and bytes of shingles in a block, on average at most.
TILE, TILE_BYTES = 1024, 32 << 20
#: Sets to look up by broadcast at most (16 MB); beyond it Spark joins them by shuffle.
MOST_BROADCAST = 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts end to end, and each text's bounds in them.

    A text with fewer than ``width`` words has its whole sequence of words as its only shingle.
    """
    data = lower_ascii(data)
    starts, ends, bounds = word_ranges(data, offsets)
    words = substring_hashes(data, starts, ends)
    n = np.diff(bounds)
    joined, short = words.copy(), {}
    for k in range(1, width):
        short[k] = joined
        joined = np.append(mix(joined[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[k:]), np.zeros(min(1, len(joined)), np.uint64))[: len(words) - k]
    sets = []
    for i, k in enumerate(n):
        if k >= width:
            sets.append(np.unique(joined[bounds[i] : bounds[i + 1] - width + 1]))
        else:
            sets.append(short[k][bounds[i] : bounds[i] + 1] if k else words[:0])
    return np.concatenate(sets) if sets else words, np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers, one row for each set.

    Every member makes a stream of points in time and deals each to a random
    register, which keeps its earliest. A member is dropped once its stream is
    past the latest of its set's registers, so large sets take few points a member.
    """
    n_sets = len(bounds) - 1
    first = np.full(n_sets * REGISTERS, np.inf)
    own = np.repeat(np.arange(n_sets), np.diff(bounds))
    state, time = hashes.copy(), np.zeros(len(hashes))
    for step in count(1):
        if not len(state):
            break
        draw = mix(state + np.uint64(step * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(20)).astype(float) + 0.5) / 2.0**44) / (RATE * REGISTERS)
        register = ((draw & np.uint64(0xFFFFF)) * np.uint64(REGISTERS) >> np.uint64(20)).astype(np.int64)
        np.minimum.at(first, own * REGISTERS + register, time)
        if step < 8 or step % 16 == 0:
            latest = first.reshape(n_sets, REGISTERS).max(1)
            on = time < latest[own]
            state, time, own = state[on], time[on], own[on]
    with np.errstate(divide="ignore"):
        powers = np.floor(1 - np.log(first) / np.log(POWER))
    return np.clip(np.nan_to_num(powers, neginf=0), 0, LARGEST).astype(np.uint16).reshape(n_sets, REGISTERS)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketches), 1))
    for part in np.moveaxis(sketches.reshape(-1, BANDS, ROWS), 2, 0):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64))
    return keys.view(np.int64)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The similarity that makes the registers' comparisons likeliest, given both sets' sizes.

    With ``u`` and ``v`` the sizes' shares of their sum, a register of ``a`` is the larger with chance ``u - vJ``,
    that of ``b`` with ``v - uJ``, and they agree with chance ``J``; the best ``J`` is the smaller root of a quadratic.
    """
    u = n_a / (n_a + n_b)
    v = 1 - u
    same, more, n = (a == b).sum(1), (a > b).sum(1), b.shape[1]
    half = ((u**2 + v**2) * same + more * v**2 + (n - same - more) * u**2) / 2
    product = u * v
    return (half - np.sqrt(np.maximum(half**2 - product**2 * n * same, 0))) / (product * n)


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_id, bands``; equal sets share a ``set_id``, and texts without words have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_chunks(batch):
                hashes, bounds = shingle_sets(data, offsets, width)
                sizes = np.diff(bounds)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
                ids = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                part = batch.slice(lo, len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(sizes), pa.array(ids, mask=sizes == 0), pa.array(list(band_keys(registers(hashes, bounds))), pa.list_(pa.int64()))],
                    ["doc_id", "text_key", "n_shingles", "set_id", "bands"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, set_id long, bands array<long>")


def full_sets(docs: DataFrame, chosen: DataFrame, width: int) -> DataFrame:
    """``set_id, registers, shingles`` for the texts whose key is in ``chosen (text_key, set_id)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_chunks(batch):
                hashes, bounds = shingle_sets(data, offsets, width)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(1).slice(lo, len(bounds) - 1),
                        pa.array([r.tobytes() for r in registers(hashes, bounds)], pa.binary()),
                        pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    ],
                    ["set_id", "registers", "shingles"],
                )

    keyed = docs.select("text", F.xxhash64("text").alias("text_key"))
    if chosen.count() <= MOST_BROADCAST:
        chosen = F.broadcast(chosen)
    texts = keyed.join(chosen, "text_key").select("text", "set_id")
    return texts.mapInArrow(run, "set_id long, registers binary, shingles binary").dropDuplicates(["set_id"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs (a, b)`` whose sets share at least ``percent`` of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1024):
                part = batch.slice(lo, 1024)
                left, right = ([np.frombuffer(s.as_py(), np.uint64) for s in part.column(k)] for k in (3, 5))
                first, second = (np.frombuffer(b"".join(part.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (2, 4))
                n_a, n_b = (np.array([len(s) for s in side]) for side in (left, right))
                near = estimated_similarity(first, second, n_a, n_b) >= percent / 100 - MARGIN
                for i in np.flatnonzero(near):
                    common = len(np.intersect1d(left[i], right[i], assume_unique=True))
                    near[i] = 100 * common >= percent * (n_a[i] + n_b[i] - common)
                yield part.select(["a", "b"]).filter(pa.array(near))

    side = lambda name: sets.select(F.col("set_id").alias(name), F.col("registers").alias(f"{name}_registers"), F.col("shingles").alias(f"{name}_shingles"))
    joined = pairs.join(side("b"), "b").join(side("a"), "a")
    return joined.select("a", "b", "a_registers", "a_shingles", "b_registers", "b_shingles").mapInArrow(run, "a long, b long")


def connect_sets(docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, root`` for the sets that are linked, directly or through others, with a set of smaller id."""
    # Copies make one row from here on, so that a large group of them burdens no bucket.
    single = sketches.where("n_shingles > 0").groupBy("set_id").agg(*[F.first(c).alias(c) for c in ("n_shingles", "bands")], F.min("text_key").alias("text_key"))
    single = stored(single, "single-sets")
    rows = single.select("set_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("mates")).where("mates > 1")
    members = stored(rows.join(shared, "bucket"), "bucket-members")
    # Sets with many bucket mates are central: comparing with them first connects most of a group at once.
    ties = members.groupBy("set_id").agg(F.sum("mates").alias("ties"))
    members = members.drop("mates").join(ties, "set_id")
    chosen = single.select("text_key", "set_id").join(ties, "set_id", "left_semi")
    sets = stored(full_sets(docs, stored(chosen, "candidate-texts"), width), "candidate-sets")
    central = members.groupBy("bucket").agg(F.max(F.struct("ties", "set_id", "n_shingles")).alias("center"))
    alike = F.least("n_shingles", "center.n_shingles") * 100 >= F.greatest("n_shingles", "center.n_shingles") * percent
    pairs = (
        members.join(central, "bucket")
        .where((F.col("set_id") != F.col("center.set_id")) & alike)
        .select(F.least("set_id", "center.set_id").alias("a"), F.greatest("set_id", "center.set_id").alias("b"))
        .distinct()
    )
    links = stored(similar_pairs(pairs, sets, percent), "links")
    roots = components(links)
    rooted = stored(_rooted(members, roots), "rooted-members")
    unsettled = rooted.groupBy("bucket").agg(F.min("root").alias("lo"), F.max("root").alias("hi"), F.min("set_id").alias("first")).where("lo < hi")
    unsettled = stored(rooted.join(unsettled.select("bucket", "first"), "bucket").select("set_id", "root", "first").distinct(), "unsettled-sets")
    more = stored(compare_tiles(unsettled, sets, percent), "more-links")
    return roots if more.isEmpty() else components(roots.union(more).toDF("a", "b"))


def compare_tiles(unsettled: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links between sets of different ``root`` that can be reached from each other through shared buckets.

    ``unsettled`` has ``set_id, root, first``, the last being a set of the same bucket. Sets that hang together in
    this way are dealt to blocks, and every two blocks make a tile.
    """
    groups = components(unsettled.select(F.col("set_id").alias("a"), F.col("first").alias("b")))
    own = _rooted(unsettled.select("set_id", F.col("root").alias("part")).distinct(), groups).join(sets, "set_id")
    size = own.groupBy("root").agg(F.greatest(F.count(F.lit(1)) / TILE, F.sum(F.length("shingles")) / TILE_BYTES).alias("blocks"))
    own = own.join(size.withColumn("blocks", F.ceil("blocks").cast("int")), "root")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int").alias("block")
    tiles = own.select("root", "set_id", "part", "registers", "shingles", block, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "set_id", "part", "registers", "shingles"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows = None, []
        for batch in batches:
            for lo in range(0, batch.num_rows, 1024):
                for row in zip(*(c.to_pylist() for c in batch.slice(lo, 1024).columns)):
                    if row[:3] != tile:
                        if len(rows) > 1:
                            yield tile_links(rows, percent)
                        tile, rows = row[:3], []
                    rows.append(row[3:])
        if len(rows) > 1:
            yield tile_links(rows, percent)

    keys = ["root", "i", "j"]
    return tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def tile_links(rows: list[tuple], percent: int) -> pa.RecordBatch:
    """One link for any two components with similar sets in a tile; ``rows`` hold block, set, component, registers and shingles."""
    blocks, ids, parts = (np.array([r[k] for r in rows]) for k in range(3))
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    sketches = np.frombuffer(b"".join(r[3] for r in rows), np.uint16).reshape(-1, REGISTERS)
    sets = [np.frombuffer(r[4], np.uint64) for r in rows]
    sizes = np.array([len(s) for s in sets])
    near = np.zeros((len(left), len(right)), bool)
    for k, i in enumerate(left):
        other = np.flatnonzero((parts[right] != parts[i]) & (np.minimum(sizes[right], sizes[i]) * 100 >= np.maximum(sizes[right], sizes[i]) * percent))
        if len(other):
            to = right[other]
            near[k, other] = estimated_similarity(sketches[i], sketches[to], np.full(len(to), sizes[i]), sizes[to]) >= percent / 100 - MARGIN
    left, right, near = left[near.any(1)], right[near.any(0)], near[near.any(1)][:, near.any(0)]
    if len(left):
        common = common_members([sets[i] for i in left], [sets[i] for i in right])
        near &= 100 * common >= percent * (sizes[left][:, None] + sizes[right] - common)
    i, j = np.nonzero(near)
    a, b = left[i], right[j]
    _, one = np.unique(np.stack([np.minimum(parts[a], parts[b]), np.maximum(parts[a], parts[b])]), axis=1, return_index=True)
    return pa.RecordBatch.from_arrays([pa.array(ids[a[one]], pa.int64()), pa.array(ids[b[one]], pa.int64())], ["a", "b"])


def common_members(left: list[np.ndarray], right: list[np.ndarray], width: int = 8192) -> np.ndarray:
    """Sizes of the intersections of all sets of two lists, as products of 0/1 matrices ``width`` members wide."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    out = np.zeros((len(left), len(right)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        members, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(shared, members), max(0, len(shared) - 1))
        known = shared[at] == members if len(shared) else np.zeros(len(members), bool)
        order = np.argsort(at[known], kind="stable")
        return at[known][order], owner[known][order]

    sides = [(*places(side), len(side)) for side in (left, right)]
    for lo in range(0, len(shared), width):
        matrices = []
        for at, owner, n in sides:
            a, b = np.searchsorted(at, [lo, lo + width])
            matrix = np.zeros((n, width), np.float32)
            matrix[owner[a:b], at[a:b] - lo] = 1
            matrices.append(matrix)
        out += matrices[0] @ matrices[1].T
    return out.astype(np.int64)


def _rooted(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    sketches = stored(sketch_documents(docs, width), "sketches")
    return _rooted(sketches.drop("bands"), connect_sets(docs, sketches, width, percent))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked: ``doc_id, n_shingles, component_id, kept``.

    Words are lower-cased (A to Z) runs without white space. Two texts are linked
    if their sets of ``width``-word shingles share at least ``percent`` of their
    union, and ``component_id`` is the smallest ``doc_id`` that can be reached.
    Null texts and texts without words are linked with nothing. Rows that repeat a
    ``doc_id`` each give a row. A null ``doc_id`` never names a component unless
    all ids there are null, and is kept only then.
    """
    rows = _grouped(docs, width, percent)
    # Written before the join, so that Spark can spread the rows of a large group over several tasks.
    groups = rows.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("smallest"), F.count(F.lit(1)).alias("n"))
    groups = stored(groups.where("n > 1").drop("n"), "groups")
    found = rows.join(groups, "root", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, that of the smallest ``doc_id``; columns stay as they were.

    Only the ids of documents to drop are joined with the texts. A row that is repeated whole stays once.
    """
    rows = _grouped(docs, width, percent).where("root is not null").select("root", F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key").alias("own"))
    first = stored(rows.groupBy("root").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "groups")
    copies = stored(
        rows.join(first, "root").groupBy("own").agg(F.max(F.col("own") == F.col("first")).alias("stays"), F.count(F.lit(1)).alias("n")).where("not stays or n > 1"), "copies"
    ).select("own.doc_id", "own.text_key", "stays")
    if copies.count() <= MOST_BROADCAST:
        copies = F.broadcast(copies)

    def is_copy(of: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(of["doc_id"]) & (F.xxhash64(docs["text"]) == of["text_key"])

    single = docs.join(copies, is_copy(copies), "left_anti")
    repeated = copies.where("stays")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, is_copy(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by pairs of words."""
    return near_duplicate_groups(read(spark, folder, "documents"), width=2)

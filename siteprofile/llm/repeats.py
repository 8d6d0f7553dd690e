"""Remove passages that occur more than once, in the same text or in another.

A string of ``LENGTH`` bytes is repeated if it also starts anywhere else. Texts
are cut into pieces so that equal strings always fall into pieces with the same
key. Of all runs of ``ANCHOR`` bytes in a string the one with the smallest hash is
its anchor, and neighbouring strings with the same anchor make up a piece.

Counting pieces by key settles most of them: a key that occurs once has no
repeats, and equal pieces repeat each other whole. Only different pieces with
the same key, which are the edges of repeated passages, are compared. They are
packed into shards; a suffix array of the shard and the common prefixes of
neighbours in it show which strings occur twice. Where a passage stands in very
many texts, its edge pieces are first cut into parts, and equal parts are
compared as one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.llm.common import read, substring_hashes, text_chunks, window_hashes
from siteprofile.llm.suffixes import common_prefixes, suffix_array
from siteprofile.session import stored

LENGTH, ANCHOR = 400, 200
#: A shard's suffix array takes about 100 times its bytes in memory.
SHARD_BYTES = 512 << 10
#: Keys with more different pieces than this are narrowed, so that one key never makes a shard much larger.
MOST_PIECES = 2_000
#: Strings to a part when pieces are first narrowed; halved until no key is crowded. Parts of one string are equal if their keys are.
WIDEST_PART = 128
#: Lists of runs or pieces to look up by broadcast at most; beyond it Spark joins them with the texts by shuffle.
MOST_BROADCAST_BYTES = 32 << 20
POSITION_BITS = np.uint64(31)


def _smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks of that width."""
    n = len(values)
    blocks = np.full((-(-n // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:n] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def cut_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its text, first string's start in the text, anchor's distance from it, number of strings, and key."""
    long = np.diff(offsets) >= LENGTH
    if not long.any():
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = window_hashes(data, ANCHOR)
    low = (np.uint64(1) << POSITION_BITS) - np.uint64(1)
    best = _smallest_in_window(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), LENGTH - ANCHOR + 1)
    anchor = (best & low).astype(np.int64)
    begins = np.zeros(len(anchor) + 1, bool)
    begins[1:-1] = anchor[1:] != anchor[:-1]
    begins[offsets[:-1][long]] = True
    # Strings that would run over the end of a text belong to no piece.
    edges = np.zeros(len(anchor) + 1, np.int64)
    np.add.at(edges, offsets[:-1][long], 1)
    np.add.at(edges, offsets[1:][long] - LENGTH + 1, -1)
    inside = np.cumsum(edges)[:-1] > 0
    starts = np.flatnonzero(begins[:-1] & inside)
    text = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[text + 1] - LENGTH + 1)
    return text, starts, anchor[starts] - starts, ends - starts, hashes[anchor[starts]].view(np.int64)


def text_pieces(docs: DataFrame) -> DataFrame:
    """``text_key, start, lead, n, key, piece`` for all pieces; equal pieces have the same ``piece``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_chunks(batch):
                text, start, lead, n, key = cut_pieces(data, offsets)
                piece = substring_hashes(data, start, start + n + LENGTH - 1, seed=1).view(np.int64)
                columns = [start - offsets[text], lead, n]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(lo + text)), *(pa.array(c.astype(np.int32)) for c in columns), pa.array(key), pa.array(piece)],
                    ["text_key", "start", "lead", "n", "key", "piece"],
                )

    keyed = docs.select("text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(run, "text_key long, start int, lead int, n int, key long, piece long")


def _small(df: DataFrame, size: str) -> DataFrame:
    """``df``, to be broadcast if the sum of ``size`` over its rows is within the bound."""
    total = df.agg(F.sum(F.expr(size))).first()[0] or 0
    return F.broadcast(df) if total <= MOST_BROADCAST_BYTES else df


def piece_texts(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """``PIECE_SCHEMA`` for ``pieces``, each read from one text that holds it. A whole piece is its own ``part``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                rows = []
                for text, wanted in zip(*(batch.column(k).slice(lo, 256).to_pylist() for k in (0, 1))):
                    data = text.encode()
                    rows += [(w["key"], w["piece"], w["piece"], 0, w["lead"], w["copies"], data[w["start"] : w["start"] + w["n"] + LENGTH - 1]) for w in wanted]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)

    wanted = pieces.groupBy("text_key").agg(F.collect_list(F.struct("key", "piece", "start", "lead", "n", "copies")).alias("wanted"))
    wanted = _small(stored(wanted, "wanted-pieces"), "16 + 48 * size(wanted)")
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).join(wanted, "text_key").select("text", "wanted")
    return texts.mapInArrow(run, PIECE_SCHEMA).dropDuplicates(["piece"])


PIECE_NAMES = ["key", "part", "piece", "shift", "lead", "copies", "bytes"]
PIECE_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]
PIECE_SCHEMA = "key long, part long, piece long, shift int, lead int, copies long, bytes binary"


def narrowed(pieces: DataFrame, width: int) -> DataFrame:
    """Cut pieces by their strings' distance to the anchor, ``width`` distances together.

    All strings of such a part share the bytes between the last start and the first end; these are its new key.
    Equal parts have the same ``part``, and ``shift`` is where in its piece a part begins.
    """

    def digest(data: bytes, salt: int = 0) -> int:
        return int.from_bytes(hashlib.blake2b(data, digest_size=8, salt=salt.to_bytes(2, "little")).digest(), "little", signed=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                n, lead = len(r["bytes"]) - LENGTH + 1, r["lead"]
                for part in range((lead - n + 1) // width, lead // width + 1):
                    first, last = max(0, lead - (part + 1) * width + 1), min(n - 1, lead - part * width)
                    common = r["bytes"][lead - part * width : lead - (part + 1) * width + 1 + LENGTH]
                    data = r["bytes"][first : last + LENGTH]
                    rows.append((digest(common, part), digest(data), r["piece"], r["shift"] + first, lead - first, r["copies"], data))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(PIECE_TYPES)], PIECE_NAMES)

    return pieces.mapInArrow(run, PIECE_SCHEMA)


def repeated_strings(pieces: list[bytes], copies: np.ndarray) -> list[np.ndarray]:
    """For each piece which of its strings occur again, in it, in its copies or in another piece."""
    text = np.frombuffer(b"".join(pieces), np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
    order = suffix_array(text)
    shared = common_prefixes(text, order)[order]
    # Strings proper start early enough to end with their piece; the others only look like strings of the text.
    weight = np.repeat(copies, np.diff(bounds))
    for end in bounds[1:]:
        weight[end - LENGTH + 1 : end] = 0
    group = np.cumsum(shared < LENGTH)
    total = np.bincount(group, weight[order])
    again = np.zeros(len(text), bool)
    again[order] = total[group] >= 2
    return [again[a : b - LENGTH + 1] for a, b in zip(bounds[:-1], bounds[1:])]


def _runs(mask: np.ndarray) -> np.ndarray:
    """Starts and ends of the runs of true values, one row each."""
    return np.flatnonzero(np.diff(np.concatenate([[0], mask.astype(np.int8), [0]]))).reshape(-1, 2)


def compare_parts(parts: DataFrame) -> DataFrame:
    """``part, lo, hi``: the runs of strings of each of the ``key, part, copies, bytes`` that occur again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            found = [(p, a, b) for p, again in zip(names, repeated_strings(texts, np.array(copies))) for a, b in _runs(again).tolist()]
            return pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))], ["part", "lo", "hi"])

        names, texts, copies, size, last = [], [], [], 0, None
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                for key, part, n, data in zip(*(c.to_pylist() for c in batch.slice(lo, 4096).columns)):
                    if key != last and size >= SHARD_BYTES:
                        yield flush()
                        names, texts, copies, size = [], [], [], 0
                    names.append(part)
                    texts.append(data)
                    copies.append(n)
                    size, last = size + len(data), key
        if texts:
            yield flush()

    return parts.repartition("key").sortWithinPartitions("key").mapInArrow(run, "part long, lo int, hi int")


def compare_pieces(pieces: DataFrame) -> DataFrame:
    """``piece, lo, hi``: the runs of strings of each piece that occur again."""
    pieces, width = stored(pieces, "pieces-to-compare"), WIDEST_PART
    while width:
        crowded = pieces.groupBy("key").agg(F.countDistinct("part").alias("n")).where(F.col("n") > MOST_PIECES).select("key")
        if crowded.isEmpty():
            break
        # Few keys can be crowded; a broadcast keeps the rows of each spread over the tasks.
        crowded = F.broadcast(stored(crowded, "crowded-keys"))
        parts = stored(narrowed(pieces.join(crowded, "key"), width), "narrowed-pieces")
        shared = _small(parts.groupBy("key").agg(F.sum("copies").alias("total")).where("total > 1").select("key"), "16")
        pieces = stored(pieces.join(crowded, "key", "left_anti").unionByName(parts.join(shared, "key")), "pieces-to-compare")
        width //= 2
    if width == WIDEST_PART:
        return compare_parts(pieces.select("key", "part", "copies", "bytes")).withColumnRenamed("part", "piece")
    merged = pieces.groupBy("key", "part").agg(F.sum("copies").alias("copies"), F.first("bytes").alias("bytes"))
    found = _small(stored(compare_parts(merged), "repeated-parts"), "24")
    return pieces.select("part", "piece", "shift").join(found, "part").select("piece", (F.col("shift") + F.col("lo")).alias("lo"), (F.col("shift") + F.col("hi")).alias("hi"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``text_key, runs``: the byte ranges to remove from each text that has any, as pairs of 32-bit integers."""
    pieces = stored(text_pieces(docs), "pieces")
    keys = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("total"), (F.min("piece") < F.max("piece")).alias("differ")).where("total > 1")
    # Written first: in one stage with their grouping, Spark could not split the join at a key that many pieces share.
    keys = _small(stored(keys.drop("total"), "repeated-keys"), "16")
    repeated = stored(pieces.join(keys, "key"), "repeated-pieces")
    differing = repeated.where("differ")
    one = F.min(F.struct("text_key", "start", "lead", "n")).alias("one")
    different = differing.groupBy("key", "piece").agg(F.count(F.lit(1)).alias("copies"), one).select("key", "piece", "copies", "one.*")
    found = stored(compare_pieces(piece_texts(docs, different)), "repeated-strings")
    strings = (
        repeated.where("not differ")
        .select("text_key", F.col("start").alias("lo"), (F.col("start") + F.col("n")).alias("hi"))
        .union(differing.join(found, "piece").select("text_key", F.col("start") + F.col("lo"), F.col("start") + F.col("hi")))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for strings in batch.column(1).to_pylist():
                runs = []
                for lo, hi in sorted((s["lo"], s["hi"] + LENGTH - 1) for s in strings):
                    if runs and lo <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], hi)
                    else:
                        runs.append([lo, hi])
                merged.append(np.array(runs, np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(merged, pa.binary())], ["text_key", "runs"])

    # A set, so that the many copies of a text add nothing to it.
    return strings.groupBy("text_key").agg(F.collect_set(F.struct("lo", "hi")).alias("strings")).mapInArrow(run, "text_key long, runs binary")


def remove_repeats(docs: DataFrame, with_kept: bool = False) -> DataFrame:
    """Remove every byte that lies in a repeated string of 400 bytes.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` and, ``with_kept``, the remaining bytes as ``kept``. Texts are
    taken as UTF-8, and strings are judged on the texts as they came, so all copies
    of a passage go. Null texts are empty; texts under 400 bytes lose nothing; rows
    that are repeated whole are copies of each other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part, rows = batch.slice(lo, 256), []
                for text, runs in zip(part.column(1), part.column(2)):
                    data = (text.as_py() or "").encode()
                    spans = np.frombuffer(runs.as_py() or b"", np.int32).reshape(-1, 2).tolist()
                    edges = [0, *(e for span in spans for e in span), len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
                columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    types = [pa.int64()] * 3 + [pa.string()] + [pa.binary()] * with_kept
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: len(types) + 1]
    runs = _small(stored(repeated_runs(docs), "repeated-runs"), "16 + length(runs)")
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(runs, "text_key", "left").select("doc_id", "text", "runs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_kept)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    return remove_repeats(read(spark, folder, "documents"))

"""Shared helpers: table access, stored intermediate tables, and word hashing over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

#: A chunk's numpy work arrays take about 60 times its bytes, so this keeps a task's memory near 15 MB.
CHUNK_BYTES = 256 << 10
#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_rows(df: DataFrame) -> DataFrame:
    """Every row as one column ``row``, so that columns of any name pass through a task; ``select("row.*")`` unpacks them."""
    return df.select(F.struct("*").alias("row"))


def row_texts(rows: pa.Array) -> pa.RecordBatch:
    """The texts of whole rows, as a batch of their own."""
    return pa.RecordBatch.from_arrays([rows.field("text")], ["text"])


def with_row(rows: DataFrame, **more: DataType) -> StructType:
    """The schema of whole rows and further columns."""
    return StructType([StructField("row", rows.schema["row"].dataType), *(StructField(n, t) for n, t in more.items())])


def retexted(rows: DataFrame, run) -> DataFrame:
    """Unpack whole ``rows`` with new texts: ``run`` turns batches of ``rows`` into pairs of ``row`` and ``new_text``."""
    pairs = rows.mapInArrow(run, with_row(rows, new_text=StringType()))
    return pairs.select(F.col("row").withField("text", F.col("new_text")).alias("row")).select("row.*")


def text_chunks(batch: pa.RecordBatch, column: str = "text", most: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows of at most ``most`` bytes, or one longer row.

    The bytes are the UTF-8 of the texts end to end, and ``offsets`` has one
    entry more than the run has rows. Nulls count as empty texts.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
    n = len(texts)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(bounds, bounds[lo] + most, "right")) - 1)
        yield lo, data[bounds[lo] : bounds[hi]], bounds[lo : hi + 1] - bounds[lo]
        lo = hi


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _power_table(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    step = base
    while len(out) < n:
        out = np.concatenate([out, out * np.uint64(step)])
        step = step * step % (1 << 64)
    return out


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from a table whose size is the next power of two."""
    return _power_table(base, 1 << max(16, n.bit_length()))[:n]


def substring_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """64-bit hashes of ``data[starts:ends]`` for all ranges at once, by prefix sums of a polynomial modulo 2**64."""
    base = (BASE + 2 * seed * 0x632BE59BD9B4E019) % (1 << 64) | 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(base, len(data)), out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` bytes, by their starts."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=sums[1:])
    runs = sums[width:] - sums[:-width]
    runs *= _powers(pow(BASE, -1, 1 << 64), len(runs))
    return mix(runs)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_ranges(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and per text the number of words before it.

    Words are runs of ``solid`` bytes, by default those other than the space and the control characters 9 to 13;
    they end with their text.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    if solid is None:
        solid = (data != 32) & ((data < 9) | (data > 13))
    first = np.empty(len(data), bool)
    first[0] = True
    np.logical_not(solid[:-1], out=first[1:])
    inner = offsets[(offsets < len(data))]
    first[inner] = True
    last = np.empty(len(data), bool)
    last[-1] = True
    np.logical_not(solid[1:], out=last[:-1])
    last[inner[inner > 0] - 1] = True
    starts, ends = np.flatnonzero(solid & first), np.flatnonzero(solid & last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def ragged_take(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Concatenate ``values[bounds[i]:bounds[i + 1]]`` for every ``i`` of ``index``."""
    lengths = bounds[index + 1] - bounds[index]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(bounds[index] - (ends - lengths), lengths)]

"""Find and remove benchmark passages in training texts.

The items of a benchmark are cut into windows of a few consecutive words. A task
holds a set of the windows' hashes, scans all windows of its texts against it and
confirms every hit on the words themselves. Texts are never shuffled.

The windows that a task holds are bounded. A larger benchmark is dealt to several
sets of that size, and the texts are scanned once for each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from siteprofile.llm.common import lower_ascii, mix, read, retexted, row_texts, substring_hashes, text_chunks, whole_rows, word_ranges
from siteprofile.session import stored

WINDOW = 10
#: Windows that a task holds at most, on average; each takes about 250 bytes.
MOST_WINDOWS = 1 << 17
#: Letters a to z, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
JOIN = np.uint64(0xD6E8FEB86659FD93)


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``window, n_words, item_id``: each item's distinct runs of ``width`` words, or all its words if it has fewer."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = benchmark.select("item_id", F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    each = words.select("item_id", "words", F.explode(starts).alias("start"))
    window = F.array_join(F.slice("words", F.col("start"), F.lit(width)), " ")
    return each.select(window.alias("window"), F.least(F.size("words"), F.lit(width)).alias("n_words"), "item_id").distinct()


class WindowSet:
    """Windows to look for: which items have them, by their words, and the words' hashes by the number of words."""

    def __init__(self, windows: pa.Table):
        texts, sizes = windows.column("window").to_pylist(), windows.column("n_words").to_numpy()
        self.items = {}
        for text, item in zip(texts, windows.column("item_id").to_pylist()):
            self.items.setdefault(text.encode(), []).append(item)
        words = [w for t in texts for w in t.encode().split(b" ")]
        ends = np.cumsum([len(w) for w in words], dtype=np.int64)
        hashes = substring_hashes(np.frombuffer(b"".join(words), np.uint8), ends - np.diff(ends, prepend=0), ends)
        first = np.cumsum(sizes) - sizes
        self.hashes = {}
        for n in np.unique(sizes).tolist():
            self.hashes[n] = np.unique(next(h for k, h in word_runs(hashes, n) if k == n)[first[sizes == n]])

    def search(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, list]]:
        """First word, number of words and items of every window found; ``bounds`` are the texts' bounds in the words."""
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for n, runs in word_runs(substring_hashes(data, starts, ends), max(self.hashes, default=0)):
            if n not in self.hashes or not len(runs):
                continue
            wanted = self.hashes[n]
            near = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)] == runs)
            for i in near[text[near] == text[near + n - 1]].tolist():
                items = self.items.get(b" ".join(data[a:b].tobytes() for a, b in zip(starts[i : i + n], ends[i : i + n])))
                if items:
                    yield i, n, items


def word_runs(words: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of all runs of 1, 2, up to ``longest`` words, from the words' hashes."""
    runs = words
    for n in range(1, longest + 1):
        if n > 1:
            runs = mix(runs[:-1] * JOIN + words[n - 1 :])
        yield n, runs


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts in lower case, start and end of every word, and per text the number of words before it."""
    data = lower_ascii(data)
    return data, *word_ranges(data, offsets, IN_WORD[data])


def _runs(mask: np.ndarray) -> np.ndarray:
    """First and end of every run of true values, in turn."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).astype(np.int32)


def _scan(rows: DataFrame, windows: WindowSet, schema: StructType) -> DataFrame:
    """Add what one set of windows finds to the ``hits`` and ``items`` of ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, data, offsets in text_chunks(row_texts(batch.column(0))):
                data, starts, ends, bounds = text_words(data, offsets)
                part = batch.slice(lo, len(offsets) - 1)
                hits, items = (part.column(k).to_pylist() for k in (2, 3))
                hit = np.zeros(len(starts), bool)
                for first, known in zip(bounds, hits):
                    for a, b in zip(known[::2], known[1::2]):
                        hit[first + a : first + b] = True
                for first, n, found in windows.search(data, starts, ends, bounds):
                    hit[first : first + n] = True
                    k = int(np.searchsorted(bounds, first, "right")) - 1
                    items[k] = {*items[k], *found}
                total = np.concatenate([[0], np.cumsum(hit)])[bounds]
                hits = [_runs(hit[a:b]) if n else () for a, b, n in zip(bounds, bounds[1:], np.diff(total))]
                columns = [pa.array(np.diff(bounds)), pa.array(hits, pa.list_(pa.int32())), pa.array(map(list, items), part.schema.field(3).type)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["row", "n_words", "hits", "items"])

    return rows.select("row", "n_words", "hits", "items").mapInArrow(run, schema)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """``row, n_words, hits, items`` for every row of ``docs``, which stands whole in ``row``.

    ``hits`` lists the runs of words that lie in a benchmark window, first and end of each in turn, counted from 0.
    ``items`` are the ids of the benchmark items whose windows were found. Words are runs of letters, digits and
    characters beyond ASCII, with A to Z in lower case. Null and empty texts have no words, and items without
    words are never found. Rows that share an ``item_id`` are one item; a null id marks words but is not listed.
    """
    windows = stored(benchmark_windows(benchmark, width), "benchmark-windows")
    n_sets = -(-windows.count() // most_windows) or 1
    items = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    nothing = [F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast(items).alias("items")]
    rows = whole_rows(docs).select("row", *nothing)
    schema = StructType([StructField(f.name, f.dataType) for f in rows.schema])
    for k in range(n_sets):
        part = windows.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(n_sets)) == k).toArrow()
        rows = _scan(rows, WindowSet(part), schema)
        if k < n_sets - 1:  # so that a task holds one set at a time
            rows = stored(rows, "texts-scanned")
    return rows.withColumn("items", F.filter("items", lambda i: i.isNotNull()))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, most_share: float = 0.0, width: int = WINDOW) -> DataFrame:
    """``docs`` without the texts that have more than ``most_share`` of their words in benchmark windows."""
    found = find_benchmark(docs, benchmark, width)
    return found.where(hit_words(F.col("hits")) <= F.lit(most_share) * F.col("n_words")).select("row.*")


def hit_words(hits: Column) -> Column:
    """Number of words in runs given as first and end in turn."""
    return F.aggregate(F.transform(hits, lambda x, i: F.when(i % 2 == 0, -x).otherwise(x)), F.lit(0), lambda a, x: a + x).cast("long")


def cut_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``, from the first to the last word of each; other columns stay."""
    found = find_benchmark(docs, benchmark, width)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = row_texts(batch.column(0))
            for lo, data, offsets in text_chunks(texts):
                _, starts, ends, bounds = text_words(data, offsets)
                left = texts.column(0).slice(lo, len(offsets) - 1).to_pylist()
                for k, hits in enumerate(batch.column(1).slice(lo, len(left)).to_pylist()):
                    if hits:
                        first, last = starts[bounds[k] + np.array(hits[::2])], ends[bounds[k] + np.array(hits[1::2]) - 1]
                        edges = [offsets[k], *np.stack([first, last], 1).ravel(), offsets[k + 1]]
                        left[k] = b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, len(left)), pa.array(left, pa.string())], ["row", "new_text"])

    return retexted(found.select("row", "hits"), run)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit, and the items found."""
    found = find_benchmark(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    hit = hit_words(F.col("hits"))
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), (hit > 0).alias("contaminated")
    )

"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight; taking
documents in key order is then a weighted sample without replacement. A
source's target is met by whole passes over all its documents first, and then by
the documents that come first in key order, up to the words still wanted.

A running total over a whole source would put a third of all rows into one task.
Keys are therefore cut into about ``sqrt(n)`` slices a source. Totals of slices
find the one in which the target falls, and only its rows are summed one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteprofile.llm.common import read
from siteprofile.session import stored

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
SPACE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than the space and the control characters 9 to 13."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def quality_weight(n_words: Column, n_distinct: Column) -> Column:
    """Between 0.05 and 1: how little a text repeats its words, on a scale that does not fall with length."""
    return F.greatest(F.lit(0.05), F.log1p(n_distinct.cast("double")) / F.log1p(F.greatest(n_words, F.lit(1)).cast("double")))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source, for one row a source with its ``source_size``.

    Sources in code point order, null last, get the weights in turn and share the
    total size by them. No target exceeds ``most_epochs`` times its source's
    size; what is cut off goes to the others by weight. With sources ordered by
    size over weight, those that reach their limit come first, so running totals
    show where the limits end. The windows see one row a source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")
    limit = F.col("source_size").cast("double") * most_epochs
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # The share per unit of weight if all sources before this one are at their limit.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    shares = sizes.withColumn("weight", weight).withColumn("limit", limit).withColumn("level", level)
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    return shares.withColumn("target", F.least(F.col("limit"), F.coalesce(free, F.lit(0.0)) * F.col("weight"))).drop("weight", "limit", "level")


def _keyed(docs: DataFrame, seed: int, *kept: Column) -> DataFrame:
    """``doc_id, source, size`` and the sampling key of every document, after the columns in ``kept``."""
    n_words, n_distinct = F.size("words"), F.size(F.array_distinct("words"))
    draw = (F.xxhash64(F.lit(seed), "doc_id", "text").bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    names = [f"kept{i}" for i in range(len(kept))]
    drawn = docs.select(*[c.alias(n) for c, n in zip(kept, names)], "doc_id", "source", draw.alias("draw"), words(F.col("text")).alias("words"))
    return drawn.select(*names, "doc_id", "source", n_words.cast("long").alias("size"), (-F.log("draw") / quality_weight(n_words, n_distinct)).alias("key"))


def _plan_mix(keyed: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """One row a source: its size, target and full passes, where key order ends, and the document that fills the gap."""
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = stored(
        source_targets(sizes, weights, most_epochs)
        .withColumn("passes", passes.cast("long"))
        .withColumn("wanted", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("slices", F.ceil(F.sqrt("n"))),
        "mix-plan",
    )
    sliced = _sliced(keyed, plan)
    through = Window.partitionBy("source").orderBy("slice")
    last = stored(
        sliced.groupBy("source", "slice", "wanted")
        .agg(F.sum("size").alias("slice_size"))
        .withColumn("before", F.sum("slice_size").over(through) - F.col("slice_size"))
        .where("before < wanted and wanted <= before + slice_size")
        .select("source", F.col("slice").alias("last_slice"), "before"),
        "mix-last",
    )
    within = Window.partitionBy("source").orderBy("key", "doc_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fitting = (
        _with_source(sliced, last)
        .where("slice = last_slice")
        .withColumn("total", F.col("before") + F.sum("size").over(within))
        .where("total <= wanted")
        .groupBy("source")
        .agg(F.max(F.struct("key", "doc_id", "total")).alias("end"))
    )
    ends = stored(_with_source(last, fitting), "mix-ends")
    ranked = _ranked(keyed, plan, ends)
    closest = ranked.where("not first and miss < gap").groupBy("source").agg(F.min(F.struct("miss", "key", "doc_id")).alias("closest"))
    return stored(_with_source(_with_source(plan, ends), closest), "mix-sources")


def _sliced(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    return _with_source(keyed, plan).withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * F.col("slices")))


def _ranked(keyed: DataFrame, *by_source: DataFrame) -> DataFrame:
    """Mark the documents that come ``first``, and how far each of the others would miss its source's gap."""
    rows = _sliced(keyed, by_source[0])
    for table in by_source[1:]:
        rows = _with_source(rows, table)
    past_end = F.coalesce(F.struct("key", "doc_id") > F.struct("end.key", "end.doc_id"), F.lit(True))
    first = (F.col("slice") < F.col("last_slice")) | ((F.col("slice") == F.col("last_slice")) & ~past_end)
    gap = F.col("wanted") - F.coalesce("end.total", "before")
    return rows.withColumns({"first": F.coalesce(first, F.lit(False)), "gap": gap, "miss": F.abs(gap - F.col("size"))})


def _times_taken(keyed: DataFrame, sources: DataFrame) -> DataFrame:
    fills = F.coalesce((F.col("key") == F.col("closest.key")) & F.col("doc_id").eqNullSafe(F.col("closest.doc_id")), F.lit(False))
    return _ranked(keyed, sources).withColumn("times", F.col("passes") + (F.col("first") | fills).cast("long"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 7) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, the
    source's ``target`` and ``taken``, which is ``size`` times the number of
    passes that include the document. Documents are taken in key order while they
    fit; one more, whose size comes closest to what is then missing, fills the gap.
    Keys depend on ``doc_id`` and the text, so reruns agree; rows that repeat both
    are taken or left together. Null texts have no words; documents with a null
    source form a source of their own.
    """
    keyed = stored(_keyed(docs, seed), "mix-keys")
    rows = _times_taken(keyed, _plan_mix(keyed, weights, most_epochs))
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def draw_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_epochs: int = MOST_EPOCHS, seed: int = 7) -> DataFrame:
    """The mixed documents themselves, each as often as :func:`mix_sources` takes it; columns stay as they were."""
    sources = _plan_mix(stored(_keyed(docs, seed), "mix-keys"), weights, most_epochs)
    rows = _times_taken(_keyed(docs, seed, F.struct("*")), sources).where("size > 0 and times > 0")
    return rows.select(F.explode(F.array_repeat("kept0", F.col("times").cast("int"))).alias("row")).select("row.*")


def _with_source(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Add the columns of a table with at most one row a source; a null source is a source too."""
    other = by_source.withColumnRenamed("source", "_source").drop(*[c for c in by_source.columns if c != "source" and c in rows.columns])
    return rows.join(other, rows["source"].eqNullSafe(other["_source"]), "left").drop("_source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: words taken from each, with its source's size and target."""
    return mix_sources(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")

"""Reproducible samples of the readings table.

Each row's draw is a hash of its id and the seed, so a sample depends only on
the rows and the seed, not on how Spark partitions or orders them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_POW_63 = float(2**63)


def uniform_draw(key: str, seed: int) -> Column:
    """A value in [0, 1) that is a fixed function of ``key`` and ``seed``."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    return F.abs(h.cast("double")) / _TWO_POW_63


def reading_sample(weather: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each reading kept independently with probability ``fraction``."""
    return weather.where(uniform_draw("id", seed) < fraction)


def stratified_site_sample(weather: DataFrame, per_site: int = 24, seed: int = 17) -> DataFrame:
    """Exactly ``min(per_site, n)`` random readings of every site, orphans included.

    The draw orders each site's rows; Spark keeps the first ``per_site`` per
    site within each task before shuffling, so a heavy site sends only
    ``per_site`` rows per task across the network.
    """
    order = Window.partitionBy("location_id").orderBy(F.xxhash64(F.col("id"), F.lit(seed)), F.col("id"))
    return weather.withColumn("_r", F.row_number().over(order)).where(F.col("_r") <= per_site).drop("_r")

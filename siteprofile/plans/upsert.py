"""A per-site, per-hour-of-day sums and counts table kept current by merging loads.

The aggregate is small (sites x 24 rows), so a merge writes a complete new
version: the stored aggregate plus the aggregate of the appended readings,
added key by key (a full outer join), with new keys inserted. A log table
records the load merged into each version; merging a load that is already
in the log changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.functions.timekeys import hour_of_day

LOG = "_merges"
LOG_SCHEMA = "load_id string, version string, at timestamp"
COUNTS = ["n_rows", "n_solar", "n_wind"]
SUMS = ["sum_solar", "sum_wind"]


def hourly_aggregate(readings: DataFrame) -> DataFrame:
    """(location_id, hour) -> row count, and count and sum of non-null solar and wind."""
    return readings.groupBy("location_id", hour_of_day("timestamp_utc").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("solar_rad_wm2").alias("n_solar"),
        F.sum("solar_rad_wm2").alias("sum_solar"),
        F.count("wind_speed_ms").alias("n_wind"),
        F.sum("wind_speed_ms").alias("sum_wind"),
    )


def merge(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` into ``current`` key by key; keys only in ``delta`` are inserted."""
    a, b = current.alias("a"), delta.alias("b")
    joined = a.join(b, ["location_id", "hour"], "full_outer")
    out = [F.col("location_id"), F.col("hour")]
    for c in COUNTS:
        out.append((F.coalesce(F.col(f"a.{c}"), F.lit(0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0))).cast("long").alias(c))
    for c in SUMS:
        both = F.col(f"a.{c}").isNotNull() | F.col(f"b.{c}").isNotNull()
        total = F.coalesce(F.col(f"a.{c}"), F.lit(0.0)) + F.coalesce(F.col(f"b.{c}"), F.lit(0.0))
        out.append(F.when(both, total).alias(c))
    return joined.select(*out).select("location_id", "hour", "n_rows", "n_solar", "sum_solar", "n_wind", "sum_wind")


class HourlyAggregate:
    """The aggregate table kept in ``root`` as versions plus a merge log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _log(self) -> DataFrame:
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{self.root}/{LOG}")
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/{LOG}")

    def _write(self, df: DataFrame, load_id: str) -> None:
        version = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/{version}")
        row = self.spark.createDataFrame([(load_id, version)], "load_id string, version string")
        row.withColumn("at", F.current_timestamp()).write.mode("append").parquet(f"{self.root}/{LOG}")

    def current(self) -> DataFrame:
        rows = self._log().orderBy(F.col("at").desc()).limit(1).collect()
        if not rows:
            raise RuntimeError("the aggregate has not been initialised")
        return self.spark.read.parquet(f"{self.root}/{rows[0]['version']}")

    def initialise(self, readings: DataFrame) -> None:
        """Build the aggregate from all stored readings, once."""
        if self._log().where(F.col("load_id") == "initial").isEmpty():
            self._write(hourly_aggregate(readings), "initial")

    def upsert(self, load_id: str, appended: DataFrame) -> bool:
        """Merge the readings a load appended; False when the load was merged before."""
        if not self._log().where(F.col("load_id") == load_id).isEmpty():
            return False
        self._write(merge(self.current(), hourly_aggregate(appended)), load_id)
        return True

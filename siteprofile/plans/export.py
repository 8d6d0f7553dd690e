"""Exports for planners: the eight resource profiles, and readings by month.

Report versions: each export writes a complete new version folder and then
appends one row to a small ``_current`` table naming it. Readers resolve the
version through that table, so they see either the old report or the new
one, never a mix. Older versions are left in place.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from siteprofile import schemas

POINTER = "_current"


def _write_ordered(df: DataFrame, path: str, order: list | None) -> None:
    """Write a result; the part files of an ordered result follow one another in its order."""
    (df.orderBy(*order) if order else df).write.parquet(path)


def as_numbers(results: dict[str, DataFrame]) -> DataFrame:
    """All numbers of several profiles as rows: ``report, name, hour, timestamp_utc, measure, value``.

    ``hour`` and ``timestamp_utc`` are null where a profile has no such column.
    """
    keys = {"name": "string", "hour": "int", "timestamp_utc": "string"}
    parts = []
    for report, df in results.items():
        numbers = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in keys]
        kept = [(F.col(k) if k in df.columns else F.lit(None)).cast(t).alias(k) for k, t in keys.items()]
        parts.append(df.select(F.lit(report).alias("report"), *kept, F.explode(F.array(*numbers)).alias("number")))
    return reduce(DataFrame.unionByName, parts).select("report", *keys, "number.*")


def publish_report(spark: SparkSession, root: str, results: dict[str, tuple[DataFrame, list | None]]) -> DataFrame:
    """Write every result to ``<root>/<version>/<name>`` and make the version current.

    Returns (report, n_rows) as read back from the written folders.
    """
    version = uuid.uuid4().hex
    counts = []
    for name, (df, order) in results.items():
        path = f"{root}/{version}/{name}"
        _write_ordered(df, path, order)
        counts.append((name, spark.read.parquet(path).count()))
    pointer = spark.createDataFrame([(version,)], "version string").withColumn("at", F.current_timestamp())
    pointer.write.mode("append").parquet(f"{root}/{POINTER}")
    return spark.createDataFrame(counts, "report string, n_rows long")


def current_version(spark: SparkSession, root: str) -> str | None:
    rows = spark.read.parquet(f"{root}/{POINTER}").orderBy(F.col("at").desc()).limit(1).collect()
    return rows[0]["version"] if rows else None


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{current_version(spark, root)}/{name}")


EXPORT_SCHEMA = StructType(
    [*schemas.WEATHER_HOURLY.fields, StructField("name", StringType(), True), StructField("year_month", StringType(), True)]
)


def readings_by_month(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Every reading with its site name (null for orphans) and ``year_month``."""
    names = locations.select(F.col("id").alias("location_id"), "name")
    return weather.join(names, "location_id", "left").select(
        *[f.name for f in schemas.WEATHER_HOURLY.fields], "name", F.substring("timestamp_utc", 1, 7).alias("year_month")
    )


def write_partitioned(rows: DataFrame, path: str) -> None:
    """Write rows under one folder per ``year_month``, replacing only the months present.

    Rows are dealt to tasks by month. Adaptive execution splits large months and
    joins small ones by their measured size, so files come out evenly large.
    """
    (
        rows.hint("rebalance", F.col("year_month"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year_month")
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)

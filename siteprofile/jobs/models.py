"""Model jobs: wind distribution fits, forecasts, gap filling, regimes and similar sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.operators import models as M
from siteprofile.operators import series as SE
from siteprofile.operators.ordering import running_total
from siteprofile.session import fresh_dir
from siteprofile.sources.tables import read_locations, read_weather


def weibull_wind_fit(spark: SparkSession, folder: str) -> DataFrame:
    return M.weibull_wind_fit(read_locations(spark, folder), read_weather(spark, folder))


def wind_next_hour_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.wind_next_hour_model(read_weather(spark, folder))


def solar_gap_fill_model(spark: SparkSession, folder: str) -> DataFrame:
    return M.solar_gap_fill(read_weather(spark, folder))


def site_profile_clusters(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    return M.site_profile_clusters(read_locations(spark, folder), read_weather(spark, folder), k)


def similar_sites(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return M.similar_sites(read_weather(spark, folder), k)


def refetch_plan(spark: SparkSession, folder: str, end_date: str = "2025-01-01", requests_path: str | None = None) -> DataFrame:
    """Plan the re-fetch windows and write them as the next run's request list: a site list with a ``seq`` and dates of its own."""
    path = requests_path or fresh_dir(spark, "refetch-requests")
    windows = SE.refetch_plan(read_locations(spark, folder), read_weather(spark, folder), end_date)
    running_total(windows, [F.col("location_id"), F.col("start_date")], out="seq").write.parquet(path)
    return spark.read.parquet(path).select(windows.columns)

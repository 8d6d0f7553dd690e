"""Series, audit, sampling and archive jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteprofile.operators import audits as A
from siteprofile.operators import sampling as SA
from siteprofile.operators import series as SE
from siteprofile.sources import archive as AR
from siteprofile.sources.tables import read_locations, read_responses, read_sites, read_weather


def data_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return SE.data_completeness(read_weather(spark, folder))


def hourly_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return SE.hourly_gaps(read_weather(spark, folder))


def measure_outages(spark: SparkSession, folder: str, min_hours: int = 6) -> DataFrame:
    return SE.measure_outages(read_weather(spark, folder), min_hours)


def wind_lulls(spark: SparkSession, folder: str, threshold: float = 10.0) -> DataFrame:
    return SE.wind_lulls(read_weather(spark, folder), threshold)


def wind_ramp_events(spark: SparkSession, folder: str, min_delta: float = 15.0) -> DataFrame:
    return SE.wind_ramp_events(read_weather(spark, folder), min_delta)


def persistence_forecast_error(spark: SparkSession, folder: str) -> DataFrame:
    return SE.persistence_forecast_error(read_weather(spark, folder))


def interpolate_single_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return SE.interpolate_single_gaps(read_weather(spark, folder))


def rolling_24h_wind(spark: SparkSession, folder: str) -> DataFrame:
    return SE.rolling_24h_wind(read_weather(spark, folder))


def top_wind_hours_per_site(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return SE.top_wind_hours_per_site(read_weather(spark, folder), k)


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return SE.daily_summary(read_locations(spark, folder), read_weather(spark, folder))


def range_check_readings(spark: SparkSession, folder: str) -> DataFrame:
    return SE.range_check_readings(read_weather(spark, folder))


def clean_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    return SE.clean_hourly_series(read_locations(spark, folder), read_weather(spark, folder))


def timestamp_format_audit(spark: SparkSession, folder: str) -> DataFrame:
    return SE.timestamp_format_audit(read_weather(spark, folder))


def duplicate_response_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.duplicate_response_audit(read_responses(spark, folder))


def refetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.refetch_audit(read_responses(spark, folder))


def site_fetch_history(spark: SparkSession, folder: str) -> DataFrame:
    return A.site_fetch_history(read_responses(spark, folder))


def timezone_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.timezone_drift_audit(read_locations(spark, folder), read_responses(spark, folder))


def revised_readings(spark: SparkSession, folder: str) -> DataFrame:
    return A.revised_readings(read_responses(spark, folder))


def approx_sites_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_sites_per_day(read_responses(spark, folder))


def reading_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    return SA.reading_sample(read_weather(spark, folder), fraction, seed)


def stratified_site_sample(spark: SparkSession, folder: str, per_site: int = 24, seed: int = 17) -> DataFrame:
    return SA.stratified_site_sample(read_weather(spark, folder), per_site, seed)


def archive_requests(spark: SparkSession, folder: str) -> DataFrame:
    return AR.archive_requests(read_sites(spark, folder))


def archive_fetch(spark: SparkSession, folder: str, url: str = AR.ARCHIVE_URL) -> DataFrame:
    return AR.archive_fetch(read_sites(spark, folder), url=url)


def solar_clearness_index(spark: SparkSession, folder: str) -> DataFrame:
    return SE.solar_clearness_index(read_locations(spark, folder), read_weather(spark, folder))

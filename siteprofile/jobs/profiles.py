"""Profile jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteprofile.operators import profiles as P
from siteprofile.operators import supply as SU
from siteprofile.sources.tables import read_locations, read_weather


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_locations(spark, folder), read_weather(spark, folder)


def observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.observation_counts(*_tables(spark, folder))


def avg_solar_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return P.mean_by_name(*_tables(spark, folder), P.SOLAR, "avg_solar_wm2")


def avg_wind_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return P.mean_by_name(*_tables(spark, folder), P.WIND, "avg_wind_ms")


def top_solar_hours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return P.top_hours(*_tables(spark, folder), P.SOLAR, k)


def top_wind_hours(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return P.top_hours(*_tables(spark, folder), P.WIND, k)


def solar_diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.diurnal_profile(*_tables(spark, folder), P.SOLAR, "avg_solar_wm2")


def wind_diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.diurnal_profile(*_tables(spark, folder), P.WIND, "avg_wind_ms")


def temperature_diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.diurnal_profile(*_tables(spark, folder), P.TEMPERATURE, "avg_temperature_c")


def renewable_index(spark: SparkSession, folder: str, wind_weight: float = 100.0) -> DataFrame:
    return P.renewable_index(*_tables(spark, folder), wind_weight)


def renewable_index_by_site(spark: SparkSession, folder: str, wind_weight: float = 100.0) -> DataFrame:
    return P.renewable_index_by_site(*_tables(spark, folder), wind_weight)


def renewable_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return P.renewable_ranking(P.renewable_index(*_tables(spark, folder)))


def temperature_by_location(spark: SparkSession, folder: str) -> DataFrame:
    return P.temperature_by_location(*_tables(spark, folder))


def monthly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.monthly_profile(*_tables(spark, folder))


def monthly_renewable_index(spark: SparkSession, folder: str) -> DataFrame:
    return P.monthly_renewable_index(*_tables(spark, folder))


def seasonal_diurnal_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.seasonal_diurnal_profile(*_tables(spark, folder))


def peak_solar_hour(spark: SparkSession, folder: str) -> DataFrame:
    return P.peak_solar_hour(P.diurnal_profile(*_tables(spark, folder), P.SOLAR, "avg_solar_wm2"))


def solar_time_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.solar_time_profile(*_tables(spark, folder))


def grid_cell_profile(spark: SparkSession, folder: str, cell_degrees: int = 1) -> DataFrame:
    return P.grid_cell_profile(*_tables(spark, folder), cell_degrees)


def solar_wind_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return P.solar_wind_correlation(*_tables(spark, folder))


def wind_speed_histogram(spark: SparkSession, folder: str, width: float = 5.0) -> DataFrame:
    return P.wind_speed_histogram(*_tables(spark, folder), width)


def wind_speed_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.wind_speed_percentiles(*_tables(spark, folder))


def approx_wind_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return P.approx_wind_quantiles(*_tables(spark, folder))


def wind_power_density(spark: SparkSession, folder: str) -> DataFrame:
    return P.wind_power_density(*_tables(spark, folder))


def hub_height_wind_profile(spark: SparkSession, folder: str, hub_height_m: float = 100.0, exponent: float = 1 / 7) -> DataFrame:
    return P.hub_height_wind_profile(*_tables(spark, folder), hub_height_m, exponent)


def supply_droughts(spark: SparkSession, folder: str, share: float = 0.75) -> DataFrame:
    return SU.supply_droughts(*_tables(spark, folder), share)


def wind_smoothing_distance(spark: SparkSession, folder: str, within_km: float = 500.0, bin_km: int = 50, min_hours: int = 24) -> DataFrame:
    return SU.wind_smoothing_distance(*_tables(spark, folder), within_km, bin_km, min_hours)


def site_portfolio(spark: SparkSession, folder: str, size: int = 10, share: float = 0.9) -> DataFrame:
    return SU.site_portfolio(*_tables(spark, folder), size, share)


def capacity_factor_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return P.capacity_factor_estimate(*_tables(spark, folder))

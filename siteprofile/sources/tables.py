"""Read the four tables of a store folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteprofile import schemas


def table_path(folder: object, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema, without the column that its folders may be named by."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name)).select(schema.names)


def read_sites(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sites")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "responses")


def read_locations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "locations")


def read_weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_hourly")

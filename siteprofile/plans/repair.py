"""Repair stored tables: one site for each place, one reading for each site and hour, no orphans.

The repaired tables fill a new store, so the old one stays as it was. Whatever is
left out is kept beside them: sites with the id that replaces each, and readings
with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteprofile import schemas
from siteprofile.functions.timekeys import hour_index, hour_text
from siteprofile.operators.sites import places
from siteprofile.plans import store as S
from siteprofile.session import fresh_dir, stored
from siteprofile.sources.tables import table_path

REMOVED_SITES = "removed_locations"
REMOVED_READINGS = "removed_readings"


def site_places(locations: DataFrame, threshold: float = 0.001) -> DataFrame:
    """``locations`` with ``place``: the lowest id of the sites at the same place (see :func:`~siteprofile.operators.sites.places`)."""
    found = places(locations.withColumnRenamed("id", "seq"), threshold).withColumnRenamed("seq", "id")
    return locations.join(found, "id", "left").withColumn("place", F.coalesce("place", "id"))


def judged_readings(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Every reading with its ``place``, its ``hour`` and the ``reason`` to remove it, null if it stays.

    Reasons are ``orphan``, ``no_hour`` (the text names none) and ``repeated_hour``: of readings that name one hour at
    one place, the lowest id stays.
    """
    ids = sites.select(F.col("id").alias("location_id"), "place")
    rows = weather.join(ids, "location_id", "left").withColumn("hour", hour_index("timestamp_utc"))
    lost = F.when(F.col("place").isNull(), F.lit("orphan")).when(F.col("hour").isNull(), F.lit("no_hour"))
    # Lost readings share no place and hour; their ids keep them from meeting in one task.
    same_hour = Window.partitionBy("place", "hour", F.when(lost.isNotNull(), F.col("id"))).orderBy("id")
    repeated = F.when(F.row_number().over(same_hour) > 1, F.lit("repeated_hour"))
    return rows.withColumn("reason", F.coalesce(lost, repeated))


def repair(spark: SparkSession, store: S.Store, target: str, threshold: float = 0.001) -> DataFrame:
    """Fill the new store ``target`` with the repaired tables of ``store``; return its readings.

    Sites at most ``threshold`` degrees apart, under one name but for case and spacing, become the one with the lowest
    id, also through chains of such sites. Readings keep their id and values; their hour is written in one form.
    """
    S.create_tables(spark, target)
    sites = stored(site_places(S.locations(spark, store), threshold), "site-places")
    S.append(sites.where("id = place"), target, "locations")
    sites.where("id <> place").withColumnRenamed("place", "replaced_by").write.parquet(table_path(target, REMOVED_SITES))
    path = fresh_dir(spark, "judged-readings")
    judged_readings(S.weather(spark, store), sites).write.parquet(path)
    judged = spark.read.parquet(path)
    judged.where("reason is not null").select(*schemas.WEATHER_HOURLY.names, "reason").write.parquet(table_path(target, REMOVED_READINGS))
    S.append(judged.where("reason is null").withColumns({"location_id": F.col("place"), "timestamp_utc": hour_text("hour")}), target, "weather_hourly")
    S.remove_folder(spark, path)
    return S.weather(spark, target)

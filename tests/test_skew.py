"""One site holding a third of all readings: results stay whole and exact."""

import collections

import duckdb
from pyspark.sql import functions as F

from siteprofile import schemas
from siteprofile.operators import sampling as SA
from siteprofile.operators import series as SE

from .brute import means, named_readings
from .conftest import rows_of


def skewed(spark, n=30000):
    # Made-up readings: site 1 gets every third row, the rest spread over 200 sites.
    rows = spark.range(n).select(
        (F.col("id") + 1).alias("id"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 200 + 2).cast("long").alias("location_id"),
        F.concat(
            F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") / 24 / 200).cast("int")), "yyyy-MM-dd"),
            F.lit("T"), F.lpad((F.col("id") % 24).cast("string"), 2, "0"), F.lit(":00"),
        ).alias("timestamp_utc"),
        ((F.col("id") % 50) / 2 - 5).cast("double").alias("temperature_c"),
        F.when(F.col("id") % 7 != 0, (F.col("id") * 13 % 97) / 4).cast("double").alias("wind_speed_ms"),
        F.when(F.col("id") % 5 != 0, (F.col("id") * 7 % 900)).cast("double").alias("solar_rad_wm2"),
    )
    weather = rows.select(*[F.col(f.name).cast(f.dataType) for f in schemas.WEATHER_HOURLY.fields])
    locations = spark.createDataFrame(
        [(i, "Hot" if i == 1 else f"Site {i % 40}", float(i), float(-i), "UTC") for i in range(1, 203)], schemas.LOCATIONS
    )
    return locations, weather


def test_per_site_limits_under_skew(spark):
    locations, weather = skewed(spark)
    sample = rows_of(SA.stratified_site_sample(weather, per_site=24, seed=1))
    per = collections.Counter(r[1] for r in sample)
    assert per[1] == 24 and len(per) == 201 and all(v == 24 for v in per.values())
    top = rows_of(SE.top_wind_hours_per_site(weather, k=3))
    assert collections.Counter(r[0] for r in top)[1] == 3
    assert weather.count() == 30000 and weather.where(F.col("location_id") == 1).count() == 10000

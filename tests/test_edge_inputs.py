"""Inputs at the edge of the rules: odd bodies and names, tiny stores, large sequence numbers. All rows are made up."""

import json

import pytest

from siteprofile import schemas
from siteprofile.operators import models as M
from siteprofile.operators.sites import name_variants

HOURS = {"time": ["2024-01-01T00:00"], "temperature_2m": [1.0], "wind_speed_10m": [2.0], "shortwave_radiation": [3.0]}
GOOD = {"timezone": "UTC", "hourly": HOURS}


def test_names_are_lower_cased_letter_by_letter(spark):
    names = ["ΟΔΟΣ", "οδοσ", "İx", "ix", "Ort"]
    sites = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "seq long, name string")
    assert {tuple(r["variants"]) for r in name_variants(sites).collect()} == {("ΟΔΟΣ", "οδοσ"), ("ix", "İx")}


def _readings(spark, rows):
    data = [(i, site, f"2024-01-01T{h:02d}:00", 1.0, wind, 5.0) for i, (site, h, wind) in enumerate(rows, 1)]
    return spark.createDataFrame(data, schemas.WEATHER_HOURLY)


def test_models_on_one_site(spark):
    sites = spark.createDataFrame([(1, "A", 1.0, 2.0, "UTC")], schemas.LOCATIONS)
    weather = _readings(spark, [(1, h, 10.0) for h in range(12)])
    fit = M.weibull_wind_fit(sites, weather).first()
    assert (fit["n"], fit["shape"], fit["scale"]) == (12, None, None)
    group = M.site_profile_clusters(sites, weather).first()
    assert (group["cluster"], group["mean_wind_ms"]) == (0, 10.0)

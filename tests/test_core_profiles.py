"""The core profiles agree with a plain reading of the tables in pandas."""

import pandas as pd
import pytest

from siteprofile import schemas
from siteprofile.jobs import profiles as J
from siteprofile.operators import profiles as P

from .brute import means, named_readings
from .conftest import assert_same, rows_of


def joined(folder):
    sites, readings = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("locations", "weather_hourly"))
    return sites, readings, named_readings(sites, readings)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_core_profiles(spark, request, scale):
    folder = request.getfixturevalue(scale)
    sites, readings, rows = joined(folder)
    per_site = readings[readings["timestamp_utc"].notna()].groupby("location_id").size()
    assert_same(rows_of(J.observation_counts(spark, folder)), [(n, int(per_site.get(i, 0))) for i, n in zip(sites["id"], sites["name"])])
    for value, mean_job, hour_job, top_job in [
        ("solar_rad_wm2", J.avg_solar_by_location, J.solar_diurnal_profile, J.top_solar_hours),
        ("wind_speed_ms", J.avg_wind_by_location, J.wind_diurnal_profile, J.top_wind_hours),
    ]:
        assert_same(rows_of(mean_job(spark, folder)), means(rows, ["name"], value))
        assert_same(rows_of(hour_job(spark, folder)), means(rows, ["name", "hour"], value))
        known = rows[rows[value].notna()].sort_values([value, "name", "timestamp_utc"], ascending=[False, True, True])
        assert_same(rows_of(top_job(spark, folder)), list(known[["name", "timestamp_utc", value]].head(10).itertuples(index=False, name=None)), ordered=True)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_index_and_ranking(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = joined(folder)[2].dropna(subset=["solar_rad_wm2", "wind_speed_ms"])
    mean = rows.groupby("name")[["solar_rad_wm2", "wind_speed_ms"]].mean()
    index = {n: s + 100 * w for n, s, w in mean.itertuples()}
    assert_same(rows_of(J.renewable_index(spark, folder)), [(n, s, w, index[n]) for n, s, w in mean.itertuples()])
    got = J.renewable_ranking(spark, folder).collect()
    assert {r["name"] for r in got} == set(index)
    for r in got:
        assert r["rank"] == 1 + sum(v > index[r["name"]] + 1e-9 for v in index.values())
        assert r["share"] == pytest.approx(index[r["name"]] / sum(index.values()))


# Two sites that share a name, made up for the test. Readings that lack a measure, or that belong to no site, do not count.
SITES = [(1, "Moor", 1.0, 2.0, "UTC"), (2, "Moor", 1.5, 2.0, "UTC"), (3, "Fell", 5.0, 6.0, "UTC")]
READINGS = [(1, "2024-01-31T23:00", 2.0, 100.0), (1, "2024-02-01T00:00", 4.0, 300.0), (2, "2024-01-01T00:00", 6.0, 0.0), (2, "2024-01-01T01:00", None, 50.0), (3, "2024-01-01T00:00", 1.0, None), (9, "2024-01-01T00:00", 9.0, 9.0)]


def test_index_by_site_and_by_month(spark):
    sites = spark.createDataFrame(SITES, schemas.LOCATIONS)
    weather = spark.createDataFrame([(i, site, at, 0.0, wind, solar) for i, (site, at, wind, solar) in enumerate(READINGS)], schemas.WEATHER_HOURLY)
    assert rows_of(P.renewable_index_by_site(sites, weather)) == [(2, "Moor", 1.5, 2.0, 1, 0.0, 6.0, 600.0), (1, "Moor", 1.0, 2.0, 2, 200.0, 3.0, 500.0)]
    assert rows_of(P.monthly_renewable_index(sites, weather)) == [("Moor", 2024, 1, 50.0, 4.0, 450.0), ("Moor", 2024, 2, 300.0, 4.0, 700.0)]


@pytest.mark.parametrize("height", [10.0, 120.0])
def test_hub_height_wind(spark, odd, height):
    rows = joined(odd)[2].dropna(subset=["wind_speed_ms"])
    grouped = rows.groupby(["name", "hour"])["wind_speed_ms"]
    want = [(*key, v.mean() / 3.6 * (height / 10) ** 0.2, len(v)) for key, v in grouped]
    assert_same(rows_of(J.hub_height_wind_profile(spark, odd, height, 0.2)), want, ordered=True)

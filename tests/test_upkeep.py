"""Store repair, backfill and the resource study, against plain readings of the same rules."""

import math

import pandas as pd
import pytest

from siteprofile import schemas
from siteprofile.jobs import exports as JE
from siteprofile.plans.export import as_numbers
from siteprofile.plans.repair import repair
from siteprofile.session import fresh_dir

from . import brute
from .conftest import assert_same, rows_of
from .test_supply import hourly, text

MEASURES = list(schemas.MEASURES)


def plain(value):
    return None if isinstance(value, float) and math.isnan(value) else value


def lacking_hours(folder):
    """What a backfill appends: saved hours of incomplete dates that are not stored."""
    saved = {}
    for r in sorted(brute.responses(folder), key=lambda r: r["seq"]):
        for _, _, at, *values in brute.flatten(r):
            if at is not None:
                saved.setdefault((r["latitude"], r["longitude"]), {})[at] = values
    sites, rows = hourly(folder)
    stored = pd.read_parquet(f"{folder}/weather_hourly.parquet")
    keys = set(zip(stored["location_id"], stored["timestamp_utc"]))
    present = {site: set(group["hour"]) for site, group in rows.groupby("location_id")}
    last = (pd.Timestamp("2025-01-01") - pd.Timestamp("1970-01-01")).days
    for site in sites.itertuples():
        hours = present.get(site.id, set())
        days = range(int(min(hours)) // 24, last + 1) if hours else []
        open_dates = {text(d * 24)[:10] for d in days if any(d * 24 + h not in hours for h in range(24))}
        for at, values in saved.get((site.latitude, site.longitude), {}).items():
            if at[:10] in open_dates and (site.id, at) not in keys:
                yield site.id, at, *values


def test_resource_study(spark, odd):
    """The study holds the numbers of the eight profiles over the store after the load."""
    root = fresh_dir(spark, "study")
    got = rows_of(JE.resource_study(spark, odd, root))
    new_sites, appended, _ = brute.sequential_load(odd)
    sites, readings = (pd.read_parquet(f"{odd}/{t}.parquet") for t in ("locations", "weather_hourly"))
    ids = {(s.name_, s.latitude, s.longitude): s.id for s in sites.rename(columns={"name": "name_"}).sort_values("id", ascending=False).itertuples()}
    ids |= {site: found[0] + 10**6 for site, found in new_sites.items()}
    sites = pd.concat([sites[["id", "name"]], pd.DataFrame([(ids[s], s[0]) for s in new_sites], columns=["id", "name"])])
    new = pd.DataFrame([(ids[r[:3]], *r[3:7]) for r in appended], columns=["location_id", "timestamp_utc", *MEASURES])
    readings = pd.concat([readings, new])
    counts = readings.groupby("location_id").size()
    of = lambda report: [r[1:] for r in got if r[0] == report]
    assert_same(of("observation_counts"), [(name, None, None, "n_obs", float(counts.get(i, 0))) for i, name in zip(sites["id"], sites["name"])])
    rows = brute.named_readings(sites, readings)
    assert_same(of("avg_wind_by_location"), [(n, None, None, "avg_wind_ms", v) for n, v in brute.means(rows, ["name"], "wind_speed_ms")])
    assert_same(of("solar_diurnal_profile"), [(n, h, None, "avg_solar_wm2", v) for n, h, v in brute.means(rows, ["name", "hour"], "solar_rad_wm2")])
    assert len(of("top_wind_hours")) == 10 and all(r[2] for r in of("top_wind_hours"))
    assert len({r[0] for r in got}) == 8 and len(of("renewable_index")) % 3 == 0


def test_numbers_of_profiles(spark):
    df = spark.createDataFrame([("a", 3, 1.5, None)], "name string, hour int, x double, y long")
    assert rows_of(as_numbers({"p": df})) == [("p", "a", 3, None, "x", 1.5), ("p", "a", 3, None, "y", None)]

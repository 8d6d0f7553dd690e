"""Cleaned series, droughts, wind correlation by distance and merged places, against plain readings of the same rules."""

import math
import re

import numpy as np
import pandas as pd
import pytest

from siteprofile import schemas
from siteprofile.jobs import analysis as JA
from siteprofile.jobs import loading as JL
from siteprofile.jobs import profiles as JP
from siteprofile.operators import sites as SI
from siteprofile.operators import supply as SU

from .conftest import assert_same, rows_of

HOUR = re.compile(r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):00(:00)?")


def hourly(folder):
    """The lowest-id reading of every hour of each stored site, hours counted from 1970, and the sites."""
    sites, rows = (pd.read_parquet(f"{folder}/{t}.parquet") for t in ("locations", "weather_hourly"))
    rows = rows[rows["location_id"].isin(sites["id"]) & rows["timestamp_utc"].map(lambda t: bool(HOUR.fullmatch(t)))].copy()
    stamps = pd.to_datetime(rows["timestamp_utc"].str[:13], format="%Y-%m-%dT%H", errors="coerce")
    rows["hour"] = (stamps - pd.Timestamp("1970-01-01")) // pd.Timedelta(hours=1)
    return sites, rows[rows["hour"].notna()].sort_values("id").drop_duplicates(["location_id", "hour"])


def text(hour):
    return str(pd.Timestamp("1970-01-01") + pd.Timedelta(hours=int(hour)))[:13].replace(" ", "T") + ":00"


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_clean_series(spark, request, scale):
    folder = request.getfixturevalue(scale)
    sites, rows = hourly(folder)
    names, want = dict(zip(sites["id"], sites["name"])), []
    limits = {"temperature_c": (-90, 60), "wind_speed_ms": (0, 400), "solar_rad_wm2": (0, 1400)}
    for site, own in rows.groupby("location_id"):
        own = own.set_index("hour")
        values = {m: {h: v for h, v in own[m].items() if lo <= v <= hi} for m, (lo, hi) in limits.items()}
        for h in range(int(own.index.min()), int(own.index.max()) + 1):
            out, filled = [], 0
            for m in limits:
                v, before, behind = (values[m].get(h + k) for k in (0, -1, 1))
                if v is None and before is not None and behind is not None:
                    v, filled = (before + behind) / 2, filled + 1
                out.append(v if v is None or m != "wind_speed_ms" else v / 3.6)
            want.append((site, names[site], text(h), *out, h in own.index, filled))
    got = rows_of(JA.clean_hourly_series(spark, folder))
    assert_same(got, want)
    assert len(got) == sum(r["expected"] for r in JA.data_completeness(spark, folder).collect() if r["location_id"] in names)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_droughts(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = hourly(folder)[1].dropna(subset=["solar_rad_wm2", "wind_speed_ms"])
    means = rows.groupby("hour")[["solar_rad_wm2", "wind_speed_ms"]].mean()
    index = (means["solar_rad_wm2"] + 100 * means["wind_speed_ms"]).to_dict()
    limit, runs = 0.75 * np.mean([*index.values()]), []
    for h in sorted(h for h, v in index.items() if v < limit):
        if runs and runs[-1][-1] == h - 1:
            runs[-1].append(h)
        else:
            runs.append([h])
    want = [(text(r[0]), text(r[-1]), len(r), min(index[h] for h in r), float(np.mean([index[h] for h in r]))) for r in runs]
    assert want
    assert_same(rows_of(JP.supply_droughts(spark, folder)), want, ordered=True)


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_wind_correlation_by_distance(spark, request, scale):
    folder = request.getfixturevalue(scale)
    sites, rows = hourly(folder)
    winds = rows.dropna(subset=["wind_speed_ms"]).pivot(index="hour", columns="location_id", values="wind_speed_ms")
    bins, at = {}, {r.id: (r.latitude, r.longitude) for r in sites.itertuples()}
    for a in winds:
        for b in winds:
            if a < b and (km := distance(at[a], at[b])) < 4000:
                both = winds[[a, b]].dropna()
                if len(both) >= 24 and both[a].nunique() > 1 and both[b].nunique() > 1:
                    bins.setdefault(int(km // 50) * 50, []).append(both[a].corr(both[b]))
    want = [(k, len(v), float(np.mean(v))) for k, v in sorted(bins.items())]
    assert want
    assert_same(rows_of(JP.wind_smoothing_distance(spark, folder, within_km=4000.0)), want, ordered=True)


def portfolio(sites, rows, size=10, share=0.9):
    """The same choice, by trying every site at every step over a table of hours by sites."""
    rows = rows.dropna(subset=["solar_rad_wm2", "wind_speed_ms"])
    index = rows.assign(index=rows["solar_rad_wm2"] + 100 * rows["wind_speed_ms"]).pivot(index="hour", columns="location_id", values="index")
    fit = sorted(s for s in index if index[s].mean() > 0 and index[s].count() >= share * len(index))
    names, group, out = dict(zip(sites["id"], sites["name"])), [], []
    while len(out) < size and len(group) < len(fit):
        tried = []
        for site in fit:
            if site not in group:
                supply = index[[*group, site]].mean(axis=1).dropna()
                tried.append((round(supply.std(ddof=0) / supply.mean(), 12), site, supply.mean()))
        variation, site, mean = min(tried)
        group.append(site)
        out.append((len(group), site, names[site], variation, mean))
    return out


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_portfolio(spark, request, scale):
    folder = request.getfixturevalue(scale)
    want = portfolio(*hourly(folder))
    assert want
    assert_same(rows_of(JP.site_portfolio(spark, folder)), want, ordered=True)


def test_portfolio_with_ties_and_gaps(spark):
    # Made-up sites over three blocks of hours: random ones with gaps, twins, two constant ones, one too sparse, one below zero.
    rng, rows = np.random.default_rng(8), []
    hours = [text(h) for h in range(473_000, 474_300)]
    twin = rng.uniform(5, 15, len(hours))
    for site in range(1, 19):
        winds = {3: twin, 4: twin, 9: np.full(len(hours), 7.3), 6: np.full(len(hours), 0.1), 12: -twin}.get(site, rng.gamma(2.0, 4.0, len(hours)))
        gap = range(0) if site in (3, 4, 6, 9) else range(600, 1000) if site == 13 else range(site * 50, site * 50 + 100)
        rows += [(site, t, float(w)) for i, (t, w) in enumerate(zip(hours, winds)) if i not in gap]
    weather = spark.createDataFrame([(i, s, t, None, w, 0.0) for i, (s, t, w) in enumerate(rows)], schemas.WEATHER_HOURLY)
    locations = spark.createDataFrame([(s, f"Site {s}", 1.0, float(s), "UTC") for s in range(1, 20)], schemas.LOCATIONS)
    got = rows_of(SU.site_portfolio(locations, weather, size=20))
    frame = pd.DataFrame([(s, t, w, 0.0) for s, t, w in rows], columns=["location_id", "hour", "wind_speed_ms", "solar_rad_wm2"])
    assert_same(got, portfolio(locations.toPandas(), frame, size=20), ordered=True)
    order = [r[1] for r in got]
    assert order[0] == 6 and got[0][3] == 0.0 and order.index(3) < order.index(4) and not {12, 13, 19} & {*order} and len(got) == 16
    assert SU.site_portfolio(locations, weather.limit(0)).count() == 0


def test_near_sites_are_found_everywhere(spark):
    # Points at the poles, along the date line, and at one spot.
    rng = np.random.default_rng(5)
    points = [(90.0, 0.0), (89.9, 170.0), (-90.0, 5.0), (-89.0, -170.0), (10.0, 179.9), (10.0, -179.9), (10.0, 180.0), (0.0, 0.0), (0.0, 0.0)]
    points += [(float(np.degrees(np.arcsin(z))), float(lon)) for z, lon in zip(rng.uniform(-1, 1, 300), rng.uniform(-180, 180, 300))]
    sites = spark.createDataFrame([(i, "X", *p, "UTC") for i, p in enumerate(points)], schemas.LOCATIONS)
    got = {(r["a"], r["b"]) for r in SU.site_pairs(sites, 700.0).collect()}
    assert got == {(i, j) for i, p in enumerate(points) for j, q in enumerate(points) if i < j and distance(p, q) < 700}


def places(rows, threshold):
    """Groups of matching listings, by merging until nothing changes."""
    form = lambda name: re.sub(r"\s+", " ", name).strip().lower()
    groups = [[r] for r in rows if None not in r[1:]]
    merged = True
    while merged:
        merged = False
        for i, a in enumerate(groups):
            for b in groups[i + 1 :]:
                if any(form(x[1]) == form(y[1]) and abs(x[2] - y[2]) <= threshold and abs(x[3] - y[3]) <= threshold for x in a for y in b):
                    a += b
                    groups.remove(b)
                    merged = True
                    break
    return groups


def test_listings_of_one_place_are_merged(spark):
    # Listings made up so that chains of close ones run through several cells.
    rng = np.random.default_rng(6)
    rows = [(i, ["Moor", " moor", "MOOR ", "Fell"][i % 4], 10 + round(float(rng.uniform(0, 0.02)), 4), -5 + round(float(rng.uniform(0, 0.02)), 4)) for i in range(150)]
    rows += [(200 + i, "Moor", 50.0 + i * 0.0009, 1.0) for i in range(12)] + [(300, None, 1.0, 1.0), (301, "Moor", None, 1.0), (302, *rows[5][1:])]
    stored = [rows[40], rows[7], rows[-1], (0, "Moor", 50.0 + 5 * 0.0009, 1.0)]
    sites = spark.createDataFrame(rows, schemas.SITES)
    locations = spark.createDataFrame([(i, *r[1:], "UTC") for i, r in enumerate(stored)], schemas.LOCATIONS)
    known, want = {r[1:] for r in stored}, []
    for group in places(rows, 0.001):
        best = min(group, key=lambda r: (r[1:] not in known, r[0]))
        want.append((*best, sorted(r[0] for r in group if r is not best)))
    got = rows_of(SI.site_list_clean(sites, locations))
    assert got == sorted(want) and max(len(r[4]) for r in got) >= 11
    assert SI.site_list_clean(sites.limit(0), locations).count() == 0


def test_clean_list_is_a_site_list(spark, odd):
    clean = JL.site_list_clean(spark, odd)
    listed = [s for r in clean.collect() for s in (r["seq"], *r["merged_seqs"])]
    complete = pd.read_parquet(f"{odd}/sites.parquet").dropna()
    assert sorted(listed) == sorted(complete["seq"])
    assert clean.select("seq", "name", "latitude", "longitude").dropna().count() == clean.count()

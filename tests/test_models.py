"""Model jobs against brute-force numpy versions and their quality laws."""

import collections
import math

import numpy as np
import pytest

from siteprofile import schemas
from siteprofile.jobs import models as J
from siteprofile.operators import models as M
from siteprofile.sources.tables import read_weather
from siteprofile.functions.timekeys import hour_of_day
from siteprofile.operators.series import wind_pairs

from pyspark.sql import functions as F

from .conftest import assert_same, duck, rows_of


def weibull_mle(xs):
    xs = np.asarray(xs, dtype=float)
    lx = np.log(xs)

    def g(k):
        w = (xs / xs.max()) ** k
        return (w * lx).sum() / w.sum() - 1 / k - lx.mean()

    lo, hi = 1e-3, 100.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if g(mid) > 0:
            hi = mid
        else:
            lo = mid
    k = (lo + hi) / 2
    return k, (np.mean(xs**k)) ** (1 / k)


def test_weibull_matches_bisection(spark, sf001):
    got = {r["name"]: r for r in J.weibull_wind_fit(spark, sf001).collect()}
    vals = collections.defaultdict(list)
    for name, w in duck(sf001).execute(
        "SELECT l.name, w.wind_speed_ms FROM weather_hourly w JOIN locations l ON l.id = w.location_id WHERE w.wind_speed_ms > 0"
    ).fetchall():
        vals[name].append(w)
    assert set(got) == set(vals)
    for name, xs in vals.items():
        assert got[name]["n"] == len(xs)
        k, c = weibull_mle(xs)
        assert math.isclose(got[name]["shape"], k, rel_tol=1e-6)
        assert math.isclose(got[name]["scale"], c, rel_tol=1e-6)


def test_solar_gap_fill_beats_baseline_on_held_out_rows(spark, sf001):
    weather = read_weather(spark, sf001)
    solar = weather.where(F.col("solar_rad_wm2").isNotNull())
    draw = F.abs(F.xxhash64("id", F.lit(11)).cast("double")) / float(2**63)
    hidden = solar.where(draw < 0.1)
    train = solar.where(draw >= 0.1)
    pred = M.solar_gap_fill(weather, train=train, targets=hidden.drop("solar_rad_wm2"))
    truth = hidden.select("id", "solar_rad_wm2")
    model_mae = pred.join(truth, "id").select(F.avg(F.abs(F.col("predicted_solar_wm2") - F.col("solar_rad_wm2")))).first()[0]
    base = train.groupBy("location_id", hour_of_day("timestamp_utc").alias("h")).agg(F.avg("solar_rad_wm2").alias("m"))
    base_pred = hidden.withColumn("h", hour_of_day("timestamp_utc")).join(base, ["location_id", "h"], "left")
    base_mae = base_pred.select(F.avg(F.abs(F.coalesce(F.col("m"), F.lit(0.0)) - F.col("solar_rad_wm2")))).first()[0]
    assert model_mae <= 1.1 * base_mae
    full = J.solar_gap_fill_model(spark, sf001)
    assert full.count() == weather.where(F.col("solar_rad_wm2").isNull()).count()
    assert full.where((F.col("predicted_solar_wm2") < 0) | (F.col("predicted_solar_wm2") > 1400)).count() == 0


def test_next_hour_model_fits_least_squares(spark, sf001):
    got = {r["location_id"]: r for r in J.wind_next_hour_model(spark, sf001).collect()}
    pairs = rows_of(wind_pairs(read_weather(spark, sf001)))
    by = collections.defaultdict(list)
    for loc, _, before, after in pairs:
        by[loc].append((before, after))
    for loc, xy in by.items():
        x, y = np.array(xy).T
        slope, intercept = np.polyfit(x, y, 1) if np.var(x) > 0 else (0.0, y.mean())
        assert math.isclose(got[loc]["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[loc]["intercept"], intercept, rel_tol=1e-6, abs_tol=1e-6)
        assert got[loc]["n_pairs"] == len(xy)


def test_similar_sites_brute_force(spark, odd):
    got = rows_of(M.similar_sites(read_weather(spark, odd), k=5, block_rows=2))
    shapes = {r[0]: np.array(r[1]) for r in rows_of(M.wind_shapes(read_weather(spark, odd)))}
    want = []
    for a, u in shapes.items():
        sims = sorted(((-float(u @ v), b) for b, v in shapes.items() if b != a))[:5]
        want += [(a, r, b, -s) for r, (s, b) in enumerate(sims, start=1)]
    assert_same(got, want)


def test_weibull_fit_of_nearly_equal_speeds_ends(spark):
    # Speeds made up so that rounding hides the last digits of the fit.
    sites = spark.createDataFrame([(i, f"S{i}", 1.0, 2.0, "UTC") for i in range(40)], schemas.LOCATIONS)
    rows = [(100 * i + j, i, f"2024-01-{j + 1:02d}T00:00", 1.0, 10 + i / 7 + (1e-4 if j % 3 else 0.0), 1.0) for i in range(40) for j in range(20)]
    fits = M.weibull_wind_fit(sites, spark.createDataFrame(rows, schemas.WEATHER_HOURLY)).collect()
    for r in fits:
        x = np.array([row[4] for row in rows if f"S{row[1]}" == r["name"]])
        y = np.log(x / x.max())
        w = np.exp(r["shape"] * y)
        assert (w @ y) / w.sum() - 1 / r["shape"] - y.mean() == pytest.approx(0, abs=1e-10)


def test_site_profile_clusters_and_refetch_plan_run(spark, sf001):
    clusters = J.site_profile_clusters(spark, sf001).collect()
    assert clusters and all(0 <= r["cluster"] < 4 for r in clusters)
    plan = J.refetch_plan(spark, sf001).collect()
    assert plan and all(r["start_date"] <= r["end_date"] <= "2025-01-01" for r in plan)


def test_block_scorer_matches_brute_force_with_ties():
    import pandas as pd

    rng = np.random.default_rng(3)
    vecs = rng.integers(0, 3, size=(60, 24)).astype(float) + 0.1
    vecs[10] = vecs[11] = vecs[12] = vecs[13]  # exact ties in similarity
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    frame = pd.DataFrame({"location_id": np.arange(100, 160), "u": list(unit)})
    got = M._top_similar(5, chunk_rows=7)(frame, frame)
    want = []
    for i, a in enumerate(unit):
        sims = sorted((-round(float(a @ b), 12), 100 + j) for j, b in enumerate(unit) if j != i)[:5]
        want += [(100 + i, r, o, -s) for r, (s, o) in enumerate(sims, start=1)]
    got_rows = [(int(a), int(b), int(c), round(d, 9)) for a, b, c, d in got.itertuples(index=False)]
    assert got_rows == [(a, b, c, round(d, 9)) for a, b, c, d in want]

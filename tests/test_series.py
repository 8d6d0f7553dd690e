"""Series, site and audit jobs agree with plain SQL or a row-by-row Python reading."""

import collections
import math

import pytest

from siteprofile.jobs import analysis as J
from siteprofile.operators import series_sql as S

from . import brute
from .conftest import assert_same, duck, rows_of


def test_approx_sites_per_day_within_tolerance(spark, sf001):
    got = dict(rows_of(J.approx_sites_per_day(spark, sf001)))
    want = dict(duck(sf001).execute(S.SITES_PER_DAY_EXACT_SQL).fetchall())
    assert set(got) == set(want)
    for day, n in want.items():
        assert abs(got[day] - n) <= math.ceil(0.05 * n)


def test_timezone_drift_audit(spark, odd):
    import pyarrow.parquet as pq

    locs = pq.read_table(f"{odd}/locations.parquet").to_pylist()
    stored = {(r["name"], r["latitude"], r["longitude"]): r for r in locs}
    diffs = collections.defaultdict(set)
    counts = collections.Counter()
    for r in brute.responses(odd):
        d = brute.body_object(r)
        if d is None:
            continue
        tz = d["timezone"] if "timezone" in d else "UTC"
        loc = stored.get((r["name"], r["latitude"], r["longitude"]))
        if tz is None or loc is None or tz == loc["timezone"]:
            continue
        diffs[loc["id"]].add(tz)
        counts[loc["id"]] += 1
    want = [(i, next(r["timezone"] for r in locs if r["id"] == i), sorted(v), counts[i]) for i, v in diffs.items()]
    assert_same(rows_of(J.timezone_drift_audit(spark, odd)), want)


def test_revised_readings(spark, odd):
    groups = collections.defaultdict(list)
    for r in brute.responses(odd):
        for seq, _, ts, t, w, s in brute.flatten(r):
            if ts is not None:
                groups[(r["name"], r["latitude"], r["longitude"], ts)].append((seq, (t, w, s)))
    want = []
    for k, v in groups.items():
        versions = {x[1] for x in v}
        if len(versions) >= 2:
            want.append((*k, len(v), len(versions), min(x[0] for x in v), max(x[0] for x in v)))
    assert want
    assert_same(rows_of(J.revised_readings(spark, odd)), want)


def test_reading_sample_is_reproducible_and_bounded(spark, sf001):
    a = rows_of(J.reading_sample(spark, sf001, fraction=0.2, seed=3))
    b = rows_of(J.reading_sample(spark, sf001, fraction=0.2, seed=3))
    assert sorted(a) == sorted(b)
    n = duck(sf001).execute("SELECT count(*) FROM weather_hourly").fetchone()[0]
    f = 0.2
    assert abs(len(a) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    assert len({r[0] for r in a}) == len(a)
    assert sorted(rows_of(J.reading_sample(spark, sf001, fraction=0.2, seed=4))) != sorted(a)


def test_stratified_sample_takes_min_of_quota_and_rows(spark, odd):
    got = rows_of(J.stratified_site_sample(spark, odd, per_site=24, seed=5))
    counts = dict(duck(odd).execute("SELECT location_id, count(*) FROM weather_hourly GROUP BY 1").fetchall())
    per = collections.Counter(r[1] for r in got)
    assert per == {k: min(24, v) for k, v in counts.items()}
    ids = [r[0] for r in got]
    assert len(ids) == len(set(ids))
    all_rows = set(map(tuple, duck(odd).execute("SELECT * FROM weather_hourly").fetchall()))
    assert all(tuple(r) in all_rows for r in got)

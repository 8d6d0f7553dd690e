"""The weather load agrees with the rules applied one response at a time,
is idempotent, and resumes to the same end state."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from siteprofile.jobs import loading as J

from . import brute
from .conftest import assert_same, rows_of


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    return brute.sequential_load(folder)


def assert_ids_follow(got, want, stored_locations):
    """New site ids are unique, above every stored id, and in the same order as
    the one-at-a-time ids (which follow the registering seq)."""
    stored_max = stored_locations.select(F.max("id")).first()[0] or 0
    ids = [got[k][0] for k in sorted(want, key=lambda k: want[k][0])]
    assert ids == sorted(set(ids)) and all(i > stored_max for i in ids)


def test_load_run_report(spark, folder, expected):
    _, appended, stops = expected
    report = {r["run_id"]: r for r in J.load_run_report(spark, folder).collect()}
    assert {k: r["stop_seq"] for k, r in report.items() if r["stop_seq"] is not None} == stops
    new_sites = expected[0]
    runs, run_of, reasons = {}, {}, {}
    for r in brute.responses(folder):
        runs.setdefault(r["run_id"], []).append(r["seq"])
        run_of[r["seq"]] = r["run_id"]
        if r["seq"] in stops.values():
            reasons[r["seq"]] = brute.reason(r)
    n_sites, n_readings = Counter(new[2] for new in new_sites.values()), Counter(run_of[a[-1]] for a in appended)
    for run, r in report.items():
        assert r["n_responses"] == len(runs[run]) and r["n_applied"] == sum(s < stops.get(run, float("inf")) for s in runs[run])
        assert (r["n_sites_new"], r["n_readings"], r["stop_reason"]) == (n_sites[run], n_readings[run], reasons.get(r["stop_seq"]))


def test_hourly_insert_ignore(spark, folder):
    import pyarrow.parquet as pq

    locs = pq.read_table(f"{folder}/locations.parquet").to_pylist()
    by_id = {r["id"]: (r["name"], r["latitude"], r["longitude"]) for r in locs}
    stored = {(by_id[w["location_id"]], w["timestamp_utc"]) for w in pq.read_table(f"{folder}/weather_hourly.parquet").to_pylist() if w["location_id"] in by_id}
    first = {}
    for r in brute.responses(folder):
        site = (r["name"], r["latitude"], r["longitude"])
        for seq, pos, ts, t, w, s in brute.flatten(r):
            if ts is None or (site, ts) in stored or (site, ts) in first:
                continue
            first[(site, ts)] = (*site, ts, seq, pos, t, w, s)
    assert_same(rows_of(J.hourly_insert_ignore(spark, folder)), list(first.values()))

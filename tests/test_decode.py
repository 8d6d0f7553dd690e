"""Response decoding, validation and flattening agree with a row-by-row Python reading."""

import pytest

from siteprofile.operators import decode as D
from siteprofile.sources.tables import read_responses

from . import brute
from .conftest import assert_same, rows_of


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_payload_decode(spark, folder):
    got = rows_of(D.payload_decode(read_responses(spark, folder)))
    want = [x for x in (brute.decode(r) for r in brute.responses(folder)) if x is not None]
    assert_same(got, want)


def test_responses_validate(spark, folder):
    got = rows_of(D.responses_validate(read_responses(spark, folder)))
    want = [(r["seq"], r["run_id"], brute.reason(r)) for r in brute.responses(folder) if brute.reason(r)]
    assert want, "the tables carry broken responses"
    assert_same(got, want)


def test_hourly_flatten(spark, folder):
    got = rows_of(D.hourly_flatten(read_responses(spark, folder)))
    want = [row for r in brute.responses(folder) for row in brute.flatten(r)]
    assert_same(got, want)


def test_odd_bodies(spark):
    # Bodies made up for the test: NaN, a text element, null arrays, absent keys, truncated JSON.
    rows = [
        (1, 1, 200, '{"timezone":"GMT","hourly":{"time":["2024-01-01T00:00","2024-01-01T01:00"],"temperature_2m":[1,NaN],"wind_speed_10m":[2,3],"shortwave_radiation":[0,5]}}'),
        (2, 1, 200, '{"hourly":{"time":["t"],"temperature_2m":["x"],"wind_speed_10m":[1],"shortwave_radiation":[1]}}'),
        (3, 1, 200, '{"timezone":null,"hourly":{"time":["t"],"temperature_2m":[1],"wind_speed_10m":null,"shortwave_radiation":[1]}}'),
        (4, 2, 200, '{"timezone":null}'),
        (5, 2, 200, '{"timezone":"UTC","hourly":{"time":'),
        (6, 2, None, None),
        (7, 2, 503, "<html>busy</html>"),
        (8, 2, 200, '{"hourly":null}'),
    ]
    df = spark.createDataFrame(rows, "seq long, run_id long, status int, body string")
    reasons = dict((r[0], r[2]) for r in rows_of(D.responses_validate(df)))
    assert reasons == {2: "bad_element", 3: "array_null", 4: "timezone_null", 5: "malformed", 6: "timeout", 7: "http_error", 8: "hourly_null"}
    flat = sorted(rows_of(D.hourly_flatten(df)))
    assert flat[:2] == [(1, 0, "2024-01-01T00:00", 1.0, 2.0, 0.0), (1, 1, "2024-01-01T01:00", None, 3.0, 5.0)]
    decoded = {r[0]: r for r in rows_of(D.payload_decode(df))}
    assert decoded[4] == (4, None, False, 0, 0, 0, 0, 0)
    assert decoded[8] == (8, "UTC", False, None, None, None, None, None)
    assert 5 not in decoded and 7 not in decoded


def test_quarantine_holds_flagged_responses_once(spark, folder):
    from siteprofile.jobs import loading as J
    from siteprofile.session import fresh_dir

    path = fresh_dir(spark, "quarantine-test")
    got = rows_of(J.responses_validate(spark, folder, path))
    want = [(r["seq"], r["run_id"], brute.reason(r)) for r in brute.responses(folder) if brute.reason(r)]
    assert_same(got, want)
    stored = spark.read.parquet(path)
    assert stored.count() == len(want)
    assert set(stored.columns) >= {"seq", "run_id", "status", "body", "reason"}

"""The profile jobs agree with their plain SQL statements, run in DuckDB."""

import pytest

from siteprofile.jobs import profiles as J

from .conftest import duck


def test_approx_quantiles_are_close_to_exact(spark, sf001):
    exact = {r["name"]: r for r in J.wind_speed_percentiles(spark, sf001).collect()}
    approx = J.approx_wind_quantiles(spark, sf001).collect()
    values = {}
    for r in duck(sf001).execute(
        "SELECT l.name, list(w.wind_speed_ms ORDER BY w.wind_speed_ms) FROM weather_hourly w "
        "JOIN locations l ON w.location_id = l.id WHERE w.wind_speed_ms IS NOT NULL GROUP BY l.name"
    ).fetchall():
        values[r[0]] = r[1]
    assert {r["name"] for r in approx} == set(exact)
    for r in approx:
        vs = values[r["name"]]
        n = len(vs)
        assert r["n"] == n
        for p, col in [(0.5, "p50_wind"), (0.9, "p90_wind"), (0.99, "p99_wind")]:
            target = -(-int(p * 100) * n // 100)
            positions = [i + 1 for i, v in enumerate(vs) if v == r[col]]
            assert positions and min(abs(q - target) for q in positions) <= 0.01 * n + 1e-9

"""Report export, monthly export and the hourly aggregate upsert."""

import os

from siteprofile.jobs import exports as J
from siteprofile.jobs import profiles as P
from siteprofile.plans import export as E
from siteprofile.session import fresh_dir

from .conftest import assert_same, duck, rows_of


def test_profile_report_export(spark, odd):
    root = fresh_dir(spark, "report-test")
    first = dict(rows_of(J.profile_report_export(spark, odd, root)))
    assert len(first) == 8
    con = duck(odd)
    for job in (P.avg_solar_by_location, P.top_wind_hours, P.wind_diurnal_profile, P.renewable_index):
        want = rows_of(job(spark, odd))
        assert first[job.__name__] == len(want)
        assert_same(rows_of(E.read_report(spark, root, job.__name__)), want, ordered=True)
    old = E.current_version(spark, root)
    J.profile_report_export(spark, odd, root)
    assert E.current_version(spark, root) != old
    assert first["observation_counts"] == con.execute("SELECT count(*) FROM locations").fetchone()[0]

"""Physical plans: work stays in the JVM, top-k is a per-task top-k, filters and
column pruning reach the Parquet scan."""

import json

import pytest

from siteprofile import schemas
from siteprofile.functions import payload as B
from siteprofile.jobs import analysis as JA
from siteprofile.jobs import loading as JL
from siteprofile.jobs import models as JM
from siteprofile.jobs import profiles as JP
from siteprofile.operators import decode as D
from siteprofile.sources.tables import read_responses

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    JP.observation_counts, JP.avg_solar_by_location, JP.top_solar_hours, JP.solar_diurnal_profile,
    JP.avg_wind_by_location, JP.top_wind_hours, JP.wind_diurnal_profile, JP.renewable_index,
    JP.wind_speed_percentiles, JP.solar_wind_correlation, JP.monthly_profile,
    JL.payload_decode, JL.hourly_flatten, JL.hourly_insert_ignore, JL.site_lookup, JL.near_duplicate_sites,
    JA.data_completeness, JA.hourly_gaps, JA.measure_outages, JA.rolling_24h_wind, JA.interpolate_single_gaps,
    JA.revised_readings, JA.refetch_audit, JA.timezone_drift_audit, JA.approx_sites_per_day,
    JM.wind_next_hour_model, JM.solar_gap_fill_model,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_python_only_where_needed(spark, sf001):
    assert "MapInPandas" in plan_of(JA.archive_fetch(spark, sf001))


@pytest.mark.parametrize("job", [JP.top_solar_hours, JP.top_wind_hours])
def test_top_k_is_take_ordered(spark, sf001, job):
    assert "TakeOrderedAndProject" in plan_of(job(spark, sf001))


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_of(JP.renewable_index(spark, sf001))
    assert "IsNotNull(solar_rad_wm2)" in plan and "IsNotNull(wind_speed_ms)" in plan
    assert "ReadSchema: struct<location_id:bigint,wind_speed_ms:double,solar_rad_wm2:double>" in plan


def test_profiles_aggregate_before_joining_sites(spark, sf001):
    plan = plan_of(JP.avg_wind_by_location(spark, sf001))
    assert plan.count("HashAggregate") >= 4
    assert "partial_sum(wind_speed_ms" in plan


def test_first_delivery_is_a_hash_aggregate(spark, sf001):
    plan = plan_of(JL.hourly_insert_ignore(spark, sf001))
    assert "partial_min_by" in plan and "SortAggregate" not in plan


def test_each_body_is_parsed_once(spark, sf001):
    plan = plan_of(JL.hourly_flatten(spark, sf001))
    # One typed parse plus the two raw-text parses of the slow path.
    assert plan.count("from_json") == 3


def test_flatten_moves_no_readings(spark, odd):
    plan = plan_of(JL.hourly_flatten(spark, odd))
    assert "Exchange hashpartitioning" not in plan and "HashAggregate" not in plan
    assert JL.hourly_flatten(spark, odd).count() == D.hourly_flatten(read_responses(spark, odd)).count()


def test_hours_move_in_pieces_before_they_are_compared(spark, odd):
    """No task compares the hours of a whole file: they first go to the partition of their site and month."""
    plan = plan_of(JL.hourly_insert_ignore(spark, odd))
    moved = plan.index("REPARTITION_BY_NUM")
    assert max(plan.index("Generate posexplode"), plan.index("partial_min_by")) < moved
    assert plan[:moved].count("Exchange") == 1


def test_pieces_hold_the_same_hours_as_rows(spark):
    """Made-up bodies: several months out of order, a repeated and a null time, a text that is no date, arrays of unequal length."""
    times = [["2024-01-31T23:00", "2024-02-01T00:00", None, "2024-01-01T00:00", "2024-01-31T23:00", "soon"], ["2024-03-01T00:00"] * 3, [None], [], ["2024-05-01T00:00", "2024-05-01T01:00"]]
    rows = []
    for seq, texts in enumerate(times, 1):
        values = [seq * 10.0 + i for i in range(len(texts))]
        hourly = {"time": texts, "temperature_2m": values, "wind_speed_10m": values, "shortwave_radiation": values[:5]}
        rows.append((seq, 200, json.dumps({"timezone": "UTC", "hourly": hourly})))
    bodies = B.parsed(spark.createDataFrame(rows, "seq long, status int, body string"))
    columns = ["seq", "pos", "timestamp_utc", *schemas.MEASURES]
    read = lambda df: sorted(tuple(r) for r in df.where("timestamp_utc IS NOT NULL").select(columns).collect())
    assert read(B.piece_rows(B.hourly_pieces(bodies))) == read(B.hourly_rows(bodies, first_only=True))
    last = {(r[0], r[2]): r for r in read(B.hourly_rows(bodies))}
    assert read(B.piece_rows(B.hourly_pieces(bodies, last=True))) == sorted(last.values())
    months = [r[0] for r in B.hourly_pieces(bodies).where("seq = 1").orderBy("start").select("month").collect()]
    assert [m for m in months if m != "other"] == ["2024-01", "2024-02", "2024-01"]


def test_partitions_grow_with_the_hours(spark):
    pieces = spark.createDataFrame([(1.0, 2.0, "2024-01")], "latitude double, longitude double, month string")
    partitions = lambda hours: B.gathered(pieces, ["latitude", "longitude"], hours).rdd.getNumPartitions()
    assert (partitions(0), partitions(10 * B.TASK_HOURS)) == (1, 11)

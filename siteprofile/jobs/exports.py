"""Jobs that write results for other tools: profile reports, monthly folders,
and the hourly aggregate kept current across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.jobs.loading import new_store
from siteprofile.operators import profiles as P
from siteprofile.plans import export as E
from siteprofile.plans import load as L
from siteprofile.plans import store as S
from siteprofile.plans.upsert import HourlyAggregate
from siteprofile.session import fresh_dir
from siteprofile.sources.tables import read_locations, read_responses, read_weather


def profile_results(locations: DataFrame, weather: DataFrame) -> dict[str, tuple[DataFrame, list | None]]:
    """The eight resource profiles, each with the order its files keep."""
    tables = locations, weather
    desc = lambda c: [F.col(c).desc(), F.col("name").asc()]
    top = lambda c: [F.col(c).desc(), F.col("name").asc(), F.col("timestamp_utc").asc()]
    return {
        "observation_counts": (P.observation_counts(*tables), None),
        "avg_solar_by_location": (P.mean_by_name(*tables, P.SOLAR, "avg_solar_wm2"), desc("avg_solar_wm2")),
        "top_solar_hours": (P.top_hours(*tables, P.SOLAR), top(P.SOLAR)),
        "solar_diurnal_profile": (P.diurnal_profile(*tables, P.SOLAR, "avg_solar_wm2"), ["name", "hour"]),
        "avg_wind_by_location": (P.mean_by_name(*tables, P.WIND, "avg_wind_ms"), desc("avg_wind_ms")),
        "top_wind_hours": (P.top_hours(*tables, P.WIND), top(P.WIND)),
        "wind_diurnal_profile": (P.diurnal_profile(*tables, P.WIND, "avg_wind_ms"), ["name", "hour"]),
        "renewable_index": (P.renewable_index(*tables), desc("combined_renewable_index")),
    }


def profile_report_export(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write the eight profiles as one report version and make it current."""
    return E.publish_report(spark, root or fresh_dir(spark, "report"), profile_results(read_locations(spark, folder), read_weather(spark, folder)))


def resource_study(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the responses of ``folder``, then write all eight profiles of the updated store as one table and make it current."""
    store, root = new_store(spark, folder), root or fresh_dir(spark, "study")
    L.WeatherLoad(spark, store, read_responses(spark, folder)).run()
    results = profile_results(S.locations(spark, store), S.weather(spark, store))
    E.publish_report(spark, root, {"resource_study": (E.as_numbers({name: df for name, (df, _) in results.items()}), None)})
    return E.read_report(spark, root, "resource_study")


def weather_partitioned_export(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write readings with names under one folder per month; return them read back."""
    path = path or fresh_dir(spark, "readings-by-month")
    E.write_partitioned(E.readings_by_month(read_locations(spark, folder), read_weather(spark, folder)), path)
    return E.read_partitioned(spark, path)


def hourly_aggregate_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the aggregate of the stored readings, load the responses, and merge
    the appended readings into the aggregate (twice, the second being a no-op)."""
    store = new_store(spark, folder)
    aggregate = HourlyAggregate(spark, f"{store}/hourly_aggregate")
    aggregate.initialise(S.weather(spark, store))
    load = L.WeatherLoad(spark, store, read_responses(spark, folder))
    load.run()
    appended = load.journal("readings")
    aggregate.upsert(load.load_id, appended)
    aggregate.upsert(load.load_id, appended)
    return aggregate.current()

"""Ingestion jobs: decoding, validation, site checks and the weather load.

Jobs that write append to a fresh folder under the session's shared folder and
read the stored tables of ``folder`` where they lie, so the input folder is
neither modified nor copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.operators import decode as D
from siteprofile.operators import sites as SI
from siteprofile.plans import load as L
from siteprofile.plans import repair as RP
from siteprofile.plans import revise as R
from siteprofile.plans import store as S
from siteprofile.plans.backfill import backfill, saved_hours
from siteprofile.plans.ingest import Service, fetch_and_load
from siteprofile.session import fresh_dir
from siteprofile.sources.archive import saved_answers
from siteprofile.sources.tables import read_locations, read_responses, read_sites, read_weather, table_path


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    return D.payload_decode(read_responses(spark, folder))


def responses_validate(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Broken responses with their first reason; the responses themselves are
    written, with the reason, to a quarantine folder."""
    path = quarantine or fresh_dir(spark, "quarantine")
    D.quarantine_rows(read_responses(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).select("seq", "run_id", "reason")


def hourly_flatten(spark: SparkSession, folder: str) -> DataFrame:
    return D.hourly_flatten(read_responses(spark, folder), from_files=True)


def site_list_validate(spark: SparkSession, folder: str) -> DataFrame:
    return SI.site_list_validate(read_sites(spark, folder))


def site_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return SI.site_lookup(read_sites(spark, folder), read_locations(spark, folder))


def orphan_readings(spark: SparkSession, folder: str) -> DataFrame:
    return SI.orphan_readings(read_weather(spark, folder), read_locations(spark, folder))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return SI.name_variants(read_sites(spark, folder))


def near_duplicate_sites(spark: SparkSession, folder: str, threshold: float = 0.001) -> DataFrame:
    return SI.near_duplicate_sites(read_sites(spark, folder), threshold)


def site_list_clean(spark: SparkSession, folder: str, threshold: float = 0.001, path: str | None = None) -> DataFrame:
    """One listing for each place, written as a site list that the fetch takes; the listings left out are written beside it."""
    path, sites = path or fresh_dir(spark, "clean-sites"), read_sites(spark, folder)
    SI.site_list_clean(sites, read_locations(spark, folder), threshold).write.parquet(table_path(path, "sites"))
    SI.site_list_validate(sites).write.parquet(table_path(path, "incomplete_sites"))
    return spark.read.parquet(table_path(path, "sites")).orderBy("seq")


def archive_ingest(spark: SparkSession, folder: str, service: Service | None = None) -> DataFrame:
    """Fetch, register and load all listed sites; without a ``service``, the responses in ``folder`` answer in its place."""
    return fetch_and_load(spark, new_store(spark, folder), read_sites(spark, folder), service=service or saved_answers(read_responses(spark, folder)))


def archive_backfill(spark: SparkSession, folder: str, service: Service | None = None) -> DataFrame:
    """Fetch the incomplete date windows of all stored sites and load what is lacking; without a ``service``, the hours of the responses in ``folder`` answer."""
    return backfill(spark, new_store(spark, folder), service or saved_hours(read_responses(spark, folder)))


def store_repair(spark: SparkSession, folder: str, threshold: float = 0.001, path: str | None = None) -> DataFrame:
    """Write the stored tables of ``folder`` repaired to a new store; return its readings."""
    return RP.repair(spark, folder, path or fresh_dir(spark, "repaired-store"), threshold)


def apply_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Correct a copy of the stored readings by the responses in ``folder``; return every value replaced."""
    store = fresh_dir(spark, "revised-store")
    S.copy_tables(spark, folder, store)
    return R.apply_revisions(spark, store, read_responses(spark, folder))


def hourly_insert_ignore(spark: SparkSession, folder: str) -> DataFrame:
    return L.hourly_insert_ignore(read_responses(spark, folder), read_locations(spark, folder), read_weather(spark, folder))


def new_store(spark: SparkSession, folder: str) -> S.Overlay:
    """A store that starts with the stored tables of ``folder`` and appends elsewhere."""
    store = S.Overlay(fresh_dir(spark, "store"), folder)
    S.create_tables(spark, store)
    return store


def create_tables(spark: SparkSession, folder: str) -> DataFrame:
    return S.create_tables(spark, new_store(spark, folder))


def weather_load(spark: SparkSession, folder: str) -> DataFrame:
    store = new_store(spark, folder)
    return L.WeatherLoad(spark, store, read_responses(spark, folder)).run()


def weather_load_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load after its sites are appended, then restart it."""
    store = new_store(spark, folder)
    responses = read_responses(spark, folder)
    L.WeatherLoad(spark, store, responses).register_sites()
    return L.WeatherLoad(spark, store, responses).run()


def site_register(spark: SparkSession, folder: str) -> DataFrame:
    """The site table after the load registers the sites it reaches."""
    store = new_store(spark, folder)
    load = L.WeatherLoad(spark, store, read_responses(spark, folder))
    load.register_sites()
    new_ids = load.journal("sites").select("id", F.lit(True).alias("is_new"))
    return (
        S.locations(spark, store)
        .join(new_ids, "id", "left")
        .select("id", "name", "latitude", "longitude", "timezone", F.coalesce("is_new", F.lit(False)).alias("is_new"))
    )


def load_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load and summarise each fetch run; the report is written beside the tables."""
    store = new_store(spark, folder)
    load = L.WeatherLoad(spark, store, read_responses(spark, folder))
    load.run()
    report = L.run_report(load.journal("facts"), load.journal("stops"), load.journal("sites"), load.journal("readings"))
    report.write.parquet(table_path(store, "load_run_report"))
    return spark.read.parquet(table_path(store, "load_run_report"))


def site_source(spark: SparkSession, folder: str) -> DataFrame:
    """The sites to load, in listing order."""
    return read_sites(spark, folder).orderBy("seq")


def surrogate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load and return the readings it appended as stored, with their new ids.

    Ids are unique, above every stored id and increase in arrival order.
    """
    store = new_store(spark, folder)
    stored_max = S.weather(spark, store).select(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    L.WeatherLoad(spark, store, read_responses(spark, folder)).run()
    return S.weather(spark, store).where(F.col("id") > stored_max).orderBy("id")

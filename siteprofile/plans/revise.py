"""Bring stored readings up to date with values that the archive corrected later.

A load keeps the first value delivered for an hour. Revisions compare the stored
values with the newest ones delivered, log what differs, and rewrite only the
months that hold a corrected reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile import schemas
from siteprofile.functions import payload as B
from siteprofile.functions.timekeys import month_key
from siteprofile.operators.sites import SITE_KEY
from siteprofile.plans import store as S
from siteprofile.plans.load import batch_id, load_log, record_phase

CORRECTIONS = "id long, location_id long, timestamp_utc string, measure string, old_value double, new_value double, seq long"


def corrections(responses: DataFrame, locations: DataFrame, weather: DataFrame) -> DataFrame:
    """One row for each stored measure whose newest delivered value differs: :data:`CORRECTIONS`.

    A reading is matched by deliveries for exactly its site's name and coordinates and its own timestamp text. The
    newest value is the last one delivered that is not null, so a null never replaces a value; a stored null or NaN
    differs from any. Runs and their stops are of no account here, and copies of a response change nothing.
    """
    rows = B.hourly_rows(B.parsed(responses.select("seq", *SITE_KEY, "status", "body"))).where(F.col("timestamp_utc").isNotNull())
    sites = locations.select(F.col("id").alias("location_id"), *SITE_KEY)
    newest = [F.max(F.when(F.col(m).isNotNull(), F.struct("seq", "pos", F.col(m).alias("value")))).alias(f"newest_{m}") for m in schemas.MEASURES]
    delivered = rows.join(sites, SITE_KEY).groupBy("location_id", "timestamp_utc").agg(*newest)
    differs = lambda m: F.col(m).isNull() | F.isnan(m) | (F.col(m) != F.col(f"newest_{m}.value"))
    found = [
        F.when(F.col(f"newest_{m}").isNotNull() & differs(m), F.struct(F.lit(m).alias("measure"), F.col(m).alias("old_value"), F.col(f"newest_{m}.value").alias("new_value"), F.col(f"newest_{m}.seq").alias("seq")))
        for m in schemas.MEASURES
    ]
    changed = weather.join(delivered, ["location_id", "timestamp_utc"]).select("id", "location_id", "timestamp_utc", F.explode(F.array_compact(F.array(*found))).alias("c"))
    return changed.select("id", "location_id", "timestamp_utc", "c.*")


def corrected(weather: DataFrame, changes: DataFrame) -> DataFrame:
    """``weather`` with the new values of ``changes``; all else stays."""
    new = changes.groupBy("id").agg(*[F.max(F.when(F.col("measure") == m, F.col("new_value"))).alias(f"new_{m}") for m in schemas.MEASURES])
    values = {m: F.coalesce(f"new_{m}", m) for m in schemas.MEASURES}
    return weather.join(new, "id", "left").withColumns(values).select(schemas.WEATHER_HOURLY.names)


def apply_revisions(spark: SparkSession, store: str, responses: DataFrame) -> DataFrame:
    """Correct the readings of ``store`` by ``responses``; return the :data:`CORRECTIONS` that this made.

    The corrections are logged before any reading changes, and the rewritten months are complete before they take the
    old ones' place. An interrupted run is finished by the next one with the same responses; a finished one is not
    applied again, so that older responses never undo newer corrections.
    """
    if not S.has_month_folders(spark, store):
        raise ValueError("readings that do not lie in month folders cannot be corrected in place; fill a new store with copy_tables")
    revision = f"revision-{batch_id(responses)}"
    phases = {r["phase"]: r["plan_dir"] for r in load_log(spark, store).where(F.col("load_id") == revision).collect()}
    if "done" in phases:
        return spark.createDataFrame([], CORRECTIONS)
    path = phases.get("logged")
    if path is None:
        path = f"{store}/_revisions/{uuid.uuid4().hex}"
        corrections(responses, S.locations(spark, store), S.weather(spark, store)).write.parquet(f"{path}/corrections")
        record_phase(spark, store, revision, "logged", path)
    changes = spark.read.schema(CORRECTIONS).parquet(f"{path}/corrections")
    months = [r[0] for r in changes.select(month_key("timestamp_utc")).distinct().collect()]
    if months:
        rewritten = f"{path}/{uuid.uuid4().hex}"
        corrected(S.weather(spark, store, months), changes).write.parquet(rewritten)
        S.write_months(spark.read.schema(schemas.WEATHER_HOURLY).parquet(rewritten), store, "overwrite")
        S.remove_folder(spark, rewritten)
    record_phase(spark, store, revision, "done", path)
    return changes


def revision_log(spark: SparkSession, store: str) -> DataFrame:
    """Every value ever replaced in ``store``: :data:`CORRECTIONS`."""
    rows = load_log(spark, store).where((F.col("phase") == "logged") & F.col("load_id").startswith("revision-")).collect()
    return spark.read.schema(CORRECTIONS).parquet(*[f"{r['plan_dir']}/corrections" for r in rows]) if rows else spark.createDataFrame([], CORRECTIONS)

"""Audits of the responses table: copies, re-fetches, fetch history, time
zone drift, revised values and daily fetch coverage.

Rows sharing ``seq`` are copies of one response. Audits that count
responses first reduce each row to a few small columns and drop copies on
those, so response bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteprofile.functions import payload as B
from siteprofile.operators.sites import SITE_KEY
from siteprofile.schemas import MEASURES, RESPONSES

ALL_COLUMNS = [f.name for f in RESPONSES.fields]


def duplicate_response_audit(responses: DataFrame) -> DataFrame:
    """Seqs stored more than once: how many copies, and whether all are identical."""
    # Rows are compared by a digest, so no body is shuffled. Flags tell a null from a value that hashes alike.
    whole = F.xxhash64(*ALL_COLUMNS, *[F.col(c).isNull() for c in ALL_COLUMNS])
    copies = responses.select("seq", whole.alias("digest")).groupBy("seq").agg(
        F.count(F.lit(1)).alias("copies"), (F.min("digest") == F.max("digest")).alias("identical")
    )
    return copies.where(F.col("copies") >= 2)


def _distinct_responses(responses: DataFrame, *extra) -> DataFrame:
    cols = ["seq", "run_id", *SITE_KEY, "start_date", "end_date", "fetched_at", "status", *extra]
    # Copies of a response are identical, so their small columns are too.
    return responses.select(*cols).distinct()


def refetch_audit(responses: DataFrame) -> DataFrame:
    """Site windows fetched two or more times, with runs, successes and distinct bodies."""
    digest = F.when(F.col("body").isNotNull(), F.sha2(F.col("body"), 256)).alias("digest")
    distinct = _distinct_responses(responses, digest)
    key = [*SITE_KEY, "start_date", "end_date"]
    grouped = distinct.groupBy(*key).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_distinct("run_id").alias("runs"),
        F.count_if(F.col("status") == 200).alias("ok_fetches"),
        F.count_distinct("digest").alias("bodies"),
    )
    return grouped.where(F.col("fetches") >= 2)


def site_fetch_history(responses: DataFrame) -> DataFrame:
    """Per requested site: fetch counts, first and last fetch time, and the dates its
    successful responses covered."""
    distinct = _distinct_responses(responses)
    ok = F.col("status") == 200
    return distinct.groupBy(*SITE_KEY).agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.count_if(ok).alias("n_ok"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(F.when(ok, F.col("start_date"))).alias("first_date"),
        F.max(F.when(ok, F.col("end_date"))).alias("last_date"),
        F.count_distinct("run_id").alias("n_runs"),
    )


def timezone_drift_audit(locations: DataFrame, responses: DataFrame) -> DataFrame:
    """Stored sites whose time zone differs from what their responses report."""
    p = B.parsed(responses.where(F.col("status") == 200).select("seq", *SITE_KEY, "body"))
    reports = (
        p.where(B.is_object())
        .select("seq", *SITE_KEY, B.reported_timezone().alias("reported"))
        .where(F.col("reported").isNotNull())
        .distinct()
    )
    stored = locations.select("id", *SITE_KEY, F.col("timezone").alias("stored_timezone"))
    differing = reports.join(stored, SITE_KEY).where(F.col("reported") != F.col("stored_timezone"))
    return differing.groupBy("id", "stored_timezone").agg(
        F.array_sort(F.collect_set("reported")).alias("reported"),
        F.count_distinct("seq").alias("n_responses"),
    )


def revised_readings(responses: DataFrame) -> DataFrame:
    """Site hours delivered more than once with differing values."""
    hours = [*SITE_KEY, "timestamp_utc"]
    rows = B.hourly_rows(B.parsed(responses.select("seq", *SITE_KEY, "status", "body"))).where(F.col("timestamp_utc").isNotNull())
    # One shuffle by site and hour serves both dropping the copies and comparing the versions.
    deliveries = rows.select(*hours, "seq", "pos", *MEASURES).repartition(*hours).distinct()
    versions = F.struct(*MEASURES)
    grouped = deliveries.groupBy(*hours).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(versions).alias("versions"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return grouped.where(F.col("versions") >= 2)


def approx_sites_per_day(responses: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct sites with a successful response covering each day."""
    windows = (
        responses.where(F.col("status") == 200)
        .select(*SITE_KEY, F.try_to_date("start_date", "yyyy-MM-dd").alias("s"), F.try_to_date("end_date", "yyyy-MM-dd").alias("e"))
        .distinct()
    )
    valid = windows.where(F.col("s").isNotNull() & F.col("e").isNotNull() & (F.col("s") <= F.col("e")))
    days = valid.select(F.struct(*SITE_KEY).alias("site"), F.explode(F.sequence("s", "e")).alias("day"))
    return days.groupBy("day").agg(F.approx_count_distinct("site", relative_error).alias("n_sites")).select(
        F.col("day").cast("string").alias("date"), "n_sites"
    )

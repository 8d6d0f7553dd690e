"""Decode, validate and flatten archive responses.

Rows of the responses table that share ``seq`` are exact copies of one
response (a retried fetch task writes its rows again). Bodies are parsed where
they lie, without a shuffle; copies are removed afterwards on the small
per-response or per-position rows, never by shuffling the bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteprofile.functions import payload as B
from siteprofile.session import stored


def payload_decode(responses: DataFrame) -> DataFrame:
    """Time zone and array lengths of every usable body (status 200, a JSON object)."""
    p = B.parsed(responses.where(F.col("status") == 200).select("seq", "body"))
    lengths = [B.array_length(k) for k in B.ARRAY_KEYS]
    any_null = lengths[0].isNull() | lengths[1].isNull() | lengths[2].isNull() | lengths[3].isNull()
    out = p.select(
        "seq",
        B.reported_timezone().alias("timezone"),
        (B.hourly_present() & ~B.hourly_null()).alias("has_hourly"),
        lengths[0].alias("n_time"),
        lengths[1].alias("n_temperature"),
        lengths[2].alias("n_wind"),
        lengths[3].alias("n_solar"),
        F.when(~any_null, F.least(*lengths)).cast("int").alias("n_rows"),
        B.is_object().alias("_object"),
    )
    # Copies of a response are identical, so their decoded rows are too.
    return out.distinct().where(F.col("_object")).drop("_object")


def responses_validate(responses: DataFrame) -> DataFrame:
    """Every response that a load must treat as broken, with its first reason."""
    p = B.parsed(responses.select("seq", "run_id", "status", "body"))
    flagged = p.select("seq", "run_id", B.broken_reason().alias("reason")).where(F.col("reason").isNotNull())
    return flagged.distinct()


#: Repeated responses to look up by broadcast at most (about 100 MB); beyond it Spark joins them by shuffle.
MOST_BROADCAST = 1_000_000


def without_copies(responses: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every response once, where ``responses`` are read from files.

    The few responses that occur more than once are found from their ``seq`` and place in the files alone, and all
    but the first of each are passed over in the scan. No body is shuffled.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    repeated = responses.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("first")).where("copies > 1")
    repeated = stored(repeated.select("seq", "first"), "repeated-responses")
    n = repeated.count()
    if not n:
        return responses.select(*columns)
    rows = responses.select(*columns, place.alias("place")).join(F.broadcast(repeated) if n <= MOST_BROADCAST else repeated, "seq", "left")
    return rows.where(F.col("first").isNull() | (F.col("first") == F.col("place"))).select(*columns)


def hourly_flatten(responses: DataFrame, from_files: bool = False) -> DataFrame:
    """One row per (seq, position) of each usable body, cut to the shortest array.

    Copies of a response are passed over before parsing if the responses are read ``from_files``; otherwise the
    equal rows that they yield are dropped, which takes a shuffle of all rows.
    """
    once = without_copies(responses, "seq", "status", "body") if from_files else responses.select("seq", "status", "body")
    out = B.hourly_rows(B.parsed(once)).select("seq", "pos", "timestamp_utc", "temperature_c", "wind_speed_ms", "solar_rad_wm2")
    return out if from_files else out.distinct()


def quarantine_rows(responses: DataFrame) -> DataFrame:
    """The responses that a load must treat as broken, as stored, each seq once, with their reason.

    Every row goes through the parse whole, so only flagged rows are shuffled, to drop copies.
    """
    flagged = B.parsed(responses).select(*responses.columns, B.broken_reason().alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).distinct()

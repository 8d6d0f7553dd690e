"""Hour-by-hour series operators over the readings table.

A stored ``timestamp_utc`` names an hour when it is ``YYYY-MM-DDTHH:00``,
optionally followed by ``:00``, and is a valid UTC calendar time; other texts
are ignored. Hours become integer indexes (hours since 1970), so "the next
hour" is plain arithmetic and no session time zone is involved.

Windows here are partitioned by ``location_id`` and ordered by hour. A site's
partition is bounded by the number of distinct hours in its record (one row
per site and hour after the lowest-id row is chosen), not by the size of the
table, so a site that holds many rows of a large store never exceeds a few
hundred thousand window rows per century of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteprofile.functions.timekeys import day_text, hour_index, hour_text
from siteprofile.schemas import MEASURES

WIND = "wind_speed_ms"


def hour_rows(weather: DataFrame) -> DataFrame:
    """Readings whose text names an hour, with ``hour`` as an index."""
    return weather.withColumn("hour", hour_index("timestamp_utc")).where(F.col("hour").isNotNull())


def hourly_series(weather: DataFrame) -> DataFrame:
    """One row per (location_id, hour): the lowest-id row naming that hour."""
    first = F.min(F.struct("id", *MEASURES)).alias("r")
    return hour_rows(weather).groupBy("location_id", "hour").agg(first).select("location_id", "hour", "r.*")


def measure_rows(series: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """(location_id, measure, hour, value) for every present hour and measure."""
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]))
    return series.select("location_id", "hour", stacked.alias("m")).select("location_id", "m.measure", "hour", "m.value")


def _islands(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Group runs of consecutive hours per ``keys``: (keys, start, end, hours)."""
    order = Window.partitionBy(*keys).orderBy("hour")
    grouped = rows.withColumn("grp", F.col("hour") - F.row_number().over(order))
    return grouped.groupBy(*keys, "grp").agg(
        F.min("hour").alias("start"), F.max("hour").alias("end"), F.count(F.lit(1)).alias("hours")
    )


def data_completeness(weather: DataFrame) -> DataFrame:
    """Per site: first and last hour, hours present and expected, and hours with each measure."""
    per_hour = hour_rows(weather).groupBy("location_id", "hour").agg(
        F.max(F.col("solar_rad_wm2").isNotNull().cast("int")).alias("has_solar"),
        F.max(F.col(WIND).isNotNull().cast("int")).alias("has_wind"),
    )
    per_site = per_hour.groupBy("location_id").agg(
        F.min("hour").alias("first"),
        F.max("hour").alias("last"),
        F.count(F.lit(1)).alias("present"),
        F.sum("has_solar").cast("long").alias("solar_present"),
        F.sum("has_wind").cast("long").alias("wind_present"),
    )
    expected = (F.col("last") - F.col("first") + 1).cast("long")
    return per_site.select(
        "location_id",
        hour_text("first").alias("first_hour"),
        hour_text("last").alias("last_hour"),
        "present",
        expected.alias("expected"),
        (expected - F.col("present")).alias("missing"),
        (F.col("present") / expected).alias("completeness"),
        "solar_present",
        "wind_present",
    )


def hourly_gaps(weather: DataFrame) -> DataFrame:
    """Every run of missing hours strictly between two present hours of a site."""
    hours = hour_rows(weather).select("location_id", "hour").distinct()
    nxt = F.lead("hour").over(Window.partitionBy("location_id").orderBy("hour"))
    gaps = hours.withColumn("next", nxt).where(F.col("next") - F.col("hour") > 1)
    return gaps.select(
        "location_id",
        hour_text(F.col("hour") + 1).alias("gap_start"),
        hour_text(F.col("next") - 1).alias("gap_end"),
        (F.col("next") - F.col("hour") - 1).cast("long").alias("gap_hours"),
    )


def measure_outages(weather: DataFrame, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive present hours where a measure is null."""
    nulls = measure_rows(hourly_series(weather)).where(F.col("value").isNull())
    runs = _islands(nulls, ["location_id", "measure"]).where(F.col("hours") >= min_hours)
    return runs.select(
        "location_id", "measure", hour_text("start").alias("start_hour"), hour_text("end").alias("end_hour"), "hours"
    )


def wind_lulls(weather: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Per site, the longest run of hours with wind below ``threshold`` (earliest on
    ties), the number of such runs and their total hours."""
    calm = hourly_series(weather).where(F.col(WIND).isNotNull() & (F.col(WIND) < threshold))
    runs = _islands(calm, ["location_id"])
    per_site = runs.groupBy("location_id").agg(
        F.min(F.struct((-F.col("hours")).alias("neg"), F.col("start"), F.col("end"))).alias("best"),
        F.count(F.lit(1)).alias("n_lulls"),
        F.sum("hours").cast("long").alias("lull_hours"),
    )
    return per_site.select(
        "location_id",
        hour_text("best.start").alias("start_hour"),
        hour_text("best.end").alias("end_hour"),
        (-F.col("best.neg")).cast("long").alias("hours"),
        "n_lulls",
        "lull_hours",
    )


def wind_pairs(weather: DataFrame) -> DataFrame:
    """Consecutive-hour wind pairs: (location_id, hour, wind_before, wind_after)."""
    windy = hourly_series(weather).where(F.col(WIND).isNotNull()).select("location_id", "hour", WIND)
    order = Window.partitionBy("location_id").orderBy("hour")
    with_prev = windy.select(
        "location_id", "hour", F.lag("hour").over(order).alias("prev_hour"),
        F.lag(WIND).over(order).alias("wind_before"), F.col(WIND).alias("wind_after"),
    )
    return with_prev.where(F.col("prev_hour") == F.col("hour") - 1).drop("prev_hour")


def wind_ramp_events(weather: DataFrame, min_delta: float = 15.0) -> DataFrame:
    """Hour-to-hour wind changes of at least ``min_delta`` in either direction."""
    pairs = wind_pairs(weather).withColumn("delta", F.col("wind_after") - F.col("wind_before"))
    return pairs.where(F.abs("delta") >= min_delta).select(
        "location_id",
        hour_text("hour").alias("hour"),
        "wind_before",
        "wind_after",
        "delta",
        F.when(F.col("delta") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"),
    )


def persistence_forecast_error(weather: DataFrame) -> DataFrame:
    """Error of forecasting each hour's wind by the previous hour's, per site."""
    d = wind_pairs(weather).withColumn("d", F.col("wind_after") - F.col("wind_before"))
    return d.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.abs("d")).alias("mae"),
        F.sqrt(F.avg(F.col("d") * F.col("d"))).alias("rmse"),
        F.avg("d").alias("bias"),
    )


def interpolate_single_gaps(weather: DataFrame) -> DataFrame:
    """One-hour holes (a missing row or a null value) between two non-null
    neighbours, filled with the neighbours' mean."""
    rows = measure_rows(hourly_series(weather))
    order = Window.partitionBy("location_id", "measure").orderBy("hour")
    w = rows.select(
        "location_id", "measure", "hour", "value",
        F.lag("hour").over(order).alias("ph"), F.lag("value").over(order).alias("pv"),
        F.lead("hour").over(order).alias("nh"), F.lead("value").over(order).alias("nv"),
    )
    null_value = w.where(
        F.col("value").isNull()
        & (F.col("ph") == F.col("hour") - 1) & F.col("pv").isNotNull()
        & (F.col("nh") == F.col("hour") + 1) & F.col("nv").isNotNull()
    ).select("location_id", "hour", "measure", ((F.col("pv") + F.col("nv")) / 2).alias("value"), F.lit(False).alias("row_missing"))
    missing_row = w.where(
        F.col("value").isNotNull() & (F.col("nh") == F.col("hour") + 2) & F.col("nv").isNotNull()
    ).select(
        "location_id", (F.col("hour") + 1).alias("hour"), "measure",
        ((F.col("value") + F.col("nv")) / 2).alias("value"), F.lit(True).alias("row_missing"),
    )
    holes = null_value.unionByName(missing_row)
    return holes.select("location_id", hour_text("hour").alias("hour"), "measure", "value", "row_missing")


def rolling_24h_wind(weather: DataFrame) -> DataFrame:
    """Trailing 24-hour wind mean and count for every reading that names an hour."""
    rows = hour_rows(weather)
    window = Window.partitionBy("location_id").orderBy("hour").rangeBetween(-23, 0)
    return rows.select(
        "id",
        "location_id",
        hour_text("hour").alias("hour"),
        F.count(WIND).over(window).alias("n_window"),
        F.avg(WIND).over(window).alias("avg_wind_24h"),
    )


def top_wind_hours_per_site(weather: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` windiest rows of every site; Spark limits each group before the shuffle."""
    order = Window.partitionBy("location_id").orderBy(F.col(WIND).desc(), F.col("timestamp_utc").asc(), F.col("id").asc())
    ranked = weather.where(F.col(WIND).isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("location_id", F.col("rank").cast("int"), "id", "timestamp_utc", WIND)


def daily_summary(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Per site and UTC day (first 10 characters of the text): temperature range,
    wind mean and peak, and solar energy in kWh/m2 (one hour per reading)."""
    per_day = weather.groupBy("location_id", F.substring("timestamp_utc", 1, 10).alias("date")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg(WIND).alias("avg_wind_ms"),
        F.max(WIND).alias("max_wind_ms"),
        (F.sum("solar_rad_wm2") / 1000).alias("solar_kwh_m2"),
    )
    names = locations.select(F.col("id").alias("location_id"), "name")
    return per_day.join(names, "location_id", "left").select(
        "location_id", "name", "date", "n_readings", "min_temperature_c", "max_temperature_c",
        "avg_wind_ms", "max_wind_ms", "solar_kwh_m2",
    )


# Physical limits for the range check, in stored units (wind unconverted).
RANGE_LIMITS = {
    "temperature": ("temperature_c", -90.0, 60.0),
    "wind": (WIND, 0.0, 400.0),
    "solar": ("solar_rad_wm2", 0.0, 1400.0),
}
_HOUR_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])"


def range_check_readings(weather: DataFrame, limits: dict = RANGE_LIMITS) -> DataFrame:
    """One row per reading and failed check: a measure out of its limits, or a
    timestamp that does not start with a valid date and hour."""
    checks = []
    for check, (col, lo, hi) in limits.items():
        failed = F.col(col).isNotNull() & ((F.col(col) < lo) | (F.col(col) > hi))
        checks.append(F.when(failed, F.struct(F.lit(check).alias("check"), F.col(col).alias("value"))))
    ts = F.col("timestamp_utc")
    valid_day = F.try_to_date(F.substring(ts, 1, 10), "yyyy-MM-dd").isNotNull()
    bad_ts = ~(ts.rlike(_HOUR_PREFIX) & valid_day)
    checks.append(F.when(bad_ts, F.struct(F.lit("timestamp").alias("check"), F.lit(None).cast("double").alias("value"))))
    failed = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return weather.select("id", "location_id", "timestamp_utc", F.explode(failed).alias("c")).select(
        "id", "location_id", "timestamp_utc", "c.check", "c.value"
    )


def clean_hourly_series(locations: DataFrame, weather: DataFrame, limits: dict = RANGE_LIMITS) -> DataFrame:
    """An unbroken hourly series for every stored site, from its first to its last hour.

    NaN and values outside ``limits`` become null. A measure without a value then takes the mean of the hours before
    and after, if both have one of their own; longer holes stay null. Wind is converted to m/s. ``observed`` tells
    hours with a reading from those put in, and ``n_filled`` counts the measures filled.
    """
    names = locations.select(F.col("id").alias("location_id"), "name")
    series = hourly_series(weather.join(names, "location_id", "left_semi"))
    within = {c: F.when(~F.isnan(c) & F.col(c).between(lo, hi), F.col(c)) for c, lo, hi in limits.values()}
    order = Window.partitionBy("location_id").orderBy("hour")
    # Every reading also stands for the hours without one that follow it.
    until = F.coalesce(F.lead("hour").over(order) - 1, F.col("hour"))
    grid = series.select("location_id", "hour", until.alias("until"), *[within[m].alias(m) for m in MEASURES]).select(
        "location_id", F.col("hour").alias("start"), F.explode(F.sequence("hour", "until")).alias("hour"), *MEASURES
    )
    observed = F.col("start") == F.col("hour")
    grid = grid.withColumns({"observed": observed} | {m: F.when(observed, F.col(m)) for m in MEASURES})
    neighbours = {m: (F.lag(m).over(order) + F.lead(m).over(order)) / 2 for m in MEASURES}
    filled = grid.withColumns({f"{m}_between": c for m, c in neighbours.items()})
    n_filled = sum((F.col(m).isNull() & F.col(f"{m}_between").isNotNull()).cast("int") for m in MEASURES)
    value = {m: F.coalesce(m, f"{m}_between") for m in MEASURES}
    return filled.join(names, "location_id").select(
        "location_id", "name", hour_text("hour").alias("hour"), value["temperature_c"].alias("temperature_c"), (value[WIND] / 3.6).alias("wind_ms"),
        value["solar_rad_wm2"].alias("solar_wm2"), "observed", n_filled.alias("n_filled"),
    )


def timestamp_format_audit(weather: DataFrame) -> DataFrame:
    """Hours named by two or more stored texts at one site, and whether their values differ."""
    ts = F.col("timestamp_utc")
    rest = F.substring(ts, 14, 100)
    head = F.substring(ts, 1, 13)
    named = weather.where(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$") & rest.isin("", ":00", ":00:00")).withColumn("h", head)
    values = F.struct(*MEASURES)
    grouped = named.groupBy("location_id", "h").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("timestamp_utc")).alias("texts"),
        (~F.min(values).eqNullSafe(F.max(values))).alias("values_differ"),
    )
    return grouped.where(F.col("n_rows") >= 2).select("location_id", F.col("h").alias("hour"), "n_rows", "texts", "values_differ")


def refetch_plan(locations: DataFrame, weather: DataFrame, end_date: str = "2025-01-01") -> DataFrame:
    """Per stored site, the maximal runs of incomplete dates (fewer than 24 hours
    with a row) from its first stored date through ``end_date``, with the hours
    missing in each run: the request list of the next fetch run."""
    sites = locations.select(F.col("id").alias("location_id"), "name", "latitude", "longitude")
    hours = hour_rows(weather).select("location_id", "hour").distinct().join(sites.select("location_id"), "location_id")
    per_day = hours.groupBy("location_id", F.floor(F.col("hour") / 24).alias("day")).agg(F.count(F.lit(1)).alias("present"))
    last_day = F.unix_date(F.to_date(F.lit(end_date)))
    first = per_day.groupBy("location_id").agg(F.min("day").alias("first_day"))
    span = first.where(F.col("first_day") <= last_day).select(
        "location_id", F.explode(F.sequence(F.col("first_day"), last_day.cast("long"))).alias("day")
    )
    incomplete = (
        span.join(per_day, ["location_id", "day"], "left")
        .select("location_id", "day", (24 - F.coalesce(F.col("present"), F.lit(0))).alias("missing"))
        .where(F.col("missing") > 0)
    )
    order = Window.partitionBy("location_id").orderBy("day")
    runs = (
        incomplete.withColumn("grp", F.col("day") - F.row_number().over(order))
        .groupBy("location_id", "grp")
        .agg(F.min("day").alias("s"), F.max("day").alias("e"), F.sum("missing").cast("long").alias("missing_hours"))
    )
    return runs.join(sites, "location_id").select(
        "location_id", "name", "latitude", "longitude",
        day_text("s").alias("start_date"), day_text("e").alias("end_date"), "missing_hours",
    )


# Solar constant (W/m2), the eccentricity amplitude and the declination
# amplitude (degrees) of the standard daily extraterrestrial irradiation formula.
SOLAR_CONSTANT = 1367.0
ECCENTRICITY = 0.033
DECLINATION_DEG = 23.45


def extraterrestrial_kwh_m2(latitude: Column, day_of_year: Column) -> Column:
    """Daily solar energy on a horizontal surface above the atmosphere, in kWh/m2.

    H0 = 24/pi x Gsc x (1 + e cos(2 pi n / 365)) x (cos phi cos d sin ws + ws sin phi sin d),
    with declination d = 23.45 deg x sin(2 pi (284 + n) / 365) and sunset hour
    angle ws = arccos(-tan phi tan d), clamped for polar day and night.
    """
    phi = F.radians(latitude)
    n = day_of_year.cast("double")
    decl = F.radians(F.lit(DECLINATION_DEG) * F.sin(F.lit(2 * 3.141592653589793) * (F.lit(284.0) + n) / F.lit(365.0)))
    cos_ws = F.least(F.greatest(-F.tan(phi) * F.tan(decl), F.lit(-1.0)), F.lit(1.0))
    ws = F.acos(cos_ws)
    ecc = F.lit(1.0) + F.lit(ECCENTRICITY) * F.cos(F.lit(2 * 3.141592653589793) * n / F.lit(365.0))
    geometry = F.cos(phi) * F.cos(decl) * F.sin(ws) + ws * F.sin(phi) * F.sin(decl)
    return F.lit(24.0 / 3.141592653589793 * SOLAR_CONSTANT / 1000.0) * ecc * geometry


def solar_clearness_index(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Per stored site and UTC day: solar energy received, the extraterrestrial
    energy for the site's latitude and day of year, and their ratio.

    Hours are named as in the series jobs, with the lowest-id row standing for
    each hour. The ratio is given only for days with solar at all 24 hours, so
    that a day with missing hours is not taken for a cloudy one.
    """
    per_day = (
        hourly_series(weather)
        .groupBy("location_id", F.floor(F.col("hour") / 24).alias("day"))
        .agg(F.count("solar_rad_wm2").alias("n_solar_hours"), (F.sum("solar_rad_wm2") / 1000).alias("solar_kwh_m2"))
    )
    sites = locations.select(F.col("id").alias("location_id"), "name", "latitude")
    date = F.date_from_unix_date(F.col("day").cast("int"))
    out = per_day.join(sites, "location_id").select(
        "location_id", "name", date.cast("string").alias("date"), "n_solar_hours", "solar_kwh_m2",
        extraterrestrial_kwh_m2(F.col("latitude"), F.dayofyear(date)).alias("extraterrestrial_kwh_m2"),
    )
    ok = (F.col("n_solar_hours") == 24) & (F.col("extraterrestrial_kwh_m2") > 0)
    return out.withColumn("clearness_index", F.when(ok, F.col("solar_kwh_m2") / F.col("extraterrestrial_kwh_m2")))

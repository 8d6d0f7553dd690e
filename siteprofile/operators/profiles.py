"""Resource profiles over the site table and the readings table.

Readings join their site by ``weather_hourly.location_id = locations.id``;
readings whose id matches no site drop out. Profiles that group by site name
first aggregate the readings per ``location_id`` (a partial and a final hash
aggregate, so a site holding most of the rows costs no more than any other),
and only join the small per-site aggregate to the site table before grouping
by name. Means are rebuilt from sums and counts, so sites sharing a name pool
with weights equal to their reading counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteprofile.functions.timekeys import hour_of_day, month_of, year_of
from siteprofile.operators.ordering import rank_descending
from siteprofile.session import shared_dir

SOLAR = "solar_rad_wm2"
WIND = "wind_speed_ms"
TEMPERATURE = "temperature_c"


def site_names(locations: DataFrame) -> DataFrame:
    return locations.select(F.col("id").alias("location_id"), "name")


def _sum_count(measure: str, suffix: str) -> list[Column]:
    return [F.sum(measure).alias(f"s_{suffix}"), F.count(measure).alias(f"n_{suffix}")]


def _pooled_mean(suffix: str) -> Column:
    return F.sum(f"s_{suffix}") / F.sum(f"n_{suffix}")


def observation_counts(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Readings per site row, 0 for a site with none; same-named sites stay apart."""
    counts = weather.groupBy("location_id").agg(F.count("timestamp_utc").alias("n"))
    return locations.join(counts, locations["id"] == counts["location_id"], "left").select(
        "name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_obs")
    )


def mean_by_name(locations: DataFrame, weather: DataFrame, measure: str, out: str) -> DataFrame:
    """Mean of the non-null ``measure`` per site name, highest first, then by name."""
    per_site = weather.where(F.col(measure).isNotNull()).groupBy("location_id").agg(*_sum_count(measure, "m"))
    return (
        per_site.join(site_names(locations), "location_id")
        .groupBy("name")
        .agg(_pooled_mean("m").alias(out))
        .orderBy(F.col(out).desc(), F.col("name").asc())
    )


def top_hours(locations: DataFrame, weather: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The ``k`` highest non-null readings of ``measure`` across all sites.

    Ties break by name, then timestamp. Readings join their site before the
    limit, so an orphan reading never takes a place. Spark plans this as a
    per-task top-k followed by one small merge (``TakeOrderedAndProject``).
    """
    readings = weather.where(F.col(measure).isNotNull()).join(site_names(locations), "location_id")
    return (
        readings.select("name", "timestamp_utc", measure)
        .orderBy(F.col(measure).desc(), F.col("name").asc(), F.col("timestamp_utc").asc())
        .limit(k)
    )


def diurnal_profile(locations: DataFrame, weather: DataFrame, measure: str, out: str) -> DataFrame:
    """Mean non-null ``measure`` per site name and UTC hour of day."""
    per_site = (
        weather.where(F.col(measure).isNotNull())
        .groupBy("location_id", hour_of_day("timestamp_utc").alias("hour"))
        .agg(*_sum_count(measure, "m"))
    )
    return (
        per_site.join(site_names(locations), "location_id")
        .groupBy("name", "hour")
        .agg(_pooled_mean("m").alias(out))
        .orderBy("name", "hour")
    )


def renewable_index(locations: DataFrame, weather: DataFrame, wind_weight: float = 100.0) -> DataFrame:
    """Mean solar plus ``wind_weight`` times mean wind per name, over readings with both."""
    both = weather.where(F.col(SOLAR).isNotNull() & F.col(WIND).isNotNull())
    per_site = both.groupBy("location_id").agg(*_sum_count(SOLAR, "s"), F.sum(WIND).alias("s_w"))
    return (
        per_site.join(site_names(locations), "location_id")
        .groupBy("name")
        .agg((F.sum("s_s") / F.sum("n_s")).alias("avg_solar_wm2"), (F.sum("s_w") / F.sum("n_s")).alias("avg_wind_ms"))
        .withColumn("combined_renewable_index", F.col("avg_solar_wm2") + F.lit(float(wind_weight)) * F.col("avg_wind_ms"))
        .orderBy(F.col("combined_renewable_index").desc(), F.col("name").asc())
    )


def renewable_index_by_site(locations: DataFrame, weather: DataFrame, wind_weight: float = 100.0) -> DataFrame:
    """The renewable index per site id, so that same-named sites are not pooled."""
    both = weather.where(F.col(SOLAR).isNotNull() & F.col(WIND).isNotNull())
    per_site = both.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_readings"), F.avg(SOLAR).alias("avg_solar_wm2"), F.avg(WIND).alias("avg_wind_ms")
    )
    sites = locations.select(F.col("id").alias("location_id"), "name", "latitude", "longitude")
    return (
        per_site.join(sites, "location_id")
        .select(
            "location_id", "name", "latitude", "longitude", "n_readings", "avg_solar_wm2", "avg_wind_ms",
            (F.col("avg_solar_wm2") + F.lit(float(wind_weight)) * F.col("avg_wind_ms")).alias("combined_renewable_index"),
        )
        .orderBy(F.col("combined_renewable_index").desc(), F.col("location_id").asc())
    )


def renewable_ranking(index: DataFrame) -> DataFrame:
    """Rank names by the renewable index with shared ranks, and each name's share of the total.

    The total is a scalar subquery evaluated once; ranks come from a
    range-partitioned running count, never from a single-task window. The index
    is worked out once: its last digits can differ between two runs, and ranks
    are joined by its value.
    """
    shared_dir(index.sparkSession)
    index = index.select("name", "combined_renewable_index").checkpoint()
    total = index.select(F.sum("combined_renewable_index")).scalar()
    ranked = rank_descending(index, "combined_renewable_index")
    return ranked.select(
        "name",
        "combined_renewable_index",
        "rank",
        F.when(total != 0, F.col("combined_renewable_index") / total).alias("share"),
    ).orderBy("rank", "name")


def temperature_by_location(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean, lowest and highest non-null temperature and reading count per name."""
    per_site = (
        weather.where(F.col(TEMPERATURE).isNotNull())
        .groupBy("location_id")
        .agg(*_sum_count(TEMPERATURE, "t"), F.min(TEMPERATURE).alias("lo"), F.max(TEMPERATURE).alias("hi"))
    )
    return (
        per_site.join(site_names(locations), "location_id")
        .groupBy("name")
        .agg(
            _pooled_mean("t").alias("avg_temperature_c"),
            F.min("lo").alias("min_temperature_c"),
            F.max("hi").alias("max_temperature_c"),
            F.sum("n_t").cast("long").alias("n_readings"),
        )
        .orderBy("name")
    )


def _calendar_profile(locations: DataFrame, weather: DataFrame, keys: list[tuple[str, Column]], measures: list[tuple[str, str]]) -> DataFrame:
    """Reading count and per-measure means per name and the given calendar keys.

    Rows whose key expressions are null drop out; each mean is null when its
    measure has no non-null value in the group.
    """
    key_cols = [expr.alias(name) for name, expr in keys]
    per_site = weather.select("location_id", *key_cols, *[m for m, _ in measures])
    for name, _ in keys:
        per_site = per_site.where(F.col(name).isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, (m, _) in enumerate(measures):
        aggs += _sum_count(m, str(i))
    per_site = per_site.groupBy("location_id", *[n for n, _ in keys]).agg(*aggs)
    out = [F.sum("n_rows").cast("long").alias("n_readings")]
    for i, (_, alias) in enumerate(measures):
        out.append(_pooled_mean(str(i)).alias(alias))
    names = [n for n, _ in keys]
    return per_site.join(site_names(locations), "location_id").groupBy("name", *names).agg(*out).orderBy("name", *names)


def monthly_profile(locations: DataFrame, weather: DataFrame) -> DataFrame:
    ts = F.col("timestamp_utc")
    return _calendar_profile(
        locations,
        weather,
        [("year", year_of(ts)), ("month", month_of(ts))],
        [(SOLAR, "avg_solar_wm2"), (WIND, "avg_wind_ms"), (TEMPERATURE, "avg_temperature_c")],
    )


def seasonal_diurnal_profile(locations: DataFrame, weather: DataFrame) -> DataFrame:
    ts = F.col("timestamp_utc")
    return _calendar_profile(
        locations,
        weather,
        [("month", month_of(ts)), ("hour", hour_of_day(ts))],
        [(SOLAR, "avg_solar_wm2"), (WIND, "avg_wind_ms")],
    )


def monthly_renewable_index(locations: DataFrame, weather: DataFrame, wind_weight: float = 100.0) -> DataFrame:
    """The renewable index per name, year and month, over readings with both measures."""
    ts = F.col("timestamp_utc")
    both = weather.where(F.col(SOLAR).isNotNull() & F.col(WIND).isNotNull())
    prof = _calendar_profile(
        locations, both, [("year", year_of(ts)), ("month", month_of(ts))], [(SOLAR, "avg_solar_wm2"), (WIND, "avg_wind_ms")]
    )
    return prof.select(
        "name", "year", "month", "avg_solar_wm2", "avg_wind_ms",
        (F.col("avg_solar_wm2") + F.lit(float(wind_weight)) * F.col("avg_wind_ms")).alias("combined_renewable_index"),
    ).orderBy("name", "year", "month")


def peak_solar_hour(solar_profile: DataFrame) -> DataFrame:
    """Per name, the UTC hour with the highest mean solar (smallest hour on ties),
    that mean, and the plain mean of the name's hourly means."""
    best = F.min(F.struct((-F.col("avg_solar_wm2")).alias("neg"), F.col("hour")))
    return solar_profile.groupBy("name").agg(
        best.alias("b"), F.avg("avg_solar_wm2").alias("daily_mean_solar_wm2")
    ).select(
        "name",
        F.col("b.hour").alias("peak_hour"),
        (-F.col("b.neg")).alias("peak_avg_solar_wm2"),
        "daily_mean_solar_wm2",
    )


def solar_time_profile(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean solar per name and local solar hour: floor(UTC hour + longitude / 15) mod 24."""
    per_site = (
        weather.where(F.col(SOLAR).isNotNull())
        .groupBy("location_id", hour_of_day("timestamp_utc").alias("utc_hour"))
        .agg(*_sum_count(SOLAR, "s"))
    )
    sites = locations.select(F.col("id").alias("location_id"), "name", "longitude")
    shifted = per_site.join(sites, "location_id").withColumn(
        "solar_hour", F.pmod(F.floor(F.col("utc_hour") + F.col("longitude") / 15), F.lit(24)).cast("int")
    )
    return shifted.groupBy("name", "solar_hour").agg(
        _pooled_mean("s").alias("avg_solar_wm2"), F.sum("n_s").cast("long").alias("n_readings")
    )


def grid_cell_profile(locations: DataFrame, weather: DataFrame, cell_degrees: int = 1) -> DataFrame:
    """Mean solar and wind per latitude-longitude cell of ``cell_degrees`` whole degrees.

    A cell is named by its lower corner in degrees, so with 1-degree cells
    longitude -104.2 falls in cell -105.
    """
    per_site = weather.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *_sum_count(SOLAR, "s"), *_sum_count(WIND, "w")
    )
    sites = locations.select(
        F.col("id").alias("location_id"),
        (F.floor(F.col("latitude") / cell_degrees) * cell_degrees).cast("int").alias("cell_lat"),
        (F.floor(F.col("longitude") / cell_degrees) * cell_degrees).cast("int").alias("cell_lon"),
    )
    return (
        per_site.join(sites, "location_id")
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count_distinct("location_id").alias("n_sites"),
            F.sum("n_rows").cast("long").alias("n_readings"),
            _pooled_mean("s").alias("avg_solar_wm2"),
            _pooled_mean("w").alias("avg_wind_ms"),
        )
    )


def readings_with_names(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Readings that match a site, each with the site's name (map-side join when small)."""
    return weather.join(site_names(locations), "location_id")


def solar_wind_correlation(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Pearson correlation of solar and wind per name over readings with both.

    Null when fewer than two readings or either measure is constant. Spark's
    moment aggregates merge partial states, so a heavy name is split across tasks.
    """
    both = readings_with_names(locations, weather).where(F.col(SOLAR).isNotNull() & F.col(WIND).isNotNull())
    agg = both.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr(SOLAR, WIND).alias("r"),
        F.var_pop(SOLAR).alias("vs"),
        F.var_pop(WIND).alias("vw"),
    )
    ok = (F.col("n") >= 2) & (F.col("vs") > 0) & (F.col("vw") > 0)
    return agg.select("name", "n", F.when(ok, F.col("r")).alias("correlation"))


def wind_speed_histogram(locations: DataFrame, weather: DataFrame, width: float = 5.0) -> DataFrame:
    """Count and fraction of non-null wind readings per name and fixed-width bin."""
    per_site = (
        weather.where(F.col(WIND).isNotNull())
        .groupBy("location_id", (F.floor(F.col(WIND) / width) * width).cast("double").alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_name = per_site.join(site_names(locations), "location_id").groupBy("name", "bin_start").agg(
        F.sum("n").cast("long").alias("n_readings")
    )
    # One row per (name, bin): a name's partition holds its bins only.
    total = F.sum("n_readings").over(Window.partitionBy("name"))
    return per_name.withColumn("fraction", F.col("n_readings") / total)


def wind_speed_percentiles(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Nearest-rank median, 90th and 99th percentile wind per name (exact).

    ``percentile_disc`` keeps one count per distinct value in its partial
    aggregation buffers, so the work splits across tasks for a heavy name.
    """
    r = readings_with_names(locations, weather).where(F.col(WIND).isNotNull())
    return r.groupBy("name").agg(
        F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {WIND})").alias("p50_wind"),
        F.expr(f"percentile_disc(0.9) WITHIN GROUP (ORDER BY {WIND})").alias("p90_wind"),
        F.expr(f"percentile_disc(0.99) WITHIN GROUP (ORDER BY {WIND})").alias("p99_wind"),
        F.count(F.lit(1)).alias("n"),
    )


def approx_wind_quantiles(locations: DataFrame, weather: DataFrame, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate wind quantiles per name (rank error about 1/accuracy)."""
    r = readings_with_names(locations, weather).where(F.col(WIND).isNotNull())
    q = F.percentile_approx(WIND, [0.5, 0.9, 0.99], accuracy)
    return r.groupBy("name").agg(q.alias("q"), F.count(F.lit(1)).alias("n")).select(
        "name",
        F.col("q")[0].alias("p50_wind"),
        F.col("q")[1].alias("p90_wind"),
        F.col("q")[2].alias("p99_wind"),
        "n",
    )


# Standard sea-level air density (kg/m3) and the km/h to m/s divisor.
AIR_DENSITY = 1.225
KMH_PER_MS = 3.6


def wind_power_density(locations: DataFrame, weather: DataFrame, air_density: float = AIR_DENSITY, speed_divisor: float = KMH_PER_MS) -> DataFrame:
    """Mean wind power density per name: 0.5 x air density x speed cubed, in W/m2.

    Stored wind is in km/h and is divided by ``speed_divisor`` to get m/s
    first. The cube weights gusty hours far more than the mean speed does.
    Sums of speed and speed cubed are taken per site first and pooled by name.
    """
    v = F.col(WIND) / F.lit(speed_divisor)
    per_site = weather.where(F.col(WIND).isNotNull()).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(v).alias("s1"), F.sum(v * v * v).alias("s3")
    )
    pooled = per_site.join(site_names(locations), "location_id").groupBy("name").agg(
        F.sum("n").cast("long").alias("n"), F.sum("s1").alias("s1"), F.sum("s3").alias("s3")
    )
    return pooled.select(
        "name",
        "n",
        (F.col("s1") / F.col("n")).alias("mean_wind_speed_ms"),
        (F.lit(0.5 * air_density) * F.col("s3") / F.col("n")).alias("power_density_wm2"),
    ).orderBy(F.col("power_density_wm2").desc(), F.col("name").asc())


def hub_height_wind_profile(locations: DataFrame, weather: DataFrame, hub_height_m: float = 100.0, exponent: float = 1 / 7) -> DataFrame:
    """Mean wind in m/s per site name and UTC hour of day, lifted from 10 m above ground to ``hub_height_m``.

    The power law multiplies every speed by the same factor, so the stored speeds are summed first and lifted last.
    """
    per_site = weather.where(F.col(WIND).isNotNull() & ~F.isnan(WIND)).groupBy("location_id", hour_of_day("timestamp_utc").alias("hour")).agg(*_sum_count(WIND, "m"))
    lifted = _pooled_mean("m") / F.lit(KMH_PER_MS) * F.lit((hub_height_m / 10.0) ** exponent)
    pooled = per_site.join(site_names(locations), "location_id").groupBy("name", "hour")
    return pooled.agg(lifted.alias("avg_hub_wind_ms"), F.sum("n_m").cast("long").alias("n_readings")).orderBy("name", "hour")


# Standard turbine and array assumptions of the capacity factor estimate:
# measurement and hub heights (m), wind shear exponent, cut-in, rated and
# cut-out speeds (m/s), reference irradiance (W/m2) and PV performance ratio.
MEASUREMENT_HEIGHT_M = 10.0
HUB_HEIGHT_M = 100.0
SHEAR_EXPONENT = 1.0 / 7.0
CUT_IN_MS = 3.0
RATED_MS = 12.0
CUT_OUT_MS = 25.0
REFERENCE_IRRADIANCE = 1000.0
PERFORMANCE_RATIO = 0.8


def turbine_output(speed_kmh: Column) -> Column:
    """Output fraction of the standard turbine for a stored 10 m wind speed (km/h)."""
    hub = speed_kmh / F.lit(KMH_PER_MS) * F.lit((HUB_HEIGHT_M / MEASUREMENT_HEIGHT_M) ** SHEAR_EXPONENT)
    ramp = (F.pow(hub, 3) - F.lit(CUT_IN_MS**3)) / F.lit(RATED_MS**3 - CUT_IN_MS**3)
    return (
        F.when((hub < CUT_IN_MS) | (hub >= CUT_OUT_MS), F.lit(0.0))
        .when(hub >= RATED_MS, F.lit(1.0))
        .otherwise(ramp)
    )


def array_output(irradiance: Column) -> Column:
    """Output fraction of the PV array: irradiance over the reference, capped, times the performance ratio."""
    return F.least(F.greatest(irradiance, F.lit(0.0)) / F.lit(REFERENCE_IRRADIANCE), F.lit(1.0)) * F.lit(PERFORMANCE_RATIO)


def capacity_factor_estimate(locations: DataFrame, weather: DataFrame) -> DataFrame:
    """Expected mean output of a standard wind turbine and PV array per site name.

    Each reading's output fraction is summed per site first and pooled by
    name; each factor is the mean over that measure's non-null readings and is
    null when there are none.
    """
    wind_out = F.when(F.col(WIND).isNotNull(), turbine_output(F.col(WIND)))
    solar_out = F.when(F.col(SOLAR).isNotNull(), array_output(F.col(SOLAR)))
    per_site = weather.groupBy("location_id").agg(
        F.count(WIND).alias("n_w"), F.sum(wind_out).alias("s_w"), F.count(SOLAR).alias("n_s"), F.sum(solar_out).alias("s_s")
    )
    pooled = per_site.join(site_names(locations), "location_id").groupBy("name").agg(
        F.sum("n_w").cast("long").alias("n_wind"),
        (F.sum("s_w") / F.sum("n_w")).alias("wind_capacity_factor"),
        F.sum("n_s").cast("long").alias("n_solar"),
        (F.sum("s_s") / F.sum("n_s")).alias("solar_capacity_factor"),
    )
    return pooled.orderBy("name")

"""How well the sites make up for each other: common droughts, correlation by distance, and a steady portfolio.

Hours are named as in the series operators, and the lowest-id reading stands for its site and hour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteprofile.functions.timekeys import hour_text
from siteprofile.operators.ordering import running_total
from siteprofile.operators.series import hourly_series
from siteprofile.session import stored

SOLAR, WIND = "solar_rad_wm2", "wind_speed_ms"
EARTH_RADIUS_KM = 6371.0
#: Hours of one site that are compared at once.
BLOCK_HOURS = 512


def known(measure: str) -> Column:
    return F.col(measure).isNotNull() & ~F.isnan(measure)


def supply_index(locations: DataFrame, weather: DataFrame, wind_weight: float = 100.0) -> DataFrame:
    """``hour, index``: mean solar plus weighted mean wind over all stored sites that report both in an hour."""
    of_sites = weather.join(locations.select(F.col("id").alias("location_id")), "location_id", "left_semi")
    both = hourly_series(of_sites).where(known(SOLAR) & known(WIND))
    return both.groupBy("hour").agg((F.avg(SOLAR) + F.lit(wind_weight) * F.avg(WIND)).alias("index"))


def supply_droughts(locations: DataFrame, weather: DataFrame, share: float = 0.75) -> DataFrame:
    """Maximal runs of consecutive hours whose supply index is below ``share`` of its mean over all hours.

    An hour without an index ends a run. The hours of all sites form one time line; a low hour's place among all low
    hours is a running total over ranges of it, and hours that follow one another keep the same distance to that place.
    """
    hours = stored(supply_index(locations, weather), "supply-index")
    normal = hours.agg(F.avg("index").alias("normal"))
    low = hours.where(F.col("index") < F.lit(share) * normal.scalar())
    runs = running_total(low, [F.col("hour")], out="place").groupBy(F.col("hour") - F.col("place")).agg(
        F.min("hour").alias("start"), F.max("hour").alias("end"), F.count(F.lit(1)).alias("hours"), F.min("index").alias("min_index"), F.avg("index").alias("avg_index")
    )
    return runs.select(hour_text("start").alias("start_hour"), hour_text("end").alias("end_hour"), "hours", "min_index", "avg_index").orderBy("start_hour")


def site_pairs(locations: DataFrame, within_km: float) -> DataFrame:
    """``a, b, distance``: pairs of different sites less than ``within_km`` apart on a sphere, ``a`` the smaller id.

    Sites are placed in space and dealt to cubes as wide as the limit, so that a site only meets those of its own and
    the neighbouring cubes, near the poles and across the date line as anywhere else.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = [F.floor(F.lit(EARTH_RADIUS_KM / within_km) * F.col(axis)).cast("long").alias(f"cube_{axis}") for axis in axes]
    points = locations.select("id", "latitude", "longitude", *[c.alias(a) for a, c in axes.items()]).select("*", *cubes)
    steps = F.explode(F.array(*[F.struct(*[F.lit(s).alias(a) for a, s in zip(axes, (i, j, k))]) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]))
    other = points.select(F.col("id").alias("b"), F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"), "cube_x", "cube_y", "cube_z", steps.alias("step"))
    other = other.select("b", "lat_b", "lon_b", *[(F.col(f"cube_{a}") + F.col(f"step.{a}")).alias(f"cube_{a}") for a in axes])
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    chord = half("latitude", "lat_b") + F.cos(lat) * F.cos(F.radians("lat_b")) * half("longitude", "lon_b")
    distance = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))
    near = points.join(other, ["cube_x", "cube_y", "cube_z"]).where("id < b")
    return near.select(F.col("id").alias("a"), "b", distance.alias("distance")).where(F.col("distance") < within_km)


def hour_blocks(values: DataFrame) -> DataFrame:
    """``location_id, block, values``: hourly ``value`` of each site in arrays of ``BLOCK_HOURS`` (null where there is none)."""
    block, at = F.floor(F.col("hour") / BLOCK_HOURS).alias("block"), F.pmod("hour", F.lit(BLOCK_HOURS)).cast("int").alias("at")
    entries = values.select("location_id", block, F.when(F.col("value").isNotNull(), F.struct(at, "value")).alias("entry"))
    filled = entries.groupBy("location_id", "block").agg(F.map_from_entries(F.collect_list("entry")).alias("by_hour"))
    return filled.select("location_id", "block", F.transform(F.sequence(F.lit(0), F.lit(BLOCK_HOURS - 1)), lambda i: F.col("by_hour")[i]).alias("values"))


def wind_blocks(weather: DataFrame) -> DataFrame:
    """``location_id, block, winds``: each site's hourly wind, less its mean, in arrays of ``BLOCK_HOURS``."""
    winds = hourly_series(weather).where(known(WIND)).select("location_id", "hour", WIND)
    means = winds.groupBy("location_id").agg(F.avg(WIND).alias("mean"))
    centred = winds.join(means, "location_id").select("location_id", "hour", (F.col(WIND) - F.col("mean")).alias("value"))
    return hour_blocks(centred).withColumnRenamed("values", "winds")


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row of two wind arrays: the hours that both have, and the sums over them that a correlation needs."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 1024):
            part = batch.slice(lo, 1024)
            x, y = (part.column(k).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, BLOCK_HOURS) for k in (2, 3))
            both = ~(np.isnan(x) | np.isnan(y))
            x, y = np.where(both, x, 0), np.where(both, y, 0)
            low = [np.where(both, v, np.inf).min(1) for v in (x, y)]
            high = [np.where(both, v, -np.inf).max(1) for v in (x, y)]
            sums = [both.sum(1).astype(float), x.sum(1), y.sum(1), (x * x).sum(1), (y * y).sum(1), (x * y).sum(1), low[0], high[0], low[1], high[1]]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, sums)], ["a", "b", *SUMS])


SUMS = ["n", "sx", "sy", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y"]


def wind_smoothing_distance(locations: DataFrame, weather: DataFrame, within_km: float = 500.0, bin_km: int = 50, min_hours: int = 24) -> DataFrame:
    """Mean correlation of two sites' hourly wind by the distance between them, in bins of ``bin_km``.

    A pair counts if it has at least ``min_hours`` common hours and neither wind is constant over them. Pairs of sites
    are joined with arrays of hours, not with single ones, so a pair takes one row for every ``BLOCK_HOURS`` hours.
    """
    pairs, blocks = site_pairs(locations, within_km), stored(wind_blocks(weather), "wind-blocks")
    first = blocks.select(F.col("location_id").alias("a"), "block", F.col("winds").alias("winds_a"))
    second = blocks.select(F.col("location_id").alias("b"), "block", F.col("winds").alias("winds_b"))
    rows = pairs.select("a", "b").join(first, "a").join(second, ["b", "block"]).select("a", "b", "winds_a", "winds_b")
    sums = rows.mapInArrow(_pair_sums, "a long, b long, " + ", ".join(f"{s} double" for s in SUMS))
    merge = {s: F.min if s.startswith("low") else F.max if s.startswith("high") else F.sum for s in SUMS}
    total = sums.groupBy("a", "b").agg(*[merge[s](s).alias(s) for s in SUMS]).where((F.col("n") >= min_hours) & (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y")))
    spread = F.sqrt(F.expr("n * sxx - sx * sx")) * F.sqrt(F.expr("n * syy - sy * sy"))
    bins = (F.floor(F.col("distance") / bin_km) * bin_km).cast("int").alias("bin_start_km")
    by_pair = total.join(pairs, ["a", "b"]).select(bins, (F.expr("n * sxy - sx * sy") / spread).alias("r"))
    return by_pair.groupBy("bin_start_km").agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("r").alias("avg_correlation")).orderBy("bin_start_km")


def portfolio_blocks(locations: DataFrame, weather: DataFrame, share: float, wind_weight: float) -> DataFrame:
    """``location_id, block, values``: the hourly index of every site fit for a portfolio, with a row for every block of the time line.

    The index is solar plus weighted wind. A site is fit if its mean index is positive and it has an index in at least
    ``share`` of the hours in which any site has one.
    """
    of_sites = weather.join(locations.select(F.col("id").alias("location_id")), "location_id", "left_semi")
    both = hourly_series(of_sites).where(known(SOLAR) & known(WIND))
    index = stored(both.select("location_id", "hour", (F.col(SOLAR) + F.lit(wind_weight) * F.col(WIND)).alias("value")), "portfolio-index")
    hours = index.select("hour").distinct().agg(F.count(F.lit(1)).alias("hours"))
    fit = index.groupBy("location_id").agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"))
    fit = fit.where((F.col("mean") > 0) & (F.col("n") >= F.lit(share) * hours.scalar())).select("location_id")
    starts = index.select((F.floor(F.col("hour") / BLOCK_HOURS) * BLOCK_HOURS).alias("hour")).distinct().agg(F.collect_list("hour").alias("starts"))
    every_block = fit.select("location_id", F.explode(starts.scalar()).alias("hour"), F.lit(None).cast("double").alias("value"))
    return hour_blocks(index.join(fit, "location_id", "left_semi").unionByName(every_block))


def _supply_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per site and block: number, mean and squared deviations of the hourly supply if the site joins the group."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 1024):
            part = batch.slice(lo, 1024)
            own, total, members = (part.column(k).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, BLOCK_HOURS) for k in (2, 3, 4))
            has = ~np.isnan(own)
            members = members + has
            live = members > 0
            with np.errstate(invalid="ignore"):
                supply = (total + np.where(has, own, 0)) / np.maximum(members, 1)
                # Measured from one of its own values, a constant supply has a deviation of exactly zero.
                base = supply[np.arange(len(supply)), live.argmax(1)][:, None]
                n = live.sum(1)
                mean = base[:, 0] + np.where(live, supply - base, 0).sum(1) / np.maximum(n, 1)
                squares = np.where(live, (supply - mean[:, None]) ** 2, 0).sum(1)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *map(pa.array, (n.astype(float), mean, squares))], ["location_id", "block", "n", "mean", "squares"])


def _merged(left: Column, right: Column) -> Column:
    """The moments of two blocks' hours together."""
    n, apart = left["n"] + right["n"], right["mean"] - left["mean"]
    mean = left["mean"] + apart * right["n"] / n
    return F.struct(n.alias("n"), mean.alias("mean"), (left["squares"] + right["squares"] + apart * apart * left["n"] * right["n"] / n).alias("squares"))


def site_portfolio(locations: DataFrame, weather: DataFrame, size: int = 10, share: float = 0.9, wind_weight: float = 100.0) -> DataFrame:
    """Sites that together supply steadily, chosen one by one: each step adds the site that leaves the group's supply varying least.

    A group's supply in an hour is the mean index of its sites that have one; its variation is the standard deviation
    over its mean. Ties go to the smaller id. Each step reads the sites' arrays of hours once and joins them with the
    group's own, which hold one row a block however many sites there are. Moments are merged in the order of time, so
    sites with equal readings tie exactly.
    """
    spark = locations.sparkSession
    blocks, steps = stored(portfolio_blocks(locations, weather, share, wind_weight), "portfolio-blocks"), []
    zeros = F.array_repeat(F.lit(0.0), BLOCK_HOURS)
    added = lambda value: F.aggregate("members", zeros, lambda sums, m: F.zip_with(sums, m["values"], lambda s, v: s + value(v)))
    while len(steps) < size:
        chosen = [s[1] for s in steps]
        group = blocks.where(F.col("location_id").isin(chosen)).groupBy("block").agg(F.sort_array(F.collect_list(F.struct("location_id", "values"))).alias("members"))
        group = stored(group.select("block", added(lambda v: F.coalesce(v, F.lit(0.0))).alias("total"), added(lambda v: v.isNotNull().cast("double")).alias("n")), "portfolio-group")
        others = blocks.where(~F.col("location_id").isin(chosen)).join(group, "block", "left")
        joined = others.select("location_id", "block", "values", F.coalesce("total", zeros).alias("total"), F.coalesce("n", zeros).alias("n"))
        moments = joined.mapInArrow(_supply_moments, "location_id long, block long, n double, mean double, squares double").where("n > 0")
        by_time = F.sort_array(F.collect_list(F.struct("block", "n", "mean", "squares")))
        nothing = F.struct(*[F.lit(0.0).alias(k) for k in ("n", "mean", "squares")])
        whole = moments.groupBy("location_id").agg(by_time.alias("parts")).select("location_id", F.aggregate("parts", nothing, _merged).alias("all"))
        variation = F.try_divide(F.sqrt(F.col("all.squares") / F.col("all.n")), F.col("all.mean")).alias("variation")
        best = whole.select("location_id", variation, F.col("all.mean").alias("mean_supply")).orderBy(F.asc_nulls_last("variation"), "location_id").first()
        if best is None:
            break
        steps.append((len(steps) + 1, *best))
    portfolio = spark.createDataFrame(steps, "step int, location_id long, variation double, mean_supply double")
    names = locations.select(F.col("id").alias("location_id"), "name")
    return names.join(F.broadcast(portfolio), "location_id").select("step", "location_id", "name", "variation", "mean_supply").orderBy("step")

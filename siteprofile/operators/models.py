"""Fitted models of the wind and solar resource.

- Weibull fit of wind speeds per site name, by Newton's method on the
  maximum-likelihood equation. Every iteration is one Spark aggregation over
  the distinct (name, speed) values with their counts, so no name is ever
  gathered into one task.
- Next-hour wind forecast per site: a first-order autoregression fitted by
  least squares from sums over consecutive-hour pairs.
- Solar gap filling: each site's mean by UTC hour, scaled by how clear the day
  was at the hours that were observed.
- Site regimes: k-means over the normalised hourly solar and wind shapes.
- Similar sites: cosine similarity of 24-hour wind shapes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteprofile.functions.timekeys import hour_of_day, hour_text
from siteprofile.operators.profiles import site_names
from siteprofile.operators.series import hourly_series, wind_pairs
from siteprofile.session import shared_dir

WIND = "wind_speed_ms"
SOLAR = "solar_rad_wm2"


def _weibull_sums(values: DataFrame, k: DataFrame) -> DataFrame:
    """Per name: sums of c*y^k, c*y^k*ln x and c*y^k*(ln x)^2, with y = x / max x."""
    w = F.col("c") * F.pow(F.col("y"), F.col("k"))
    return values.join(k, "name").groupBy("name").agg(
        F.sum(w).alias("s0"), F.sum(w * F.col("lx")).alias("s1"), F.sum(w * F.col("lx") * F.col("lx")).alias("s2")
    )


def _next_shape(tol: float) -> list[Column]:
    """One step towards the root of the likelihood equation, which rises with ``k``, inside the bracket ``low`` to ``high``.

    A Newton step that leaves the bracket gives way to its middle. A name is settled once the step is tiny, or once
    the equation's value cannot be told from rounding; ``k`` then stays.
    """
    mean, k = F.col("s1") / F.col("s0"), F.col("k")
    g = mean - 1 / k - F.col("mean_lx")
    slope = F.col("s2") / F.col("s0") - mean * mean + 1 / (k * k)
    low, high = F.when(g < 0, k).otherwise(F.col("low")), F.when(g > 0, k).otherwise(F.col("high"))
    newton = k - g / slope
    middle = F.when(high == float("inf"), 2 * k).otherwise((low + high) / 2)
    proposed = F.when((newton > low) & (newton < high), newton).otherwise(middle)
    rounding = F.lit(1e-14) * (F.abs(mean) + F.abs("mean_lx") + 1 / k)
    done = F.col("settled") | (F.abs(g) <= rounding) | (F.abs(proposed - k) <= tol * k) | (high - low <= tol * k)
    return [F.when(F.col("settled"), k).otherwise(proposed).alias("k"), F.coalesce(low, "low").alias("low"), F.coalesce(high, "high").alias("high"), done.alias("settled")]


def weibull_wind_fit(locations: DataFrame, weather: DataFrame, tol: float = 1e-10) -> DataFrame:
    """Maximum-likelihood Weibull shape and scale of each name's positive wind speeds.

    Shape and scale are null when a name has fewer than two values or all are equal.
    """
    shared_dir(weather.sparkSession)
    positive = weather.where(F.col(WIND).isNotNull() & (F.col(WIND) > 0))
    per_site = positive.groupBy("location_id", F.col(WIND).alias("x")).agg(F.count(F.lit(1)).alias("c"))
    counts = per_site.join(site_names(locations), "location_id").groupBy("name", "x").agg(F.sum("c").alias("c"))
    stats = counts.groupBy("name").agg(
        F.sum("c").alias("n"),
        F.max("x").alias("xmax"),
        F.min("x").alias("xmin"),
        (F.sum(F.col("c") * F.log("x")) / F.sum("c")).alias("mean_lx"),
        (F.sum(F.col("c") * F.log("x") * F.log("x")) / F.sum("c")).alias("mean_lx2"),
    ).checkpoint()
    fit_names = stats.where((F.col("n") >= 2) & (F.col("xmax") > F.col("xmin")))
    values = (
        counts.join(fit_names.select("name", "xmax"), "name")
        .select("name", "c", F.log("x").alias("lx"), (F.col("x") / F.col("xmax")).alias("y"))
        .checkpoint()
    )
    sd = F.sqrt(F.greatest(F.col("mean_lx2") - F.col("mean_lx") * F.col("mean_lx"), F.lit(1e-12)))
    start = F.lit(math.pi / math.sqrt(6)) / sd
    k = fit_names.select("name", "mean_lx", start.alias("k"), F.lit(0.0).alias("low"), F.lit(float("inf")).alias("high"), F.lit(False).alias("settled")).checkpoint()
    while not k.where("settled").count() == k.count():
        sums = _weibull_sums(values, k.where("not settled").select("name", "k"))
        k = k.join(sums, "name", "left").select("name", "mean_lx", *_next_shape(tol)).checkpoint()
    sums = _weibull_sums(values, k.select("name", "k")).join(k, "name").join(fit_names.select("name", "xmax", "n"), "name")
    scale = F.col("xmax") * F.pow(F.col("s0") / F.col("n"), 1 / F.col("k"))
    fitted = sums.select("name", F.col("k").alias("shape"), scale.alias("scale"))
    return stats.select("name", F.col("n").cast("long").alias("n")).join(fitted, "name", "left")


def wind_next_hour_model(weather: DataFrame) -> DataFrame:
    """Per site: wind(h) = intercept + slope * wind(h-1), its in-sample error beside
    the persistence forecast's, and the forecast for the hour after the last one."""
    pairs = wind_pairs(weather)
    x, y = F.col("wind_before"), F.col("wind_after")
    fit = pairs.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx")).otherwise(F.lit(0.0))
    coef = fit.select("location_id", "n_pairs", slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"))
    errors = pairs.join(coef.select("location_id", "slope", "intercept"), "location_id").groupBy("location_id").agg(
        F.avg(F.abs(y - (F.col("intercept") + F.col("slope") * x))).alias("mae_model"),
        F.avg(F.abs(y - x)).alias("mae_persistence"),
    )
    last = (
        hourly_series(weather)
        .where(F.col(WIND).isNotNull())
        .groupBy("location_id")
        .agg(F.max(F.struct("hour", WIND)).alias("last"))
    )
    return coef.join(errors, "location_id").join(last, "location_id").select(
        "location_id",
        "n_pairs",
        "intercept",
        "slope",
        "mae_model",
        "mae_persistence",
        hour_text(F.col("last.hour") + 1).alias("forecast_hour"),
        (F.col("intercept") + F.col("slope") * F.col(f"last.{WIND}")).alias("forecast_wind_ms"),
    )


def _solar_factors(train: DataFrame):
    """Per (site, hour) mean solar, from the training rows."""
    return train.groupBy("location_id", "hour").agg(F.avg(SOLAR).alias("hour_mean"))


def solar_gap_fill(weather: DataFrame, train: DataFrame | None = None, targets: DataFrame | None = None, max_solar: float = 1400.0) -> DataFrame:
    """Estimate solar for ``targets`` (default: rows with null solar) from ``train``
    (default: rows with solar).

    The estimate is the site's mean at that UTC hour, scaled by the day's
    clearness: the ratio of observed solar to those hourly means over the
    training rows of the same site and day. Days without such rows keep the
    plain hourly mean; sites without one at that hour get 0. Results are
    clipped to [0, ``max_solar``].
    """
    rows = weather.withColumn("hour", hour_of_day("timestamp_utc")).withColumn("day", F.substring("timestamp_utc", 1, 10))
    train = rows.where(F.col(SOLAR).isNotNull()) if train is None else train.withColumn("hour", hour_of_day("timestamp_utc")).withColumn("day", F.substring("timestamp_utc", 1, 10))
    targets = rows.where(F.col(SOLAR).isNull()) if targets is None else targets.withColumn("hour", hour_of_day("timestamp_utc")).withColumn("day", F.substring("timestamp_utc", 1, 10))
    means = _solar_factors(train)
    days = (
        train.join(means, ["location_id", "hour"])
        .groupBy("location_id", "day")
        .agg(F.sum(SOLAR).alias("obs"), F.sum("hour_mean").alias("expected"))
    )
    clear = F.when(F.col("expected") > 0, F.col("obs") / F.col("expected"))
    est = (
        targets.join(means, ["location_id", "hour"], "left")
        .join(days, ["location_id", "day"], "left")
        .select("id", "location_id", "timestamp_utc", (F.coalesce(F.col("hour_mean"), F.lit(0.0)) * F.coalesce(clear, F.lit(1.0))).alias("p"))
    )
    return est.select("id", "location_id", "timestamp_utc", F.least(F.greatest(F.col("p"), F.lit(0.0)), F.lit(max_solar)).alias("predicted_solar_wm2"))


def hourly_shapes(weather: DataFrame) -> DataFrame:
    """Per site: 24 mean solar and 24 mean wind values by UTC hour (null where none)."""
    per_hour = weather.groupBy("location_id", hour_of_day("timestamp_utc").alias("hour")).agg(
        F.avg(SOLAR).alias("s"), F.avg(WIND).alias("w")
    ).where(F.col("hour").between(0, 23))
    cols = []
    for h in range(24):
        cols += [F.max(F.when(F.col("hour") == h, F.col("s"))).alias(f"s{h}"), F.max(F.when(F.col("hour") == h, F.col("w"))).alias(f"w{h}")]
    return per_hour.groupBy("location_id").agg(*cols)


def _mean_of_known(values: list[Column]) -> Column:
    known = sum(v.isNotNull().cast("int") for v in values)
    return F.when(known > 0, sum(F.coalesce(v, F.lit(0.0)) for v in values) / known)


def site_profile_clusters(locations: DataFrame, weather: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group sites into ``k`` regimes by k-means on their hourly solar and wind shapes.

    Each shape is divided by its own mean, so regimes reflect the daily pattern
    rather than the resource level; missing hours take the shape's mean (1).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    shapes = hourly_shapes(weather)
    s_mean, w_mean = (_mean_of_known([F.col(f"{m}{h}") for h in range(24)]) for m in "sw")
    feats = []
    for h in range(24):
        feats.append(F.coalesce(F.when(s_mean > 0, F.col(f"s{h}") / s_mean), F.lit(1.0)).alias(f"fs{h}"))
        feats.append(F.coalesce(F.when(w_mean > 0, F.col(f"w{h}") / w_mean), F.lit(1.0)).alias(f"fw{h}"))
    table = shapes.join(site_names(locations), "location_id").select("location_id", "name", s_mean.alias("mean_solar_wm2"), w_mean.alias("mean_wind_ms"), *feats)
    names = [f"fs{h}" for h in range(24)] + [f"fw{h}" for h in range(24)]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(table)
    n = vectors.count()
    if n < 2:  # k-means needs two groups at least
        return vectors.select("location_id", "name", F.lit(0).alias("cluster"), "mean_solar_wm2", "mean_wind_ms")
    model = KMeans(k=max(2, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("location_id", "name", F.col("cluster").cast("int"), "mean_solar_wm2", "mean_wind_ms")


def wind_shapes(weather: DataFrame) -> DataFrame:
    """Per site with a mean for all 24 UTC hours and a non-zero profile: the profile
    as a unit vector (array of 24 doubles)."""
    shapes = hourly_shapes(weather)
    vec = F.array(*[F.col(f"w{h}") for h in range(24)])
    norm = F.sqrt(sum(F.col(f"w{h}") * F.col(f"w{h}") for h in range(24)))
    complete = shapes.where(F.forall(vec, lambda v: v.isNotNull()) & (norm > 0))
    return complete.select("location_id", F.transform(vec, lambda v: v / norm).alias("u"))


def _top_similar(k: int, chunk_rows: int = 1000):
    """Score query sites against candidate sites, ``chunk_rows`` query sites at a
    time, keeping the best ``k`` others per query site (ties by smaller id)."""

    def score(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"location_id": [], "rank": [], "other_id": [], "similarity": []})
        if left.empty or right.empty:
            return empty
        b = np.stack(right["u"].to_numpy())
        ids_b = right["location_id"].to_numpy()
        out = []
        for start in range(0, len(left), chunk_rows):
            part = left.iloc[start : start + chunk_rows]
            a = np.stack(part["u"].to_numpy())
            ids_a = part["location_id"].to_numpy()
            sims = np.round(a @ b.T, 12)  # equal shapes tie whatever the order of summation
            sims[ids_a[:, None] == ids_b[None, :]] = -np.inf
            keep = min(len(ids_b), k + 1)
            cand = np.argpartition(-sims, keep - 1, axis=1)[:, :keep] if keep < len(ids_b) else np.tile(np.arange(len(ids_b)), (len(ids_a), 1))
            for i in range(len(ids_a)):
                c = cand[i]
                s_c, o_c = sims[i][c], ids_b[c]
                # Candidates tied with the k-th score may lie outside the partition; widen to all of them.
                if keep < len(ids_b):
                    kth = np.sort(s_c)[::-1][min(k, len(s_c)) - 1]
                    tied = np.nonzero(sims[i] >= kth)[0]
                    s_c, o_c = sims[i][tied], ids_b[tied]
                valid = np.isfinite(s_c)
                s_c, o_c = s_c[valid], o_c[valid]
                order = np.lexsort((o_c, -s_c))[:k]
                for r, j in enumerate(order, start=1):
                    out.append((int(ids_a[i]), r, int(o_c[j]), float(s_c[j])))
        return pd.DataFrame(out, columns=["location_id", "rank", "other_id", "similarity"]) if out else empty

    return score


def similar_sites(weather: DataFrame, k: int = 5, block_rows: int = 20_000) -> DataFrame:
    """For each site, the ``k`` others with the most similar 24-hour wind shape.

    The unit shapes are split into blocks of at most ``block_rows`` sites.
    Each task scores one block of query sites against one block of candidate
    sites with a matrix product and keeps only the best ``k`` per query site;
    the per-block winners are then merged. No pair of sites is ever written
    out, and each task holds two bounded blocks and scores them in chunks of
    query sites, whatever the number of sites.
    """
    shared_dir(weather.sparkSession)
    shapes = wind_shapes(weather).checkpoint()
    n = shapes.count()
    n_blocks = max(1, math.ceil(n / block_rows))
    blocked = shapes.withColumn("block", F.pmod(F.xxhash64("location_id"), F.lit(n_blocks)))
    every = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>"))
    queries = blocked.select(F.col("block").alias("qb"), every.alias("cb"), "location_id", "u")
    # Fresh column names keep the two sides of the self-cogroup apart.
    candidates = blocked.select(every.alias("qb"), F.col("block").alias("cb"), F.col("location_id").alias("cid"), F.col("u").alias("cu"))
    score = _top_similar(k)
    scored = queries.groupBy("qb", "cb").cogroup(candidates.groupBy("qb", "cb")).applyInPandas(
        lambda q, c: score(q, c.rename(columns={"cid": "location_id", "cu": "u"})),
        "location_id long, rank int, other_id long, similarity double",
    )
    order = Window.partitionBy("location_id").orderBy(F.col("similarity").desc(), F.col("other_id").asc())
    best = scored.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k)
    return best.select("location_id", F.col("r").cast("int").alias("rank"), "other_id", "similarity")

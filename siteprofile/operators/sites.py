"""Site list checks and lookups by exact identity.

A site is the exact triple (name, latitude, longitude): names compare with
case and spaces, coordinates as exact doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteprofile.operators.components import components
from siteprofile.session import stored

SITE_KEY = ["name", "latitude", "longitude"]


def site_list_validate(sites: DataFrame) -> DataFrame:
    """Listings that lack a required field, naming the first missing one."""
    missing = (
        F.when(F.col("name").isNull(), F.lit("name"))
        .when(F.col("latitude").isNull(), F.lit("latitude"))
        .when(F.col("longitude").isNull(), F.lit("longitude"))
    )
    return sites.select("seq", "name", "latitude", "longitude", missing.alias("missing")).where(F.col("missing").isNotNull())


def site_ids(locations: DataFrame) -> DataFrame:
    """The smallest stored id of each exact site triple."""
    return locations.groupBy(*SITE_KEY).agg(F.min("id").alias("location_id"))


def site_lookup(sites: DataFrame, locations: DataFrame) -> DataFrame:
    """Each listing's stored site id, or null when none matches or a field is null."""
    return sites.join(site_ids(locations), SITE_KEY, "left").select("seq", "location_id")


def orphan_readings(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Readings whose location id matches no stored site, unchanged."""
    return weather.join(locations.select(F.col("id").alias("location_id")), "location_id", "left_anti").select(
        "id", "location_id", "timestamp_utc", "temperature_c", "wind_speed_ms", "solar_rad_wm2"
    )


def name_canonical(name):
    """Trimmed, inner white space collapsed to one space, lower-cased; accents kept.

    Characters are lower-cased one by one, so a letter's form does not depend on its place in the word.
    """
    plain = F.replace(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")), F.lit("\u0130"), F.lit("i"))
    return F.array_join(F.transform(F.regexp_extract_all(plain, F.lit("(?s)."), F.lit(0)), F.lower), "")


def name_variants(sites: DataFrame) -> DataFrame:
    """Canonical names shared by two or more distinct raw names in the site list."""
    named = sites.where(F.col("name").isNotNull()).withColumn("canonical", name_canonical(F.col("name")))
    grouped = named.groupBy("canonical").agg(
        F.array_sort(F.collect_set("name")).alias("variants"), F.count(F.lit(1)).alias("n_listings")
    )
    return grouped.where(F.size("variants") >= 2)


def near_duplicate_sites(sites: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Pairs of listings with the same name whose coordinates lie within ``threshold``.

    Exact repeats of a listing collapse to one site first, so repeats never
    pair among themselves. Sites then meet through an equi-join on the name
    and a grid cell of size ``threshold``: each site probes its own and the
    eight neighbouring cells, so only sites within reach of each other are
    compared, however many listings share a popular name.
    """
    ok = sites.where(F.col("name").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cell = lambda c: F.floor(F.col(c) / threshold).cast("long")
    distinct = ok.select(*SITE_KEY).distinct()
    a = distinct.select(
        "name", F.col("latitude").alias("latitude_a"), F.col("longitude").alias("longitude_a"),
        cell("latitude").alias("ca"), cell("longitude").alias("co"),
    )
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    b = distinct.select(
        "name", F.col("latitude").alias("latitude_b"), F.col("longitude").alias("longitude_b"),
        F.explode(offsets).alias("d"), cell("latitude").alias("cb"), cell("longitude").alias("cob"),
    ).select("name", "latitude_b", "longitude_b", (F.col("cb") + F.col("d.di")).alias("ca"), (F.col("cob") + F.col("d.dj")).alias("co"))
    close = a.join(b, ["name", "ca", "co"]).where(
        (F.abs(F.col("latitude_a") - F.col("latitude_b")) <= threshold)
        & (F.abs(F.col("longitude_a") - F.col("longitude_b")) <= threshold)
        & ~((F.col("latitude_a") == F.col("latitude_b")) & (F.col("longitude_a") == F.col("longitude_b")))
    )
    left = ok.select(F.col("seq").alias("seq_a"), "name", F.col("latitude").alias("latitude_a"), F.col("longitude").alias("longitude_a"))
    right = ok.select(F.col("seq").alias("seq_b"), "name", F.col("latitude").alias("latitude_b"), F.col("longitude").alias("longitude_b"))
    pairs = close.drop("ca", "co").join(left, ["name", "latitude_a", "longitude_a"]).join(right, ["name", "latitude_b", "longitude_b"])
    return pairs.where(F.col("seq_a") < F.col("seq_b")).select(
        "seq_a", "seq_b", "name", "latitude_a", "longitude_a", "latitude_b", "longitude_b"
    )


#: Neighbouring cells on one side; the others see the pair from the other end.
_AHEAD = [(i, j) for i in range(4) for j in range(-3, 4) if i > 0 or j > 0]


def places(sites: DataFrame, threshold: float = 0.001) -> DataFrame:
    """``seq, place`` for every complete listing; ``place`` is the lowest ``seq`` of the listings for the same place.

    Two listings match when their names share a canonical form and both coordinates differ by at most ``threshold``
    degrees, and matches carry over. Points in one cell half as wide always match, so each is only linked to the
    cell's first; pairs are compared between neighbouring cells alone.
    """
    complete = sites.dropna(subset=SITE_KEY).select("seq", name_canonical(F.col("name")).alias("canonical"), "latitude", "longitude")
    cells = [F.floor(F.col(c) / (threshold / 2)).cast("long").alias(a) for c, a in (("latitude", "row"), ("longitude", "column"))]
    points = complete.groupBy("canonical", "latitude", "longitude").agg(F.min("seq").alias("point")).select("*", *cells)
    cell = ["canonical", "row", "column"]
    points = stored(points.join(points.groupBy(*cell).agg(F.min("point").alias("first")), cell), "listed-points")
    ahead = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in _AHEAD])).alias("ahead")
    near = points.select("canonical", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("first").alias("b"), "row", "column", ahead)
    near = near.select("canonical", "lat", "lon", "b", (F.col("row") - F.col("ahead.i")).alias("row"), (F.col("column") - F.col("ahead.j")).alias("column"))
    close = (F.abs(F.col("latitude") - F.col("lat")) <= threshold) & (F.abs(F.col("longitude") - F.col("lon")) <= threshold)
    links = points.join(near, cell).where(close).select(F.col("first").alias("a"), "b").distinct()
    roots = components(stored(points.select(F.col("point").alias("a"), F.col("first").alias("b")).union(links), "site-links"))
    rooted = points.join(roots, F.col("point") == F.col("node"), "left").select("canonical", "latitude", "longitude", F.coalesce("root", "point").alias("place"))
    return complete.join(rooted, ["canonical", "latitude", "longitude"]).select("seq", "place")


def site_list_clean(sites: DataFrame, locations: DataFrame, threshold: float = 0.001) -> DataFrame:
    """One complete listing for each place, in listing order, with the ``seq`` of the others as ``merged_seqs``.

    The first listing that is stored exactly as it stands represents its place, so that a registered site keeps its
    identity; if there is none, the first listing does. Listings that lack a name or a coordinate are left out.
    """
    stored_keys = locations.select(*SITE_KEY, F.lit(False).alias("new")).distinct()
    known = sites.join(places(sites, threshold), "seq").join(stored_keys, SITE_KEY, "left").select("place", F.struct(F.coalesce("new", F.lit(True)).alias("new"), "seq", *SITE_KEY).alias("listing"))
    grouped = known.groupBy("place").agg(F.min("listing").alias("best"), F.collect_list("listing.seq").alias("seqs"))
    others = F.array_sort(F.filter("seqs", lambda s: s != F.col("best.seq")))
    return grouped.select("best.seq", *[f"best.{c}" for c in SITE_KEY], others.alias("merged_seqs")).orderBy("seq")

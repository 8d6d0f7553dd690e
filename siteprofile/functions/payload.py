"""Column expressions that read an archive response body.

A body is JSON text: an object with ``timezone`` and ``hourly``, where
``hourly`` holds four parallel arrays. Complete bodies are read by one typed
parse. A body where something is absent, null or of the wrong type is read
again as a map of top-level raw values and ``hourly`` as a map of typed
elements, which tells an absent key from a JSON ``null`` and finds elements of
the wrong type, such as a number in quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteprofile.functions.timekeys import month_key
from siteprofile.schemas import BODY_HOURLY, BODY_TOP, BODY_TYPED, MEASURES

# The four hourly arrays of a body, in the order they are paired.
TIME_KEY = "time"
MEASURE_KEYS = ["temperature_2m", "wind_speed_10m", "shortwave_radiation"]
ARRAY_KEYS = [TIME_KEY, *MEASURE_KEYS]

# Hours that one task takes where deliveries of the same hour are compared, so that its memory does not grow with the input.
TASK_HOURS = 250_000

# Numbers that JSON has no form for; the reader does not tell them from the same words in quotes.
_NON_FINITE = ["NaN", "Infinity", "+Infinity", "-Infinity"]


# One of them in quotes, in an array of measures.
_QUOTED_NON_FINITE = r'"(temperature_2m|wind_speed_10m|shortwave_radiation)"\s*:\s*\[[^\]]*"[+-]?(NaN|INF|Infinity)"'


def _quoted_non_finite(body: Column) -> Column:
    """Whether a measure holds such a word in quotes, from the raw text; only texts that may are searched."""
    may = F.contains(body, F.lit('NaN"')) | F.contains(body, F.lit('INF"')) | F.contains(body, F.lit('Infinity"'))
    return F.when(may, body.rlike(_QUOTED_NON_FINITE)).otherwise(F.lit(False))


def _doc_struct(is_obj, tz_present, tz, hourly_present, hourly_ok, present: dict, arrays: dict, bad) -> Column:
    fields = [
        is_obj.alias("is_object"),
        tz_present.alias("tz_present"),
        tz.cast("string").alias("timezone"),
        hourly_present.alias("hourly_present"),
        hourly_ok.alias("hourly_ok"),
    ]
    fields += [present[k].alias(f"has_{k}") for k in ARRAY_KEYS]
    fields += [arrays[TIME_KEY].cast("array<string>").alias(TIME_KEY)]
    fields += [arrays[k].cast("array<double>").alias(k) for k in MEASURE_KEYS]
    fields += [bad.alias("bad_element")]
    return F.struct(*fields)


def _fast_doc(j: Column, body: Column) -> Column:
    true = F.lit(True)
    h = j["hourly"]
    return _doc_struct(
        true, true, j["timezone"], true, true, {k: true for k in ARRAY_KEYS}, {k: h[k] for k in ARRAY_KEYS}, _quoted_non_finite(body)
    )


def _slow_doc(body: Column) -> Column:
    """The exact reading of a body, from raw texts; used only for bodies the typed
    parse cannot settle (something absent, null or of the wrong type)."""

    def with_hourly(m: Column, h: Column) -> Column:
        present = {k: F.coalesce(F.map_contains_key(h, k), F.lit(False)) for k in ARRAY_KEYS}
        arrays = {k: F.transform(h[k], lambda x: x.cast("string")) for k in ARRAY_KEYS}
        bad = F.coalesce(F.exists(h[TIME_KEY], lambda x: ~_is_text(x)), F.lit(False))
        for k in MEASURE_KEYS:
            arrays[k] = F.transform(arrays[k], element_number)
            bad = bad | F.coalesce(F.exists(h[k], lambda x: ~_is_number(x)), F.lit(False))
        return _doc_struct(
            m.isNotNull(),
            F.coalesce(F.map_contains_key(m, "timezone"), F.lit(False)),
            m["timezone"],
            F.coalesce(F.map_contains_key(m, "hourly"), F.lit(False)),
            h.isNotNull(),
            present,
            arrays,
            bad | _quoted_non_finite(body),
        )

    def with_top(m: Column) -> Column:
        return F.transform(F.array(F.from_json(m["hourly"], BODY_HOURLY)), lambda h: with_hourly(m, h))[0]

    top = F.transform(F.array(_read_strictly(body, BODY_TOP)), _sole_item)
    return F.transform(top, with_top)[0]


def _is_text(element: Column) -> Column:
    return F.schema_of_variant(element).isin("VOID", "STRING")


def _is_number(element: Column) -> Column:
    kind = F.schema_of_variant(element)
    return kind.isin("VOID", "BIGINT", "FLOAT", "DOUBLE") | kind.startswith("DECIMAL") | element.cast("string").isin(*_NON_FINITE)


def _sole_item(items: Column) -> Column:
    return F.when(F.size(items) == 1, items[0])


def _read_strictly(body: Column, kind: str) -> Column:
    """The body as the only item of a JSON array, so that text after the object or a second object makes it invalid."""
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"})


def _doc_of(j: Column, body: Column) -> Column:
    h = j["hourly"]
    clean = j["timezone"].isNotNull()
    for k in ARRAY_KEYS:
        clean = clean & h[k].isNotNull()
    # The typed parse turns a bare number or object into text, but never into one that starts like a date.
    clean = clean & F.forall(h[TIME_KEY], lambda t: t.isNull() | t.rlike("^[0-9]{4}-[0-9]{2}-"))
    return F.when(F.coalesce(clean, F.lit(False)), _fast_doc(j, body)).otherwise(_slow_doc(body))


def parsed(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``_doc``: the body read as a struct of presence flags and hourly arrays.

    Most bodies are complete (time zone, ``hourly`` and all four arrays present
    and non-null); a typed parse reads those in one pass. The few others are
    read exactly from raw texts, so an absent key, a JSON ``null``, ``NaN``
    and elements of the wrong type stay distinct.

    The typed parse is bound once through a lambda, so the optimizer cannot
    split it into one narrower parse per field read, and ``_doc`` comes out of
    a generator, so filters on it stay above the parse instead of copying the
    parse into their conditions. Each body is parsed once.
    """
    b = F.col(body)
    doc = F.transform(F.array(_read_strictly(b, BODY_TYPED)), lambda items: _doc_of(_sole_item(items), b))
    return df.select("*", F.explode(doc).alias("_doc"))


def _d(field: str) -> Column:
    return F.col("_doc")[field]


def is_object() -> Column:
    return _d("is_object")


def timezone_present_null() -> Column:
    return _d("tz_present") & _d("timezone").isNull()


def reported_timezone() -> Column:
    """The body's time zone; ``UTC`` when the key is absent; null when it is JSON null."""
    return F.when(_d("tz_present"), _d("timezone")).otherwise(F.lit("UTC"))


def hourly_present() -> Column:
    return _d("hourly_present")


def hourly_null() -> Column:
    """``hourly`` is present but null (or not an object, which fails the same way)."""
    return _d("hourly_present") & ~_d("hourly_ok")


def array_present(key: str) -> Column:
    return _d(f"has_{key}")


def array_null(key: str) -> Column:
    return array_present(key) & _d(key).isNull()


def any_array_null() -> Column:
    out = F.lit(False)
    for k in ARRAY_KEYS:
        out = out | array_null(k)
    return out


def array_length(key: str) -> Column:
    """Length of an hourly array: 0 when it or ``hourly`` is absent, null when either is null."""
    return (
        F.when(hourly_null(), F.lit(None).cast("int"))
        .when(~array_present(key), F.lit(0))
        .otherwise(F.size(_d(key)))
        .cast("int")
    )


def usable_length() -> Column:
    """Rows the body yields: the shortest array, absent arrays counting as empty."""
    lengths = [F.coalesce(F.size(_d(k)), F.lit(0)) for k in ARRAY_KEYS]
    return F.when(~_d("hourly_ok"), F.lit(0)).otherwise(F.least(*lengths)).cast("int")


def element_number(text: Column) -> Column:
    """A measure element's text as a double: NaN becomes null, infinities stay infinite."""
    return _no_nan(text.try_cast("double"))


def bad_element() -> Column:
    """A non-null time element is not a string, or a non-null measure element is not a number."""
    return _d("bad_element")


def broken_reason(status: str = "status", elements: bool = True) -> Column:
    """The first reason a response must be treated as broken, or null.

    In order: ``timeout`` (no status), ``http_error`` (status not 200),
    ``malformed`` (no body, or not a JSON object), ``hourly_null``,
    ``array_null``, ``bad_element`` and ``timezone_null``. The last one only
    breaks a load when the site is not registered yet. Elements of the wrong type
    never stop a load; without ``elements`` they are passed over.
    """
    s = F.col(status)
    return (
        F.when(s.isNull(), F.lit("timeout"))
        .when(s != 200, F.lit("http_error"))
        .when(~is_object(), F.lit("malformed"))
        .when(hourly_null(), F.lit("hourly_null"))
        .when(any_array_null(), F.lit("array_null"))
        .when(F.lit(elements) & bad_element(), F.lit("bad_element"))
        .when(timezone_present_null(), F.lit("timezone_null"))
    )


def _no_nan(x: Column) -> Column:
    return F.nanvl(x, F.lit(None).cast("double"))


def _usable() -> Column:
    return (F.col("status") == 200) & is_object() & ~hourly_null() & ~any_array_null()


def hourly_rows(df: DataFrame, first_only: bool = False) -> DataFrame:
    """One row per position of the four arrays, cut to the shortest (absent = empty).

    Only usable bodies yield rows: status 200, a JSON object, and no null
    ``hourly`` or array. The body and its parsed form are dropped. Adds ``pos``
    (0-based), ``timestamp_utc`` (time element as is, null kept) and the three
    measures as doubles with NaN turned into null. With ``first_only`` a time
    that a body repeats yields a row at its first position only.
    """
    arrays = {TIME_KEY: F.coalesce(_d(TIME_KEY), F.array().cast("array<string>"))}
    arrays.update({k: F.coalesce(_d(k), F.array().cast("array<double>")) for k in MEASURE_KEYS})
    zipped = F.arrays_zip(*[arrays[k].alias(f"a{i}") for i, k in enumerate(ARRAY_KEYS)])
    cut = F.slice(zipped, 1, F.when(_usable(), usable_length()).otherwise(F.lit(0)))
    if first_only:
        times = _d(TIME_KEY)
        firsts = F.transform(cut, lambda e, i: F.when(e["a0"].isNull() | (F.array_position(times, e["a0"]) == i + 1), e))
        cut = F.when(F.size(F.array_distinct(times)) < F.size(times), firsts).otherwise(cut)
    keep = [c for c in df.columns if c not in ("_doc", "body")]
    exploded = df.select(*keep, F.posexplode(cut).alias("pos", "_e")).where(F.col("_e").isNotNull())
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("_e.a0").alias("timestamp_utc"),
        _no_nan(F.col("_e.a1")).alias("temperature_c"),
        _no_nan(F.col("_e.a2")).alias("wind_speed_ms"),
        _no_nan(F.col("_e.a3")).alias("solar_rad_wm2"),
    )


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _month_runs(times: Column) -> Column:
    """Where each run of texts of one month starts, and its length."""
    run = lambda start, n: F.struct(start.cast("int").alias("start"), n.cast("int").alias("n"))
    # Texts lie between the lowest and the highest, so what these two begin with, all do.
    alike = F.substring(F.array_min(times), 1, 7) == F.substring(F.array_max(times), 1, 7)
    begins = lambda months: F.filter(F.sequence(F.lit(0), F.size(months) - 1), lambda i: (i == 0) | (F.get(months, i) != F.get(months, i - 1)))
    runs = lambda starts: F.transform(starts, lambda s, i: run(s, F.coalesce(F.get(starts, i + 1), F.size(times)) - s))
    several = _bound(_bound(F.transform(times, month_key), begins), runs)
    return F.when(alike, F.array(run(F.lit(0), F.size(times)))).when(~alike, several)


def hourly_pieces(df: DataFrame, last: bool = False) -> DataFrame:
    """The hours of :func:`hourly_rows` in pieces of one month each, which take far less room than rows when they are moved.

    A piece has its ``month`` (see :func:`month_key`), the position ``start`` of its first hour, and the arrays ``time``
    and measures. A time that the body repeats is null except at its first position, or with ``last`` its last one.
    :func:`piece_rows` makes rows of pieces.
    """
    length = F.when(_usable(), usable_length()).otherwise(F.lit(0))
    place = lambda t, x: F.size(t) - F.array_position(F.reverse(t), x) if last else F.array_position(t, x) - 1
    sole = lambda t: F.transform(t, lambda x, i: F.when(place(t, x) == i, x))

    def pieces(times: Column) -> Column:
        once = F.when(F.size(F.array_distinct(times)) < F.size(times), sole(times)).otherwise(times)

        def piece(kept: Column, run: Column) -> Column:
            part = lambda array: F.slice(array, run["start"] + 1, run["n"])
            measures = [part(_d(k)).alias(m) for k, m in zip(MEASURE_KEYS, MEASURES)]
            return F.struct(month_key(F.array_min(part(times))).alias("month"), run["start"].alias("start"), part(kept).alias(TIME_KEY), *measures)

        return _bound(once, lambda kept: F.transform(_month_runs(times), lambda run: piece(kept, run)))

    keep = [c for c in df.columns if c not in ("_doc", "body")]
    found = _bound(F.slice(_d(TIME_KEY), 1, length), pieces)
    return df.select(*keep, F.explode(found).alias("_p")).select(*keep, "_p.*")


def expected_hours(responses: DataFrame) -> int:
    """About how many hours the bodies hold, each taking some 50 bytes."""
    return (responses.select(F.sum(F.octet_length("body"))).first()[0] or 0) // 50


def gathered(pieces: DataFrame, site: list[str], hours: int) -> DataFrame:
    """All pieces of a site's month in one partition, with their ``group``; ``hours`` (about how many there are) sets how many partitions."""
    # Adding zero makes one coordinate of the zeros of either sign.
    values = [F.col(c) + F.lit(0.0) if c in ("latitude", "longitude") else F.col(c) for c in site]
    return pieces.withColumn("group", F.xxhash64(*values, "month")).repartition(hours // TASK_HOURS + 1, "group")


def piece_rows(pieces: DataFrame) -> DataFrame:
    """One row per hour of :func:`hourly_pieces`, with the columns of :func:`hourly_rows`; hours without a time are left out."""
    keep = [c for c in pieces.columns if c not in ("month", "start", TIME_KEY, *MEASURES)]
    zipped = F.arrays_zip(F.col(TIME_KEY).alias("a0"), *[F.col(m).alias(f"a{i}") for i, m in enumerate(MEASURES, 1)])
    rows = pieces.select(*keep, "start", F.posexplode(zipped).alias("_i", "_e")).where(F.col("_e.a0").isNotNull())
    measures = [_no_nan(F.col(f"_e.a{i}")).alias(m) for i, m in enumerate(MEASURES, 1)]
    return rows.select(*keep, (F.col("start") + F.col("_i")).cast("int").alias("pos"), F.col("_e.a0").alias("timestamp_utc"), *measures)

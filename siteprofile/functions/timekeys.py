"""Hour, date and month rules for the text timestamps of the readings table.

Timestamps are stored as text such as ``2024-01-01T07:00``. Every rule here
works on the text and on DATE values only, never on session-zone timestamps,
so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored text names an hour when it is YYYY-MM-DDTHH:00, optionally ':00' more.
HOUR_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):00(:00)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_of_day(ts) -> Column:
    """Hour of day as in the profiles: the integer formed by the leading digits
    (with an optional sign) of characters 12-13, or 0 when there are none."""
    digits = F.regexp_extract(F.substring(_col(ts), 12, 2), r"^([+-]?[0-9]+)", 1)
    return F.coalesce(digits.try_cast("int"), F.lit(0))


def two_digit_int(ts, start: int, length: int) -> Column:
    """Integer at a fixed text position when all its characters are digits, else null."""
    part = F.substring(_col(ts), start, length)
    return F.when(part.rlike(f"^[0-9]{{{length}}}$"), part.try_cast("int"))


def year_of(ts) -> Column:
    return two_digit_int(ts, 1, 4)


def month_of(ts) -> Column:
    return two_digit_int(ts, 6, 2)


def month_key(ts) -> Column:
    """``YYYY-MM`` as a text begins, or ``other``: the folder that a stored reading lies in."""
    c = _col(ts)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}"), F.substring(c, 1, 7)).otherwise(F.lit("other"))


def hour_index(ts) -> Column:
    """Hours since 1970-01-01T00 for a text naming a valid UTC hour, else null."""
    c = _col(ts)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    hour = F.substring(c, 12, 2).try_cast("long")
    return F.when(c.rlike(HOUR_TEXT_PATTERN) & day.isNotNull(), F.unix_date(day).cast("long") * 24 + hour)


def hour_text(index) -> Column:
    """``YYYY-MM-DDTHH:00`` for an hour index from :func:`hour_index`."""
    i = _col(index)
    day = F.date_from_unix_date(F.floor(i / 24).cast("int"))
    return F.concat(day.cast("string"), F.lit("T"), F.lpad(F.pmod(i, F.lit(24)).cast("string"), 2, "0"), F.lit(":00"))


def day_text(day_index) -> Column:
    """``YYYY-MM-DD`` for days since 1970-01-01."""
    return F.date_from_unix_date(_col(day_index).cast("int")).cast("string")

"""Column predicates for missing and usable values, and UTC calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """NULL or NaN; never NULL itself."""
    c = _col(c)
    return F.coalesce(c.isNull() | F.isnan(c), F.lit(True))


def is_usable(c) -> Column:
    """A finite number: not NULL, not NaN and not infinite; never NULL itself.

    Spark orders NaN above infinity, so one comparison of the magnitude
    covers all three cases.
    """
    return F.coalesce(F.abs(_col(c).cast("double")) < F.lit(INF), F.lit(False))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def millis_between(start, end) -> Column:
    """``end - start`` in milliseconds, as a double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / F.lit(1000.0)


#: A number as people write it: no type suffixes, hexadecimal digits or names of infinity.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_number(text: Column) -> Column:
    """Decimal text as a double; NULL for any other text."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))

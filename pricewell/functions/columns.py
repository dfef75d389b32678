"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; there are no Python UDFs in the library.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewell.schemas import PRICE

# Characters Python's str.strip() treats as white space: ASCII space and
# control separators, NEL, no-break space, the Unicode space separators,
# line and paragraph separators and the ideographic space.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c\\x1d\\x1e\\x1f \\x85\\xa0"
    "\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
)

ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space at both ends, as Python's ``str.strip`` does.

    Spark's ``trim`` only removes the space character, so tabs and other
    separators typed by users would survive it.
    """
    return F.regexp_replace(col(c), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def ascii_upper(c: str | Column) -> Column:
    """Upper-case ASCII letters only; every other character is kept as is."""
    return F.translate(col(c), ASCII_LOWER, ASCII_UPPER)


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL, empty or only white space."""
    return col(c).isNull() | (strip_ws(c) == F.lit(""))


def utc_date(c: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(c))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def ts_lit(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (value - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def leading_iso_date(c: str | Column) -> Column:
    """The YYYY-MM-DD date written in the first ten characters, else NULL.

    The text is taken as written: a trailing time or offset such as
    ``T00:00:00+05:30`` is ignored, so the exchange's local date is kept.
    """
    head = F.substring(col(c), 1, 10)
    return F.when(head.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def is_nan_text(c: str | Column) -> Column:
    """True for text that reads as a floating-point NaN, in any case."""
    return F.lower(strip_ws(c)).rlike("^[+-]?nan$")


def text_to_price(c: str | Column) -> Column:
    """Parse vendor price text exactly and round half away from zero to 4 places.

    NaN, infinity, junk such as ``n/a`` or ``-``, and values too large for
    the price type become NULL.
    """
    exact = col(c).try_cast("decimal(38,18)")
    return F.round(exact, 4).try_cast(PRICE)


def text_to_volume(c: str | Column) -> Column:
    """Parse vendor volume text, truncating toward zero (``1234.9`` is 1234)."""
    return col(c).try_cast("decimal(38,18)").try_cast("bigint")


def round_half_away(c: Column, scale: int, dtype: str) -> Column:
    """Round a decimal half away from zero and cast to the stored type.

    Spark's ``round`` on decimals uses HALF_UP, which in Java rounds ties
    away from zero for negative values too.
    """
    return F.round(c, scale).cast(dtype)


def exact_mean(total: Column, count: Column, scale: int, dtype: str) -> Column:
    """sum / count in decimal arithmetic, rounded half away from zero.

    ``avg`` on decimals rounds its intermediate result, and on integers it
    returns a double; dividing the exact sum keeps the rounding single.
    """
    quotient = total / count.cast("decimal(20,0)")
    return F.when(count > 0, round_half_away(quotient, scale, dtype))

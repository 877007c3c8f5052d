"""Column expressions that type raw export text leniently.

Every function maps a string Column to a typed Column using only built-in Spark expressions,
so the typing stays inside whole-stage code generation. All of them are safe under ANSI mode:
unreadable input falls back to the documented default instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinestat.schema import EARLIEST_DATE, LATEST_DATE, MISSING_MARKERS

# A number: optional spaces, optional sign, digits with an optional fraction or a
# leading-dot fraction, an optional exponent, optional spaces.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
# The same without an exponent; its integer part is the text before the dot.
PLAIN_NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """True when the text is NULL, empty, or one of the missing-value markers.

    ``isin`` over literals is planned as a hash-set lookup, the fastest form per row.
    """
    c = _col(c)
    return c.isNull() | c.isin("", *markers)


def null_tokens(c: Column | str, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """The text itself, or NULL when it is a missing-value marker."""
    c = _col(c)
    return F.when(~is_missing(c, markers), c)


def is_number(c: Column | str) -> Column:
    """True when the text reads as a decimal number (see NUMBER_PATTERN)."""
    return _col(c).rlike(NUMBER_PATTERN)


def _truncated_long(c: Column) -> Column:
    """The number truncated toward zero as bigint; NULL when not a number or out of range."""
    # Without an exponent the integer part is exact text, so no digits are lost to rounding.
    plain = F.regexp_extract(c, r"^ *([+-]?[0-9]*)", 1).try_cast("bigint")
    scientific = c.try_cast("decimal(38,18)").try_cast("bigint")
    return (
        F.when(c.rlike(PLAIN_NUMBER_PATTERN), F.coalesce(plain, F.when(c.rlike(r"^ *[+-]?\."), F.lit(0))))
        .when(is_number(c), scientific)
    )


def coerce_int(c: Column | str, default: int | None = 0) -> Column:
    """Text to bigint: the number truncated toward zero; missing, bad or out of range gives default."""
    c = null_tokens(c)
    value = _truncated_long(c)
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("bigint"))


def coerce_float(c: Column | str, default: float | None = 0.0) -> Column:
    """Text to double; missing or not a number gives default."""
    c = null_tokens(c)
    value = F.when(is_number(c), F.trim(c).try_cast("double"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(default).cast("double"))


def coerce_bool(c: Column | str, default: bool = True) -> Column:
    """Text to boolean: 'true' or 'false' in any case; anything else, missing included, gives default."""
    c = null_tokens(c)
    low = F.lower(c)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False)).otherwise(F.lit(default))


def coerce_date(
    c: Column | str,
    fmt: str = "yyyy-MM-dd",
    pattern: str = DATE_PATTERN,
    earliest: str = EARLIEST_DATE,
    latest: str = LATEST_DATE,
) -> Column:
    """Text to date: a real calendar date in the given layout and range, else NULL."""
    c = null_tokens(c)
    parsed = F.when(c.rlike(pattern), F.try_to_date(c, fmt))
    return F.when(parsed.between(F.lit(earliest).cast("date"), F.lit(latest).cast("date")), parsed)


def is_bad_int(c: Column | str) -> Column:
    """Present but unreadable as a bigint: not a number, or outside bigint after truncation."""
    c = _col(c)
    return ~is_missing(c) & _truncated_long(c).isNull()


def is_bad_float(c: Column | str) -> Column:
    """Present but not a number."""
    c = _col(c)
    return ~is_missing(c) & ~is_number(c)


def is_bad_bool(c: Column | str) -> Column:
    """Present but neither 'true' nor 'false' in any case."""
    c = _col(c)
    return ~is_missing(c) & ~F.lower(c).isin("true", "false")


def is_bad_date(c: Column | str) -> Column:
    """Present but not a real yyyy-MM-dd date within the representable range."""
    c = _col(c)
    return ~is_missing(c) & coerce_date(c).isNull()

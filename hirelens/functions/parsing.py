"""Column expressions that parse and normalise raw posting text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with at most one decimal point,
# optional exponent. Thousands separators, currency signs and words do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The same pattern as a quoted SQL literal for engines that match whole strings
# (used by the reference SQL that states what the queries return).
DECIMAL_SQL_LITERAL = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"

# Epoch milliseconds that map to a timestamp between years 0001 and 9999.
_MIN_MILLIS = -62135596800000
_MAX_MILLIS = 253402300799999



def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    """The value without spaces, tabs and line breaks around it."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r"))


def parse_decimal(c: str | Column) -> Column:
    """Trimmed plain decimal text as double; anything else (and NULL) gives NULL."""
    text = trimmed(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def is_bad_decimal(c: str | Column) -> Column:
    """True for a non-NULL value that is not a plain decimal number."""
    text = trimmed(c)
    return _col(c).isNotNull() & ~F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def truncate_to_int(value: Column) -> Column:
    """A double truncated toward zero to int; NULL if outside the 32-bit range."""
    return value.try_cast("int")


def epoch_millis_to_timestamp(c: str | Column) -> Column:
    """Epoch milliseconds written as decimal text to a UTC timestamp, else NULL.

    Whole milliseconds (truncated toward zero) outside years 0001-9999 give NULL.
    """
    whole = parse_decimal(c).try_cast("bigint")
    return F.when(whole.between(_MIN_MILLIS, _MAX_MILLIS), F.timestamp_millis(whole))


def parse_time(c: str | Column, unit: str = "millis") -> Column:
    """A time column to a UTC timestamp; failures give NULL.

    ``unit`` says how the feed writes times: ``"millis"`` or ``"seconds"``
    since the epoch as decimal text, or ``"text"`` for timestamp strings such
    as ``2024-04-17 23:45:08``.
    """
    if unit == "millis":
        return epoch_millis_to_timestamp(c)
    if unit == "seconds":
        whole = parse_decimal(c).try_cast("bigint")
        return F.when(
            whole.between(_MIN_MILLIS // 1000, _MAX_MILLIS // 1000), F.timestamp_seconds(whole)
        )
    if unit == "text":
        return F.try_to_timestamp(trimmed(c))
    raise ValueError(f"unknown time unit {unit!r}")


def epoch_millis_number(c: str | Column) -> Column:
    """Epoch milliseconds text as a double for ordering; unparsable gives NULL."""
    return parse_decimal(c)


def strict_remote_flag(c: str | Column) -> Column:
    """True only when the lower-cased value is exactly ``'true'``; NULL gives false."""
    return F.coalesce(F.lower(_col(c)) == F.lit("true"), F.lit(False))


def loose_remote_flag(c: str | Column) -> Column:
    """True for ``true``, ``1`` or ``1.0`` after trimming and lower-casing."""
    return F.coalesce(
        F.lower(trimmed(c)).isin("true", "1", "1.0"), F.lit(False)
    )


def scrub_text(c: str | Column) -> Column:
    """Keep ASCII letters, digits and white space; collapse white space; trim.

    Every other character becomes a space first, so ``'C++'`` becomes ``'C'``
    and ``'café!'`` becomes ``'caf'``. NULL stays NULL and an empty result stays.
    """
    # Joining the runs of ASCII letters and digits by single spaces gives that in one pass;
    # finding them is faster than replacing what lies between them. The transform keeps the
    # loops over long texts out of the generated code of wide selections, which can become
    # too long for the JVM to compile.
    joined = lambda text: F.array_join(F.regexp_extract_all(text, F.lit("[a-zA-Z0-9]+"), F.lit(0)), " ")
    return F.transform(F.array(_col(c)), joined)[0]


def recode_pay_period(c: str | Column) -> Column:
    """``HOURLY`` to ``hourly`` and ``YEARLY`` to ``yearly``; others unchanged."""
    col = _col(c)
    return (
        F.when(col == "HOURLY", F.lit("hourly"))
        .when(col == "YEARLY", F.lit("yearly"))
        .otherwise(col)
    )


def normalize_work_type(c: str | Column) -> Column:
    """Every underscore becomes a space; case is kept."""
    return F.regexp_replace(_col(c), "_", " ")


def whole_number_id(c: str | Column) -> Column:
    """An integral double id as bigint; NULL for fractions, NaN or infinities."""
    col = _col(c)
    ok = (
        ~F.isnan(col)
        & (col == F.floor(col))
        & (col >= -9.2e18)
        & (col <= 9.2e18)
    )
    return F.when(ok, col.cast("bigint"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp, whatever the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def utc_month_of_epoch_seconds(seconds: str | Column) -> Column:
    """First day of the UTC calendar month of epoch seconds."""
    days = F.floor(_col(seconds) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")

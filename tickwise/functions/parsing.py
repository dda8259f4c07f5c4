"""Column expressions that read tick fields.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, with an optional exponent:
# 12, -1, 0, .5, 1.25e1.  Spark's double cast alone would also take 1d, inf and nan.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Tick time text: day-month-year hour:minute:second.fraction, one or two digits
# per part, a four-digit year and one to six fraction digits.
TIME_TEXT_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}$"
TIME_TEXT_FORMAT = "d-M-yyyy H:m:s.SSSSSS"

# Window bounds in result documents.
WINDOW_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"

_EDGE_SPACE = r"^\s+|\s+$"
_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def is_blank(c: Column) -> Column:
    """True when the text is null or empty."""
    return c.isNull() | (c == F.lit(""))


def decimal_price(text: Column) -> Column:
    """The text, stripped of surrounding space, as a finite double; else null."""
    t = strip_space(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def tick_time_text(trading_date: Column, date: Column, trading_time: Column) -> Column:
    """Trading date (or Date when that is missing or empty), a space, Trading time.

    Null parts count as empty text, so the result is never null.
    """
    day = F.coalesce(F.when(trading_date != F.lit(""), trading_date), date, F.lit(""))
    return F.concat(day, F.lit(" "), F.coalesce(trading_time, F.lit("")))


def event_time(ts_text: Column) -> Column:
    """Parse tick time text to a timestamp cut to milliseconds; null when unreadable.

    Impossible dates and times (31-02, 25:61) are refused by the parser; text
    without a fraction or with more than six fraction digits by the pattern.
    The session zone is UTC (see ``tickwise.session.configure``).
    """
    parsed = F.try_to_timestamp(ts_text, F.lit(TIME_TEXT_FORMAT))
    return F.when(ts_text.rlike(TIME_TEXT_PATTERN), F.date_trunc("millisecond", parsed))


def arrival_time(iso_text: Column, fallback: Column | None = None) -> Column:
    """An ISO-8601 arrival stamp as a timestamp; unreadable text falls back to
    ``fallback`` (the current time by default)."""
    return F.coalesce(F.try_to_timestamp(iso_text), fallback if fallback is not None else F.current_timestamp())


def window_text(ts: Column) -> Column:
    """A window bound as 'yyyy-MM-dd HH:mm:ss'."""
    return F.date_format(ts, WINDOW_TEXT_FORMAT)


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters stay as they are."""
    return F.translate(c, _ASCII_UPPER, _ASCII_LOWER)


def split_symbol(raw_id: Column) -> tuple[Column, Column]:
    """(root, exchange) of an ID with exactly one dot after stripping space; else nulls."""
    t = strip_space(raw_id)
    parts = F.split(t, r"\.", -1)
    ok = F.size(parts) == 2
    return F.when(ok, F.get(parts, 0)), F.when(ok, F.get(parts, 1))


def shortest_decimal(x: Column) -> Column:
    """A double as the shortest decimal text that reads back to it, always with a
    fractional digit and never with an exponent (12.5, 100.0, 10000000.0).

    Spark prints doubles with Java's shortest round-trip digits, switching to
    scientific notation outside [1e-3, 1e7); those are expanded here.
    """
    s = x.cast("string")
    sci = s.rlike("E")
    mantissa = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)[0-9]\.[0-9]+E-?[0-9]+$", 1)
    digits = F.concat(
        F.regexp_extract(s, r"^-?([0-9])\.[0-9]+E", 1),
        F.regexp_replace(F.regexp_extract(s, r"^-?[0-9]\.([0-9]+)E", 1), "0+$", ""),
    )
    exp = F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int")
    int_len = exp + F.lit(1)
    padded = F.rpad(digits, F.greatest(int_len, F.length(digits)), "0")
    frac = F.substring(padded, int_len + F.lit(1), 400)
    positive = F.concat(
        sign, F.substring(padded, 1, int_len), F.lit("."), F.when(frac == F.lit(""), F.lit("0")).otherwise(frac)
    )
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    expanded = F.when(exp >= 0, positive).otherwise(negative)
    return F.when(sci & (mantissa != F.lit("")), expanded).otherwise(s)

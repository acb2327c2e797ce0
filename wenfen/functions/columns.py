"""Built-in column expressions shared by the jobs (all JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class for Unicode White_Space plus the byte-order mark U+FEFF.
WS_CLASS = r"[\p{IsWhite_Space}\x{FEFF}]"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the text is null or only white space (Unicode, U+3000 and U+FEFF included)."""
    c = col(c)
    return c.isNull() | F.regexp_like(c, F.lit(f"^{WS_CLASS}*$"))


def trim_ws(c) -> Column:
    """Trim Unicode white space on both ends (F.trim removes ASCII spaces only)."""
    return F.regexp_replace(col(c), f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def feed_key(c="feed") -> Column:
    """Feed name trimmed of white space and lower-cased; null stays null."""
    return F.lower(trim_ws(c))


def md5_prefix_int(c="text", digits: int = 8) -> Column:
    """First `digits` hex digits of MD5(UTF-8 text) as an unsigned integer (digits <= 15)."""
    return F.conv(F.substring(F.md5(col(c)), 1, digits), 16, 10).cast("bigint")


def md5_prefix_hex(c="text", digits: int = 16) -> Column:
    """Fixed-width lower-case hex prefix; its string order is the unsigned integer order."""
    return F.substring(F.md5(col(c)), 1, digits)


def held_out(c="text") -> Column:
    return (md5_prefix_int(c, 8) % 5) == 0


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(c)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(c) -> Column:
    """Start of the UTC hour holding the timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(c)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def hours_between(later, earlier) -> Column:
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / MICROS_PER_HOUR

"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and Catalyst can push filters through them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Delivery channels an offer can use, in catalogue order.
CHANNELS = ["web", "email", "mobile", "social"]
# Offer types a catalogue may hold.
OFFER_TYPES = ["bogo", "discount", "informational"]
# Loyalty tiers, lowest first.
TIERS = ["basic", "plus", "elite"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def clean_code(c: str | Column) -> Column:
    """Trim white space and lower-case a free-text code; null stays null."""
    return F.lower(strip(c))


def add_days(ts: str | Column, days: str | Column) -> Column:
    """``ts`` plus a possibly fractional number of 86,400-second days.

    Exact to the microsecond; null when ``days`` is null or out of range.
    """
    secs = F.try_multiply(col(days), F.lit(SECONDS_PER_DAY))
    interval = F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0),
        secs.try_cast("decimal(18,6)"))
    return col(ts) + interval


def hours_between(end: str | Column, start: str | Column) -> Column:
    """Fractional hours from ``start`` to ``end`` (timestamp_ntz values)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return micros / F.lit(3_600_000_000.0)


def week_start(ts: str | Column) -> Column:
    """The Monday (a date) of the Monday-to-Sunday week holding ``ts``."""
    return F.date_sub(F.to_date(col(ts)), F.weekday(col(ts)))


def hour_start(ts: str | Column) -> Column:
    """``ts`` truncated to the hour, as timestamp_ntz (independent of the session time zone)."""
    t = col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def minute_number(ts: str | Column) -> Column:
    """Number of the minute since 1970-01-01."""
    return F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), col(ts)) / 60)


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def hash_bucket(key: str | Column, seed: int | str, modulus: int) -> Column:
    """Seeded hash bucket of a key: first 8 hex digits of md5('<seed>:<key>').

    Read as an unsigned 32-bit integer and reduced modulo ``modulus``.  The
    value depends only on the key, never on partitioning or row order.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col(key).cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.pmod(h, F.lit(modulus))


def sum_nonnull_or_zero(c: str | Column) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col(c)), F.lit(0).cast("bigint"))

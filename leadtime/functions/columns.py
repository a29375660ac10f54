"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c) -> Column:
    """Zone-less text ``YYYY-MM-DD HH:MM:SS`` -> TIMESTAMP_NTZ; NULL and junk give NULL.

    One bad value thus doesn't stop a job over the whole history; ``validate_sources`` reports
    such values and keeps their rows.
    """
    return col_(c).try_cast("timestamp_ntz")


def strict_timestamp(c) -> Column:
    """The parsed time when the text is exactly ``YYYY-MM-DD HH:MM:SS`` and a valid time.

    NULL for anything else, so ``text IS NOT NULL AND strict_timestamp(text) IS NULL``
    flags an unparsable value.
    """
    text = col_(c)
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(shaped, parsed)


def purchase_date(text_col) -> Column:
    """The calendar date written in the first ten characters of a timestamp text."""
    return F.substring(col_(text_col), 1, 10).try_cast("date")


def wall_clock_micros(c) -> Column:
    """Microseconds of a TIMESTAMP_NTZ since 1970-01-01 00:00:00, read off the wall clock.

    Built from the date and the time-of-day fields, so no session time zone (and no
    daylight-saving shift) enters the arithmetic.
    """
    ts = col_(c)
    seconds = F.date_part(F.lit("SECOND"), ts)  # seconds with the microsecond fraction
    return (F.unix_date(ts.cast("date")).cast("bigint") * F.lit(MICROS_PER_DAY)
            + F.hour(ts).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("bigint"))


def elapsed_days(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (floor), as BIGINT.

    23:00 to 01:00 the next day is 0 days; 12:00 to 11:00 the same day is -1.  NULL when
    either side is NULL.
    """
    micros = wall_clock_micros(end) - wall_clock_micros(start)
    day = F.lit(MICROS_PER_DAY)
    # Floor division: subtract the non-negative remainder first, so the quotient is an
    # exact multiple and no rounding happens at day boundaries.
    return ((micros - F.pmod(micros, day)) / day).cast("bigint")


def weekday_name(c) -> Column:
    """Full English weekday name ('Monday' .. 'Sunday')."""
    return F.date_format(col_(c), "EEEE")


def round_half_even(c) -> Column:
    """Round to a whole number with ties to even (2.5 -> 2, 3.5 -> 4), as INT."""
    return F.bround(col_(c), 0).cast("int")


def is_finite(c) -> Column:
    """True for a non-NULL, non-NaN, finite number."""
    x = col_(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def is_missing_cell(c, dtype: str) -> Column:
    """A missing cell: NULL; NaN or +-infinity in floating columns; '' in text columns."""
    x = col_(c)
    if dtype in ("double", "float"):
        return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    if dtype == "string":
        return x.isNull() | (x == F.lit(""))
    return x.isNull()


def date_lit(value) -> Column:
    """A DATE literal from ``'YYYY-MM-DD'`` text or a ``date``."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def day_start_lit(value) -> Column:
    """TIMESTAMP_NTZ literal at 00:00:00 of a ``'YYYY-MM-DD'`` day."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")


def stand_in_prediction(seller_prefix="seller_zip_code_prefix", lat="customer_lat") -> Column:
    """A model-free prediction derived from the features, for dry runs of monitoring.

    round(21 + 0.5 * lat + 0.25 * (prefix mod 5), 6), half away from zero.
    """
    raw = F.lit(21.0) + F.lit(0.5) * col_(lat) + F.lit(0.25) * F.pmod(col_(seller_prefix), F.lit(5))
    return F.round(raw, 6)

"""Row filters of the preparation steps.

Each keeps repeated rows as they are; none deduplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.columns import col_, date_lit, day_start_lit


def date_range_filter(df: DataFrame, column, start=None, end=None, inclusive_end: bool = False) -> DataFrame:
    """Drop rows whose value violates a range; a NULL value is not a violation and stays.

    For a timestamp column the range is [start 00:00:00, end 00:00:00): the end day
    itself is excluded.  ``inclusive_end=True`` gives [start, end] for DATE columns.
    Absent bounds leave that side open.  The predicate reaches the Parquet scan when the
    column is read as typed.
    """
    if start is None and end is None:
        return df
    return df.where(in_date_range(column, start, end, inclusive_end))


def in_date_range(column, start=None, end=None, inclusive_end: bool = False) -> Column:
    """The predicate of ``date_range_filter``: true unless the value violates a bound."""
    c = col_(column)
    keep = F.lit(True)
    if start is not None:
        keep = keep & (c >= (date_lit(start) if inclusive_end else day_start_lit(start)))
    if end is not None:
        keep = keep & (c <= date_lit(end) if inclusive_end else c < day_start_lit(end))
    return c.isNull() | keep


def between_dates(column, start=None, end=None) -> Column:
    """Inclusive DATE range test; an absent bound is open.  NULL dates never match."""
    c = col_(column)
    test = c.isNotNull()
    if start is not None:
        test = test & (c >= date_lit(start))
    if end is not None:
        test = test & (c <= date_lit(end))
    return test


def threshold_trim(df: DataFrame, column: str, threshold) -> DataFrame:
    """Keep rows whose value is <= threshold (a number or a scalar Column); NULL drops out."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return df.where(F.col(column) <= t)


def status_equals(df: DataFrame, column: str = "order_status", status: str = "delivered") -> DataFrame:
    """Exact, case-sensitive status match."""
    return df.where(F.col(column) == F.lit(status))


def first_item_only(df: DataFrame, column: str = "order_item_id", keep_null: bool = False) -> DataFrame:
    """Keep lines numbered 1 (or below); ``keep_null`` also keeps lines without a number."""
    first = F.col(column) <= 1
    return df.where(F.col(column).isNull() | first) if keep_null else df.where(first)

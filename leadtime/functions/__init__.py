"""Column expressions and small generated tables (calendars)."""
from leadtime.functions.columns import (elapsed_days, is_finite, is_missing_cell, parse_timestamp,
                                        purchase_date, round_half_even, stand_in_prediction,
                                        weekday_name)

__all__ = ["elapsed_days", "is_finite", "is_missing_cell", "parse_timestamp",
           "purchase_date", "round_half_even", "stand_in_prediction", "weekday_name"]

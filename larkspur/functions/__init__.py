"""Column expressions and text helpers."""

from larkspur.functions.columns import (
    EVENT_CODES,
    decimal_number,
    event_code,
    is_test_row,
    money_avg,
    money_sum,
    split_bucket,
    text_length,
    threshold_label,
    utc_date,
    utc_hour_start,
)

__all__ = [
    "EVENT_CODES", "decimal_number", "event_code", "is_test_row", "money_avg", "utc_date",
    "utc_hour_start",
    "money_sum", "split_bucket", "text_length", "threshold_label",
]

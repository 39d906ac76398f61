"""Column expressions built from Spark's JVM-side functions."""

from starmart.functions.calendar import (
    format_date,
    format_utc_timestamp,
    is_peak_holiday,
    is_weekend_label,
    parse_utc_timestamp,
    parse_ymd,
    utc_date,
    weekday_name_vn,
)
from starmart.functions.parse import (
    has_ascii_digit,
    is_priced,
    parse_price,
    parse_rating,
    review_count,
    review_label,
    review_lines,
)
from starmart.functions.text import ascii_digits_long, form_encode, name_normal_form, strip_ws

__all__ = [
    "ascii_digits_long",
    "form_encode",
    "format_date",
    "format_utc_timestamp",
    "has_ascii_digit",
    "is_peak_holiday",
    "is_priced",
    "is_weekend_label",
    "name_normal_form",
    "parse_price",
    "parse_rating",
    "parse_utc_timestamp",
    "parse_ymd",
    "review_count",
    "review_label",
    "review_lines",
    "strip_ws",
    "utc_date",
    "weekday_name_vn",
]

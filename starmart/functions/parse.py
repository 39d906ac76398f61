"""Parsers for the scraped price, rating and review texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col, ascii_digits_long, strip_ws
from starmart.schemas import NO_REVIEW, NO_REVIEW_LABEL, SOLD_OUT


def has_ascii_digit(c) -> Column:
    return _col(c).rlike("[0-9]")


def is_priced(c, sold_out: str = SOLD_OUT) -> Column:
    """A price text that is present, not the sold-out text and holds a digit.

    NULL-safe: always true or false, so it can drive filters and counts alike.
    """
    p = _col(c)
    return F.coalesce(p.isNotNull() & (p != F.lit(sold_out)) & has_ascii_digit(p), F.lit(False))


def parse_price(c) -> Column:
    """All ASCII digits joined as a 64-bit integer; NULL on overflow."""
    return ascii_digits_long(c)


def parse_rating(c, default: float | None = 0.0) -> Column:
    """First number of the text, a comma read as the decimal point; ``default`` when none."""
    first = F.regexp_extract(_col(c), r"[0-9]+([.,][0-9]+)?", 0)
    value = F.translate(first, ",", ".").try_cast("double")
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def review_lines(c, missing: str = NO_REVIEW) -> Column:
    """Trim the review text, NULL becoming ``missing``, and split it at line feeds."""
    return F.split(F.coalesce(strip_ws(c), F.lit(missing)), "\n")


def review_label(lines, blank: str = NO_REVIEW_LABEL) -> Column:
    """Trimmed first line of the review; ``blank`` when it is empty."""
    return F.coalesce(F.nullif(strip_ws(F.get(_col(lines), 0)), F.lit("")), F.lit(blank))


def review_count(lines, default: int | None = 0) -> Column:
    """Digits of the trimmed second line; ``default`` when absent, digit-less or overflowing."""
    count = ascii_digits_long(strip_ws(F.get(_col(lines), 1)))
    return count if default is None else F.coalesce(count, F.lit(default).cast("bigint"))

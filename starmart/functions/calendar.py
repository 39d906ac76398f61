"""Date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import _col
from starmart.schemas import PEAK_HOLIDAYS, WEEKDAY_NAMES_VN, WEEKEND_LABELS

_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_YMD_HMS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _or_error(text: Column, parsed: Column, kind: str) -> Column:
    """``parsed``, with an error where it is NULL although ``text`` is not."""
    message = F.concat(F.lit(f"unreadable {kind}: "), text)
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message).cast(kind)).otherwise(parsed)


def parse_ymd(c, strict: bool = False) -> Column:
    """Parse ``yyyy-M-d`` (one- or two-digit month and day); anything else is NULL, or an error with ``strict``."""
    text = _col(c)
    parsed = F.when(text.rlike(_YMD), F.try_to_date(text, "yyyy-M-d"))
    return _or_error(text, parsed, "date") if strict else parsed


def parse_utc_timestamp(c, strict: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; anything else is NULL, or an error with ``strict``."""
    text = _col(c)
    parsed = F.when(text.rlike(_YMD_HMS), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
    return _or_error(text, parsed, "timestamp") if strict else parsed


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def format_date(d) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def format_utc_timestamp(ts, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render an instant as UTC wall-clock text whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), fmt)


def weekday_name_vn(d, names=WEEKDAY_NAMES_VN) -> Column:
    """Vietnamese weekday name of a date (``weekday`` counts Monday as 0)."""
    return F.get(F.array(*[F.lit(n) for n in names]), F.weekday(_col(d)))


def is_weekend_label(label, labels=WEEKEND_LABELS) -> Column:
    """Whether a weekday label names a weekend day; NULL for a NULL label."""
    return _col(label).isin(list(labels))


def is_peak_holiday(d, holidays=PEAK_HOLIDAYS) -> Column:
    return _col(d).isin([F.lit(h) for h in holidays])

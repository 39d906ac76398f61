"""Declared schemas of every table and the literal values the data carries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Sentinel texts written by the collector (Vietnamese, kept exactly).
NO_NAME = "Không rõ"  # title element missing
SOLD_OUT = "Hết phòng"  # price element missing
NO_REVIEW = "Chưa có"  # review element missing, or a NULL review text
NO_REVIEW_LABEL = "Chưa có đánh giá"  # review text present but its first line is blank

# Vietnamese weekday names, Monday first.
WEEKDAY_NAMES_VN = ("Thứ Hai", "Thứ Ba", "Thứ Tư", "Thứ Năm", "Thứ Sáu", "Thứ Bảy", "Chủ Nhật")
# Weekday labels that mark a weekend.
WEEKEND_LABELS = ("Thứ Bảy", "Chủ Nhật")
# Peak-holiday dates of the season.
PEAK_HOLIDAYS = (_dt.date(2025, 12, 24), _dt.date(2025, 12, 25), _dt.date(2025, 12, 31))

# The season the collector searches: 30 one-night check-ins from 1 December 2025.
SEASON_START = _dt.date(2025, 12, 1)
SEASON_DAYS = 30

RAW_COLUMNS = (
    "city",
    "hotel_name",
    "price_vnd",
    "rating",
    "review_text",
    "checkin_date",
    "checkout_date",
    "day_of_week",
    "crawl_time",
)

# One scraped card, all text, plus the collection run that landed it.
RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_COLUMNS] + [T.StructField("batch_id", T.LongType())]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("price_vnd", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_score_text", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("checkin_date", T.DateType()),
        T.StructField("checkout_date", T.DateType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("crawl_time", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

DIM_HOTELS_COLUMNS = (
    "hotel_key",
    "city",
    "hotel_name",
    "latest_rating",
    "latest_review_text",
    "latest_review_count",
)

# Stored hotel dimension: the published columns plus the observation time of the row the
# latest_* attributes come from, so later batches can refresh them without re-reading history.
DIM_HOTELS_SCHEMA = T.StructType(
    [
        T.StructField("hotel_key", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("latest_rating", T.DoubleType()),
        T.StructField("latest_review_text", T.StringType()),
        T.StructField("latest_review_count", T.LongType()),
        T.StructField("latest_crawl_time", T.TimestampType()),
    ]
)

DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.DateType()),
        T.StructField("full_date", T.StringType()),
        T.StructField("day_of_month", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("day_of_week_vn", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_peak_holiday", T.BooleanType()),
    ]
)

FACT_COLUMNS = (
    "hotel_key",
    "checkin_date_key",
    "checkout_date_key",
    "price_vnd",
    "rating",
    "review_score_text",
    "review_count",
    "checkin_date",
    "checkin_day_of_week",
    "checkin_is_weekend",
    "checkin_is_peak_holiday",
    "checkout_date",
    "checkout_is_peak_holiday",
    "crawl_time",
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("hotel_key", T.LongType()),
        T.StructField("checkin_date_key", T.DateType()),
        T.StructField("checkout_date_key", T.DateType()),
        T.StructField("price_vnd", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("review_score_text", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("checkin_date", T.StringType()),
        T.StructField("checkin_day_of_week", T.StringType()),
        T.StructField("checkin_is_weekend", T.BooleanType()),
        T.StructField("checkin_is_peak_holiday", T.BooleanType()),
        T.StructField("checkout_date", T.StringType()),
        T.StructField("checkout_is_peak_holiday", T.BooleanType()),
        T.StructField("crawl_time", T.TimestampType()),
    ]
)

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("checkin_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

SEARCH_CITIES_SCHEMA = T.StructType(
    [T.StructField("city_no", T.LongType()), T.StructField("city", T.StringType())]
)

def with_columns(schema: T.StructType, **columns: T.DataType) -> T.StructType:
    """A copy of ``schema`` with extra nullable columns appended (``StructType.add`` mutates)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t) for n, t in columns.items()])

"""Golden cases for the price, rating and review parsers and the staging filter."""

import pytest

from starmart.operators.staging import stage_rows
from starmart.schemas import RAW_SCHEMA

NBSP = " "

PRICES = [
    ("VND 1.234.567", 1234567),
    (f"VND{NBSP}850.000", 850000),
    ("Hết phòng", "dropped"),
    (None, "dropped"),
    ("", "dropped"),
    ("Liên hệ", "dropped"),
    ("US$45.50", 4550),
    ("VND 1.200.000 VND 950.000", 1200000950000),
    ("-500", 500),
    ("9" * 20, None),
]

RATINGS = [
    ("8,5", 8.5),
    ("Đạt điểm 9,1", 9.1),
    ("7.9", 7.9),
    ("10", 10.0),
    ("8,5\n8,5", 8.5),
    ("8,", 8.0),
    ("1.234,5", 1.234),
    ("", 0.0),
    (None, 0.0),
    ("Mới", 0.0),
]

REVIEWS = [
    ("Tuyệt vời\n1.234 đánh giá", "Tuyệt vời", 1234),
    ("Tốt", "Tốt", 0),
    ("Chưa có", "Chưa có", 0),
    (None, "Chưa có", 0),
    ("", "Chưa có đánh giá", 0),
    ("   ", "Chưa có đánh giá", 0),
    ("Tốt\nchưa rõ", "Tốt", 0),
    ("Tốt\n\n12 đánh giá", "Tốt", 0),
    ("Tốt\n12 đánh giá\n9,0", "Tốt", 12),
    ("\n12 đánh giá", "12 đánh giá", 0),
    ("Tốt\r\n12 đánh giá", "Tốt", 12),
]


def _raw(spark, rows):
    base = ("Huế", "B Hotel", "VND 500.000", "8,0", "Tốt\n10 đánh giá", "2025-12-05", "2025-12-06", "Thứ Bảy", "2025-11-27 08:00:00", 1)
    data = []
    for i, overrides in enumerate(rows):
        r = list(base)
        for k, v in overrides.items():
            r[RAW_SCHEMA.fieldNames().index(k)] = v
        r[-1] = i
        data.append(tuple(r))
    return spark.createDataFrame(data, RAW_SCHEMA)


def test_prices(spark):
    out = {r.batch_id: r.price_vnd for r in stage_rows(_raw(spark, [{"price_vnd": p} for p, _ in PRICES])).collect()}
    for i, (_, want) in enumerate(PRICES):
        if want == "dropped":
            assert i not in out
        else:
            assert out[i] == want


def test_ratings(spark):
    out = {r.batch_id: r.rating for r in stage_rows(_raw(spark, [{"rating": v} for v, _ in RATINGS])).collect()}
    assert [out[i] for i in range(len(RATINGS))] == pytest.approx([w for _, w in RATINGS])


def test_reviews(spark):
    out = {
        r.batch_id: (r.review_score_text, r.review_count)
        for r in stage_rows(_raw(spark, [{"review_text": v} for v, _, _ in REVIEWS])).collect()
    }
    assert [out[i] for i in range(len(REVIEWS))] == [(lab, n) for _, lab, n in REVIEWS]


def test_dates_times_and_names(spark):
    rows = [
        {"checkin_date": "2025-12-5"},
        {"checkin_date": "2025-02-30"},
        {"checkin_date": "05/12/2025"},
        {"crawl_time": "2025-11-27T08:00:00"},
        {"crawl_time": "27/11/2025 08:00"},
        {"hotel_name": " \tB Hotel  "},
    ]
    out = {r.batch_id: r for r in stage_rows(_raw(spark, rows)).collect()}
    assert str(out[0].checkin_date) == "2025-12-05"
    assert out[1].checkin_date is None and out[2].checkin_date is None
    assert out[3].crawl_time is None and out[4].crawl_time is None
    assert out[5].hotel_name == "B Hotel"


@pytest.mark.parametrize("column,text", [("checkin_date", "05/12/2025"), ("checkout_date", "2025-02-30"), ("crawl_time", "2025-11-27T08:00:00"), ("crawl_time", "")])
def test_strict_staging_stops_at_unreadable_dates(spark, column, text):
    good = {"checkin_date": None, "crawl_time": "2025-11-27 08:00:00"}
    assert stage_rows(_raw(spark, [good]), strict_dates=True).collect() == stage_rows(_raw(spark, [good])).collect()
    with pytest.raises(Exception, match="unreadable"):
        stage_rows(_raw(spark, [good, {column: text}]), strict_dates=True).collect()

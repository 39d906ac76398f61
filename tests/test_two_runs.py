"""A two-run load, corrected and literal, pins the five load semantics; replays change nothing."""

from collections import Counter

from pyspark.sql import functions as F

from starmart.config import new_run_dir
from starmart.plans import star
from starmart.schemas import DIM_DATE_SCHEMA, DIM_HOTELS_SCHEMA, RAW_SCHEMA, STAGING_SCHEMA
from starmart.sources.store import SchemaMismatch, TableStore

ROWS = [
    ("Huế", "B Hotel", "VND 500.000", "8,0", "Tốt\n10 đánh giá", "2025-12-05", "2025-12-06", "Thứ Bảy", "2025-11-27 08:00:00", 1),
    ("Huế", "C Hotel", "Hết phòng", "", "Chưa có", "2025-12-05", "2025-12-06", "Thứ Bảy", "2025-11-27 08:00:05", 1),
    ("Huế", "A Hotel", "VND 700.000", "9,0", "Tuyệt vời\n20 đánh giá", "2025-12-04", "2025-12-05", "Thứ Sáu", "2025-11-28 08:00:00", 2),
    ("Huế", "B Hotel", "VND 550.000", "8,4", "Rất tốt\n11 đánh giá", "2025-12-24", "2025-12-25", "Thứ Năm", "2025-11-28 08:00:05", 2),
]


def _store(spark, name):
    return TableStore(spark, new_run_dir(spark, name))


def test_corrected(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    store = _store(spark, "two-runs")
    loader = star.refresh_star(store, raw)
    assert loader.staging().count() == 3
    fact = loader.fact()
    assert fact.count() == 3
    keys = {r.hotel_name: r.hotel_key for r in loader.dim_hotels().collect()}
    assert keys == {"B Hotel": 1, "A Hotel": 2}
    assert store.rows == {star.RAW: 4, star.STAGING: 3, star.DIM_HOTELS: 2, star.DIM_DATE: 5, star.FACT: 3}
    b = [r for r in loader.dim_hotels().collect() if r.hotel_name == "B Hotel"][0]
    assert b.latest_rating == 8.4
    dates = {str(r.date_key): r for r in loader.dim_date().collect()}
    assert len(dates) == 5
    assert dates["2025-12-05"].day_of_week_vn == "Thứ Sáu" and dates["2025-12-05"].is_weekend is False
    assert dates["2025-12-24"].day_of_week_vn == "Thứ Tư" and dates["2025-12-24"].is_peak_holiday is True
    run1 = fact.where(F.col("crawl_time") == F.lit("2025-11-27 08:00:00").cast("timestamp")).collect()
    assert [r.hotel_key for r in run1] == [1]
    # Replaying every batch changes nothing.
    again = star.refresh_star(store, raw)
    assert sorted(map(tuple, again.fact().collect())) == sorted(map(tuple, fact.collect()))


def test_literal(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    store = _store(spark, "two-runs-literal")
    fact = star.refresh_star_literal(store, raw)
    assert store.read_latest(star.STAGING, STAGING_SCHEMA).count() == 4
    assert fact.count() == 5
    hotels = {r.hotel_name: r for r in store.read_latest(star.DIM_HOTELS, DIM_HOTELS_SCHEMA).collect()}
    assert hotels["A Hotel"].hotel_key == 1 and hotels["B Hotel"].hotel_key == 2
    assert hotels["B Hotel"].latest_rating == 8.0
    dates = {str(r.date_key): r for r in store.read_latest(star.DIM_DATE, DIM_DATE_SCHEMA).collect()}
    assert len(dates) == 5
    assert dates["2025-12-05"].day_of_week_vn == "Thứ Bảy" and dates["2025-12-05"].is_weekend is True
    assert dates["2025-12-24"].day_of_week_vn == "Thứ Năm" and dates["2025-12-24"].is_peak_holiday is True
    run1 = fact.where(F.col("crawl_time") == F.lit("2025-11-27 08:00:00").cast("timestamp")).select("hotel_key").collect()
    # Run 1's row kept key 1, which now names A Hotel; run 2 re-appended it twice with key 2.
    assert sorted(r.hotel_key for r in run1) == [1, 2, 2]


def _named(loader):
    """Every fact row with the hotel that its key names."""
    hotels = loader.dim_hotels().select("hotel_key", "city", "hotel_name")
    return Counter(map(tuple, loader.fact().join(hotels, "hotel_key").select("city", "hotel_name", "price_vnd", "crawl_time").collect()))


def _staged(loader):
    return Counter(map(tuple, loader.staging().select("city", "hotel_name", "price_vnd", "crawl_time").collect()))


def _keys(loader):
    return {(r.city, r.hotel_name): r.hotel_key for r in loader.dim_hotels().collect()}


def test_resumes_at_the_first_unfinished_step(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    store = _store(spark, "resume")
    star.land_batches(store, raw.where("batch_id = 1"))
    loader = star.StarLoader(store)
    loader.stage_landed_batches()
    loader.merge_dimensions()  # stop before the fact of batch 1
    loader = star.refresh_star(TableStore(spark, store.root), raw, resume=True)
    once = star.refresh_star(_store(spark, "once"), raw)
    assert store.takes(star.RAW) == {1: 1}
    assert _named(loader) == _named(once) and _keys(loader) == _keys(once)


def test_batches_in_any_order(spark):
    third = ("Huế", "D Hotel", "VND 900.000", "7,0", "Tốt\n5 đánh giá", "2025-12-06", "2025-12-07", "Chủ Nhật", "2025-11-29 08:00:00", 3)
    raw = spark.createDataFrame([*ROWS, third], RAW_SCHEMA)
    store = _store(spark, "late")
    early = _keys(star.refresh_star(store, raw.where("batch_id <> 2")))
    loader = star.refresh_star(store, raw.where("batch_id = 2"))
    keys = _keys(loader)
    assert keys == {**early, ("Huế", "A Hotel"): 3} and len(set(keys.values())) == 3
    assert _named(loader) == _staged(loader) and loader.fact().count() == 4


def test_a_replayed_batch_replaces_itself(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    store = _store(spark, "replay")
    loader = star.refresh_star(store, raw)
    keys, before = _keys(loader), _named(loader)
    more = ("Huế", "E Hotel", "VND 300.000", "6,0", "Ổn\n2 đánh giá", "2025-12-05", "2025-12-06", "Thứ Bảy", "2025-11-27 09:00:00", 1)
    first = [r for r in ROWS if r[-1] == 1]
    loader = star.refresh_star(store, spark.createDataFrame([*first, more], RAW_SCHEMA))
    assert star.read_raw(store).count() == 5
    assert _named(loader) == _staged(loader)
    assert {k[1] for k in _named(loader) - before} == {"E Hotel"} and not before - _named(loader)
    assert _keys(loader) == {**keys, ("Huế", "E Hotel"): 3}
    # The batch comes again without a single price: its rows go, other batches and all keys stay.
    loader = star.refresh_star(store, spark.createDataFrame([first[1]], RAW_SCHEMA))
    assert loader.fact().count() == 2 and _named(loader) == _staged(loader)
    assert _keys(loader) == {**keys, ("Huế", "E Hotel"): 3}


def test_repairs_add_and_correct_batches(spark):
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    store = _store(spark, "repair")
    keys = _keys(star.refresh_star(store, raw.where("batch_id = 2")))
    missed = star.repair_star(TableStore(spark, store.root), raw.where("batch_id = 1"))
    assert _keys(missed) == keys == {("Huế", "A Hotel"): 1, ("Huế", "B Hotel"): 2}
    corrected = spark.createDataFrame([(*ROWS[2][:2], "VND 1", *ROWS[2][3:])], RAW_SCHEMA)  # B Hotel's newer row goes
    star.land_batches(TableStore(spark, store.root), corrected)  # stops before the rest of the repair
    fixed = star.repair_star(TableStore(spark, store.root), corrected)
    assert _named(fixed) == _staged(fixed) and sorted(r.price_vnd for r in fixed.fact().collect()) == [1, 500000]
    assert _keys(fixed) == keys and {r.hotel_name: r.latest_rating for r in fixed.dim_hotels().collect()} == {"A Hotel": 9.0, "B Hotel": 8.0}
    again = TableStore(spark, store.root)
    assert star.changed_batches(again, corrected) == [] and _named(star.repair_star(again, corrected)) == _named(fixed)
    assert again.rows == {} and again.takes(star.RAW) == {1: 1, 2: 2}


def test_refuses_other_schema(spark):
    bad = spark.createDataFrame(ROWS, RAW_SCHEMA).withColumn("rating", F.lit(8.0))
    store = _store(spark, "refuse")
    try:
        star.land_batches(store, bad)
        raise AssertionError("a batch with another schema was stored")
    except SchemaMismatch:
        pass
    assert store.done_parts(star.RAW) == []

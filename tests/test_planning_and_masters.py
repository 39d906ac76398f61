"""Hotel masters, search plans and forecast errors on rows made up for the test, and the laws they keep on whole tables."""

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from starmart.operators import names, search
from starmart.plans import jobs
from starmart.schemas import STAGING_SCHEMA

UTC = dt.timezone.utc


def observation(city, name, price, rating, minute):
    day = dt.date(2025, 12, 5)
    return city, name, price, rating, "Tốt", 10, day, day, None, dt.datetime(2025, 12, 1, 8, minute, tzinfo=UTC), 1


def test_spellings_share_one_master(spark):
    nfd = unicodedata.normalize("NFD", "Đà Lạt")
    rows = [
        observation("Đà Lạt", "Hồ Xanh", 300, 8.0, 1),
        observation("Đà Lạt", "Hồ Xanh", 500, 8.1, 2),
        observation(nfd, "HỒ  XANH", 400, 9.0, 3),
        observation("Đà Lạt", "hồ xanh", None, 7.0, 0),
        observation("Đà Lạt", "Hồ Xanh 2", 100, 5.0, 0),
        observation("Đà Lạt", None, 100, 5.0, 0),
    ]
    stg = spark.createDataFrame(rows, STAGING_SCHEMA)
    got = {tuple(r) for r in names.hotel_master(stg, names.master_hotels(stg)).collect()}
    assert got == {
        ("Đà Lạt", "Hồ Xanh", 3, 4, 9.0, "Tốt", 10, 400),
        ("Đà Lạt", "Hồ Xanh 2", 1, 1, 5.0, "Tốt", 10, 100),
    }


def test_observations_are_summed_up_before_they_are_joined(spark, monkeypatch):
    rows = [observation("A", "Big", 100 + i % 3, 8.0, i % 60) for i in range(300)] + [observation("A", "BIG", 900, 9.0, 59)]
    stg = spark.createDataFrame(rows, STAGING_SCHEMA)
    masters, joined, plain = names.master_hotels(stg), [], type(stg).join

    def join(left, right, *how):
        if right is masters:
            joined.append(left.count())
        return plain(left, right, *how)

    monkeypatch.setattr(type(stg), "join", join)
    got = names.hotel_master(stg, masters).collect()
    assert joined == [2, 4]
    assert [(r.hotel_name, r.spellings, r.observations, r.latest_rating, r.median_price) for r in got] == [("Big", 2, 301, 9.0, 101)]


def test_masters_keep_every_observation(spark, odd_dir):
    total = jobs.hotel_master(spark, odd_dir).agg(F.sum("observations")).first()[0]
    assert total == jobs.staged(spark, odd_dir).where("city is not null and hotel_name is not null").count()


def test_next_searches_start_with_the_unseen(spark):
    grid = search.search_grid(spark.createDataFrame([(0, "A"), (1, "B")], "city_no long, city string"))
    now = dt.datetime(2025, 12, 29, 12, tzinfo=UTC)
    seen = [
        ("A", dt.date(2025, 12, 29), now - dt.timedelta(hours=2)),
        ("A", dt.date(2025, 12, 29), now),  # not before now
        ("B", dt.date(2025, 12, 29), now - dt.timedelta(hours=3)),
        ("B", dt.date(2025, 12, 30), None),
    ]
    seen = spark.createDataFrame(seen, "city string, checkin_date date, seen_at timestamp")
    plan = search.plan_next_searches(grid, seen, now, 3).orderBy("plan_no").collect()
    assert [(r.plan_no, r.city, r.checkin_date.day) for r in plan] == [(1, "A", 30), (2, "B", 30), (3, "B", 29)]


def test_search_plan_has_urls(spark, sf_small):
    plan = jobs.plan_next_searches(spark, sf_small).collect()
    assert sorted(r.plan_no for r in plan) == list(range(1, 101))
    assert all(r.checkin_date.isoformat() in r.url and r.checkin_date >= dt.date(2025, 12, 14) for r in plan)


def test_every_priced_card_reaches_the_fact(spark, sf_small):
    fact = jobs.pages_to_star(spark, sf_small)
    cards = jobs.cards_to_raw_records(spark, sf_small).where("price_vnd rlike '[0-9]'")
    both = fact.join(cards.select("page_id", "card_no", "city", F.trim("hotel_name").alias("name")), ["page_id", "card_no"])
    pairs = both.select("hotel_key", "city", "name").distinct()
    assert fact.count() == cards.count() == both.count() > 0
    assert pairs.count() == pairs.select("hotel_key").distinct().count() == pairs.select("city", "name").distinct().count()

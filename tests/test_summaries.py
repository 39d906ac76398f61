"""Running city summaries against exact totals, and what a new load reads."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart.config import new_run_dir
from starmart.plans import jobs, star
from starmart.sources.inputs import read_input
from starmart.sources.store import TableStore


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_totals_are_within_their_errors(spark, request, folder):
    base = request.getfixturevalue(folder)
    batches = sorted(r[0] for r in read_input(spark, base, "raw_listings").select("batch_id").distinct().collect())
    rows = defaultdict(list)
    for r in jobs.staged(spark, base).select("batch_id", "city", "hotel_name", "price_vnd").collect():
        rows[r.city].append(r)
    got = {(r.batch_id, r.city): r for r in jobs.city_summary_by_load(spark, base).collect()}
    for city, every in rows.items():
        for b in batches:
            past = [r for r in every if r.batch_id <= b]
            if not past:
                assert (b, city) not in got
                continue
            r = got.pop((b, city))
            hotels = len({p.hotel_name for p in past} - {None})
            prices = sorted(p.price_vnd for p in past if p.price_vnd is not None)
            assert r.observations == len(past)
            assert abs(r.hotels - hotels) <= (10 if hotels < 200 else 0.05 * hotels)
            if prices:
                at = [i + 1 for i, p in enumerate(prices) if p == r.median_price]
                assert min(abs(i - len(prices) / 2) for i in at) <= 0.01 * len(prices) + 1
            else:
                assert r.median_price is None
    assert not got


def test_a_new_load_reads_its_own_rows_only(spark, sf_small):
    raw = read_input(spark, sf_small, "raw_listings")
    last = raw.agg(F.max("batch_id")).first()[0]
    root = new_run_dir(spark, "summaries")
    older = jobs.city_summary_by_load(spark, sf_small, root).count()
    store = TableStore(spark, root)
    star.land_batches(store, raw.where(F.col("batch_id") == last))  # the same batch once more
    loader = star.StarLoader(store)
    loader.stage_landed_batches()
    assert loader.summarize_cities().count() == older
    assert store.rows[star.CITY_SUMMARY] == jobs.staged(spark, sf_small).where(F.col("batch_id") == last).select("city").distinct().count()

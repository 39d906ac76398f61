"""Models meet their held-out quality bars and score exactly the held-out rows."""

import pandas as pd
from pyspark.sql import functions as F
from starmart.plans import jobs
from starmart.schemas import RAW_SCHEMA


def test_predict_price_quality(spark, sf_mid):
    pred = jobs.predict_price(spark, sf_mid)
    usable = jobs.staged(spark, sf_mid).where(
        "city IS NOT NULL AND hotel_name IS NOT NULL AND checkin_date IS NOT NULL AND price_vnd IS NOT NULL AND crawl_time IS NOT NULL"
    )
    held = usable.where(F.pmod(F.unix_seconds("crawl_time"), F.lit(60)) % 5 == 0)
    assert pred.count() == held.count()
    assert pred.where("predicted_price IS NULL OR predicted_price <= 0").count() == 0
    judged = pred.where(F.col("price_vnd").between(100_000, 100_000_000))
    ape = judged.select((F.abs(F.col("predicted_price") - F.col("price_vnd")) / F.col("price_vnd")).alias("a")).toPandas().a
    assert len(ape) >= 500
    assert ape.median() <= 0.25


def test_predict_sold_out_quality(spark, sf_mid):
    scored = jobs.predict_sold_out(spark, sf_mid).select("price_vnd", "p_sold_out").toPandas()
    assert scored.p_sold_out.between(0, 1).all()
    y = (scored.price_vnd == "Hết phòng").astype(int)
    ranks = pd.Series(scored.p_sold_out.values).rank().values
    pos, neg = int(y.sum()), int(len(y) - y.sum())
    assert len(y) >= 2000 and pos >= 100
    auc = (ranks[y.values == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.6


def test_sold_out_rows_are_scored_by_plain_expressions(spark, sf_small):
    plan = jobs.predict_sold_out(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert "p_sold_out" in plan and "UDF" not in plan


def test_kmeans_one_row_per_hotel(spark, sf_small):
    prof = jobs.kmeans_price_profiles(spark, sf_small)
    rows = prof.collect()
    assert len({(r.city, r.hotel_name) for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(6))

"""The request sampler is uniform within its stated bounds and reproducible for a seed."""

from pyspark.sql import functions as F

from starmart.plans import jobs


def test_sample_requests_uniform_and_consistent(spark, sf_small):
    draws = jobs.sample_requests(spark, sf_small)
    grid = jobs.search_grid(spark, sf_small)
    assert draws.count() == 450_000
    assert draws.select("draw_no").distinct().count() == 450_000
    per_search = draws.groupBy("city_no", "checkin_date").count()
    lo, hi, n = per_search.agg(F.min("count"), F.max("count"), F.count(F.lit(1))).first()
    assert n == grid.count() and 850 <= lo and hi <= 1150
    lo, hi = draws.groupBy("city").count().agg(F.min("count"), F.max("count")).first()
    assert 28_000 <= lo and hi <= 32_000
    joined = draws.join(grid, ["city_no", "city", "checkin_date", "checkout_date"], "left_anti")
    assert joined.count() == 0
    again = jobs.sample_requests(spark, sf_small).where(F.col("draw_no") < 1000).orderBy("draw_no").collect()
    first = draws.where(F.col("draw_no") < 1000).orderBy("draw_no").collect()
    assert again == first

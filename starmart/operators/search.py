"""The collector's search space: city and check-in grid, result URLs and random draws."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import form_encode, format_date, weekday_name_vn
from starmart.operators.relational import broadcast_if_small
from starmart.schemas import SEASON_DAYS, SEASON_START

# Fixed query parameters of every search: two adults, one room, Vietnamese pages, prices in VND.
SEARCH_PARAMS = "group_adults=2&no_rooms=1&lang=vi&selected_currency=VND"


def search_grid(cities: DataFrame, start: _dt.date = SEASON_START, days: int = SEASON_DAYS) -> DataFrame:
    """Every (city, check-in) the collector can search, with checkout and checkout weekday.

    Dates come from ``explode(sequence(...))`` on each city row: no join at all.
    """
    end = start + _dt.timedelta(days=days - 1)
    d = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("checkin_date")
    grid = cities.select("city_no", "city", d)
    out = F.date_add("checkin_date", 1)
    return grid.select(
        "city_no", "city", "checkin_date", out.alias("checkout_date"), weekday_name_vn(out).alias("day_of_week")
    )


def search_urls(grid: DataFrame, base_url: str) -> DataFrame:
    """The result-page URL of every search, the city form-encoded."""
    url = F.concat(
        F.lit(base_url),
        F.lit("?ss="),
        form_encode("city"),
        F.lit("&checkin="),
        format_date("checkin_date"),
        F.lit("&checkout="),
        format_date(F.date_add("checkin_date", 1)),
        F.lit("&" + SEARCH_PARAMS),
    )
    return grid.select("city_no", "checkin_date", url.alias("url"))


def sample_requests(grid: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` searches drawn uniformly with replacement from ``grid``, reproducible for ``seed``.

    Draw i picks grid row ``pmod(xxhash64(seed, i), size)``: a pure function of the draw, so a
    lost task redraws identically. The grid is numbered once (it has one row per search) and
    broadcast after a size check.
    """
    numbered = grid.withColumn(
        "_gi", F.row_number().over(Window.orderBy("city_no", "checkin_date")).cast("bigint") - 1
    )
    size = numbered.count()
    draws = grid.sparkSession.range(n).withColumnRenamed("id", "draw_no")
    draws = draws.withColumn("_gi", F.pmod(F.xxhash64(F.lit(seed), F.col("draw_no")), F.lit(size)))
    picked = draws.join(broadcast_if_small(numbered), "_gi")
    return picked.select("draw_no", "city_no", "city", "checkin_date", "checkout_date")


def plan_next_searches(grid: DataFrame, seen: DataFrame, now: _dt.datetime, n: int) -> DataFrame:
    """The ``n`` upcoming searches of ``grid`` never seen before ``now``, or seen longest ago.

    ``seen`` holds observations as (city, checkin_date, seen_at). Ties go to the earlier check-in,
    then to the smaller city number.
    """
    last = seen.where(F.col("seen_at") < F.lit(now)).groupBy("city", "checkin_date").agg(F.max("seen_at").alias("last_seen"))
    upcoming = grid.where(F.col("checkin_date") >= F.lit(now.date())).select("city_no", "city", "checkin_date")
    order = [F.asc_nulls_first("last_seen"), F.asc("checkin_date"), F.asc("city_no")]
    first = upcoming.join(last, ["city", "checkin_date"], "left").orderBy(*order).limit(n)
    return first.withColumn("plan_no", F.row_number().over(Window.orderBy(*order)).cast("bigint"))

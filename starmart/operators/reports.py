"""Reports over staging rows and the star schema: prices, hotels, batches.

Every report is a grouping with map-side partial aggregation (so a hotel or city holding a
large share of the rows never lands whole in one task), followed where needed by a window over
the already-aggregated, much smaller result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpointed
from starmart.functions import is_peak_holiday, parse_ymd, strip_ws, utc_date
from starmart.operators.aggregates import join_on_keys, lower_median
from starmart.operators.sequential import largest_group, scan_in_order
from starmart.operators.staging import usable_rows
from starmart.schemas import SEASON_DAYS, SEASON_START, SOLD_OUT

HOTEL = ("city", "hotel_name")
STAY = ("city", "hotel_name", "checkin_date")


def _named(df: DataFrame) -> DataFrame:
    return df.where(F.col("city").isNotNull() & F.col("hotel_name").isNotNull())


def _count() -> F.Column:
    return F.count(F.lit(1))


def _mean_exact(col: str) -> F.Column:
    """Mean of a 64-bit column summed exactly as a decimal, then divided as a double."""
    return (F.sum(F.col(col).cast("decimal(38,0)")) / F.count(col)).cast("double")


# ------------------------------------------------------------------------- per batch


def new_hotels_per_batch(stg: DataFrame) -> DataFrame:
    """Each hotel with the first batch that brought a staging row of it."""
    return stg.groupBy(*HOTEL).agg(F.min("batch_id").alias("batch_id"))


def batch_counts(raw: DataFrame) -> DataFrame:
    """Per landed batch: raw rows, priced rows, distinct hotels among them and rows reaching the fact."""
    from starmart.functions import is_priced

    priced = is_priced("price_vnd")
    to_fact = (
        priced
        & F.col("city").isNotNull()
        & F.col("hotel_name").isNotNull()
        & parse_ymd("checkin_date").isNotNull()
        & parse_ymd("checkout_date").isNotNull()
    )
    hotel = F.when(priced, F.struct(F.col("city"), strip_ws("hotel_name").alias("n")))
    return raw.groupBy("batch_id").agg(
        _count().alias("raw_rows"),
        F.count_if(priced).alias("priced_rows"),
        F.count_distinct(hotel).alias("hotels"),
        F.count_if(to_fact).alias("fact_rows"),
    )


def reconcile_staging_fact(stg: DataFrame, fact_with_batch: DataFrame) -> DataFrame:
    """Per batch: staging rows, fact rows built from them, and why the others miss the fact.

    ``fact_with_batch`` is the fact carrying its staging row's ``batch_id``. The counts obey
    staging_rows = fact_rows + no_hotel + no_date.
    """
    no_hotel = F.col("city").isNull() | F.col("hotel_name").isNull()
    no_date = ~no_hotel & (F.col("checkin_date").isNull() | F.col("checkout_date").isNull())
    staged = stg.groupBy("batch_id").agg(
        _count().alias("staging_rows"), F.count_if(no_hotel).alias("no_hotel"), F.count_if(no_date).alias("no_date")
    )
    facts = fact_with_batch.groupBy("batch_id").agg(_count().alias("fact_rows"))
    out = staged.join(facts, "batch_id", "left")
    return out.select(
        "batch_id", "staging_rows", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"), "no_hotel", "no_date"
    )


# ------------------------------------------------------------------------- per hotel


def review_count_growth(stg: DataFrame) -> DataFrame:
    """Per hotel with two or more counted rows: review count at its first and last observation."""
    rows = _named(stg).where(F.col("crawl_time").isNotNull() & (F.col("review_count") > 0))
    agg = rows.groupBy(*HOTEL).agg(
        _count().alias("_n"),
        F.min(F.struct("crawl_time", "review_count")).alias("_first"),
        F.max(F.struct("crawl_time", "review_count")).alias("_last"),
    )
    return agg.where(F.col("_n") >= 2).select(
        *HOTEL,
        F.col("_first.crawl_time").alias("first_seen"),
        F.col("_last.crawl_time").alias("last_seen"),
        F.col("_first.review_count").alias("first_count"),
        F.col("_last.review_count").alias("last_count"),
        (F.col("_last.review_count") - F.col("_first.review_count")).alias("growth"),
    )


def hotel_observation_span(stg: DataFrame) -> DataFrame:
    """Per hotel: observations, first and last time, distinct check-ins and batches, price range."""
    return _named(stg).groupBy(*HOTEL).agg(
        _count().alias("observations"),
        F.min("crawl_time").alias("first_seen"),
        F.max("crawl_time").alias("last_seen"),
        F.count_distinct("checkin_date").alias("checkin_dates"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("price_vnd").alias("min_price"),
        F.max("price_vnd").alias("max_price"),
    )


def hotel_rating_history(stg: DataFrame) -> DataFrame:
    """Versioned rating history per hotel: one row per run of consecutive equal ratings.

    Rows are ordered by crawl time, then rating, review count and label. Exact repeats are
    collapsed first (with their count), which leaves the order and the runs unchanged. The
    ordered scans split a hotel too large for one task across several (``scan_in_order``).
    """
    order = ["crawl_time", "rating", "review_count", "review_score_text"]
    rows = (
        _named(stg)
        .where(F.col("crawl_time").isNotNull())
        .groupBy(*HOTEL, *order)
        .agg(_count().alias("_rows"))
        .transform(checkpointed)  # measured, then scanned twice
    )
    big = largest_group(rows, HOTEL)
    marked = scan_in_order(rows, HOTEL, order, lag=["rating"], largest=big).withColumn(
        "_change", F.when(F.col("prev_rating").isNull() | (F.col("prev_rating") != F.col("rating")), 1).otherwise(0)
    )
    numbered = scan_in_order(marked.drop("prev_rating"), HOTEL, order, running_sum=["_change"], largest=big)
    versions = numbered.groupBy(*HOTEL, F.col("cum__change").cast("bigint").alias("version_no")).agg(
        F.min_by("rating", "crawl_time").alias("rating"),
        F.min("crawl_time").alias("valid_from"),
        F.sum("_rows").cast("bigint").alias("rows"),
    )
    nxt = versions.select(
        *HOTEL, (F.col("version_no") - 1).alias("version_no"), F.col("valid_from").alias("valid_to")
    )
    keys = [*HOTEL, "version_no"]
    out = join_on_keys(versions, nxt, keys, "left")
    return out.select(
        *HOTEL, "version_no", "rating", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "rows"
    )


def hot_hotels(stg: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most observed hotels with their share of all named observations."""
    counts = _named(stg).groupBy(*HOTEL).agg(_count().alias("observations")).transform(checkpointed)
    total = counts.agg(F.sum("observations")).first()[0] or 0
    ranked = counts.orderBy(F.desc("observations"), "city", "hotel_name").limit(top)
    w = Window.orderBy(F.desc("observations"), "city", "hotel_name")
    return ranked.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        *HOTEL,
        "observations",
        (F.col("observations") / F.lit(float(total) if total else None)).alias("share"),
    )


def city_price_rank(stg: DataFrame) -> DataFrame:
    """Hotels ranked within their city by lower-median price (dense rank, 1 is cheapest)."""
    priced = _named(stg).where(F.col("price_vnd").isNotNull())
    med = lower_median(priced, HOTEL, "price_vnd", "median_price")
    # Dense rank = position among the city's distinct medians, as a running count over them.
    levels = med.select("city", "median_price").distinct().withColumn("_one", F.lit(1))
    levels = scan_in_order(levels, ["city"], ["median_price"], running_sum=["_one"])
    levels = levels.select("city", "median_price", F.col("cum__one").cast("bigint").alias("price_rank"))
    return med.join(levels, ["city", "median_price"]).select(*HOTEL, "median_price", "price_rank")


def usual_prices(stg: DataFrame, min_rows: int = 5) -> DataFrame:
    """``hotel_median``, the lower-median price, of hotels with at least ``min_rows`` priced observations."""
    priced = _named(stg).where(F.col("price_vnd").isNotNull())
    med = lower_median(priced, HOTEL, "price_vnd", "hotel_median")
    sizes = priced.groupBy(*HOTEL).agg(_count().alias("_n"))
    usual = med.join(sizes, list(HOTEL)).where((F.col("_n") >= min_rows) & (F.col("hotel_median") > 0))
    return usual.select(*HOTEL, "hotel_median")


def is_far_off(factor: float = 10.0) -> F.Column:
    """True for a ``price_vnd`` more than ``factor`` times above or below ``hotel_median``."""
    p, m = F.col("price_vnd").cast("double"), F.col("hotel_median").cast("double")
    return (p > m * factor) | (p * factor < m)


def price_outliers(stg: DataFrame) -> DataFrame:
    """Observations more than ten times above or below their hotel's lower-median price."""
    out = _named(stg).join(usual_prices(stg), list(HOTEL)).where(is_far_off())
    ratio = F.col("price_vnd").cast("double") / F.col("hotel_median").cast("double")
    return out.select(*HOTEL, "checkin_date", "crawl_time", "batch_id", "price_vnd", "hotel_median", ratio.alias("ratio"))


def rating_histogram(hotels: DataFrame) -> DataFrame:
    """Hotels per city and whole-point bin of their latest rating."""
    b = F.floor("latest_rating").cast("bigint").alias("bin")
    return hotels.groupBy("city", b).agg(_count().alias("hotels"))


# ------------------------------------------------------------------------- prices


def latest_price_per_stay(stg: DataFrame) -> DataFrame:
    """Per stay: the latest observed price (ties: the smallest), its time and the observation count."""
    rows = usable_rows(stg)
    agg = rows.groupBy(*STAY).agg(
        F.max(F.struct(F.col("crawl_time"), (-F.col("price_vnd")).alias("neg"))).alias("_m"),
        _count().alias("observations"),
    )
    return agg.select(
        *STAY, (-F.col("_m.neg")).alias("price_vnd"), F.col("_m.crawl_time").alias("crawl_time"), "observations"
    )


def price_change_events(stg: DataFrame) -> DataFrame:
    """Every change of a stay's observed price, in (crawl time, price) order, with the relative change.

    Identical (stay, time, price) observations are collapsed first: they never change the price
    and do not move any other row's predecessor. The ordered scan splits a stay too large for
    one task across several.
    """
    rows = usable_rows(stg).select(*STAY, "crawl_time", "price_vnd").distinct().transform(checkpointed)
    with_prev = scan_in_order(rows, STAY, ["crawl_time", "price_vnd"], lag=["price_vnd"]).withColumnRenamed(
        "prev_price_vnd", "prev_price"
    )
    out = with_prev.where(F.col("prev_price").isNotNull() & (F.col("prev_price") != F.col("price_vnd")))
    pct = F.when(
        F.col("prev_price") != 0,
        F.lit(100.0) * (F.col("price_vnd") - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double"),
    )
    return out.select(*STAY, "crawl_time", "prev_price", "price_vnd", pct.alias("change_pct"))


def city_date_price_stats(stg: DataFrame) -> DataFrame:
    """Per city and check-in: observations, distinct hotels, min, max, mean and lower-median price."""
    rows = stg.where(F.col("price_vnd").isNotNull() & F.col("checkin_date").isNotNull())
    keys = ["city", "checkin_date"]
    stats = rows.groupBy(*keys).agg(
        _count().alias("observations"),
        F.count_distinct("hotel_name").alias("hotels"),
        F.min("price_vnd").alias("min_price"),
        F.max("price_vnd").alias("max_price"),
        _mean_exact("price_vnd").alias("avg_price"),
    )
    med = lower_median(rows, keys, "price_vnd", "median_price")
    return join_on_keys(stats, med, keys)


def _premium(stg: DataFrame, flag: F.Column, yes: str, no: str) -> DataFrame:
    """Compares the staging rows that reach the fact: those with a hotel and both dates."""
    facts = _named(stg).where(F.col("checkin_date").isNotNull() & F.col("checkout_date").isNotNull())
    is_yes = F.col("price_vnd").isNotNull() & flag
    is_no = F.col("price_vnd").isNotNull() & ~flag
    agg = facts.groupBy("city").agg(
        F.count_if(is_yes).alias(f"{yes}_rows"),
        F.count_if(is_no).alias(f"{no}_rows"),
        F.avg(F.when(is_yes, F.col("price_vnd"))).alias(f"{yes}_avg"),
        F.avg(F.when(is_no, F.col("price_vnd"))).alias(f"{no}_avg"),
    )
    return agg.withColumn("premium_pct", F.lit(100.0) * (F.col(f"{yes}_avg") / F.col(f"{no}_avg") - F.lit(1.0)))


def weekend_premium(stg: DataFrame) -> DataFrame:
    """Per city: mean fact price of weekend versus weekday check-ins, and the premium in percent."""
    return _premium(stg, F.weekday("checkin_date") >= 5, "weekend", "weekday")


def holiday_premium(stg: DataFrame) -> DataFrame:
    """Per city: mean fact price of peak-holiday versus other check-ins, and the premium in percent."""
    return _premium(stg, is_peak_holiday(F.col("checkin_date")), "holiday", "other")


def lead_time_price_curve(stg: DataFrame) -> DataFrame:
    """Per city and lead time in days (check-in minus observation date): rows and mean price."""
    rows = usable_rows(stg)
    lead = F.datediff("checkin_date", utc_date("crawl_time")).cast("bigint").alias("lead_days")
    return rows.groupBy("city", lead).agg(_count().alias("rows"), F.avg("price_vnd").alias("avg_price"))


def daily_price_index(stg: DataFrame) -> DataFrame:
    """Per city and observation date: rows, mean price, and the mean relative to the city's first day."""
    rows = usable_rows(stg)
    daily = rows.groupBy("city", utc_date("crawl_time").alias("crawl_date")).agg(
        _count().alias("rows"), F.avg("price_vnd").alias("avg_price")
    )
    first = F.first("avg_price").over(Window.partitionBy("city").orderBy("crawl_date"))
    return daily.withColumn("price_index", F.lit(100.0) * F.col("avg_price") / first)


def rolling_price_average(stg: DataFrame, days: int = 7) -> DataFrame:
    """Per city and observation date: rows and mean price over the trailing ``days`` calendar days."""
    rows = usable_rows(stg)
    daily = rows.groupBy("city", utc_date("crawl_time").alias("crawl_date")).agg(
        _count().alias("_n"), F.sum(F.col("price_vnd").cast("decimal(38,0)")).alias("_s")
    )
    w = Window.partitionBy("city").orderBy(F.unix_date("crawl_date")).rangeBetween(-(days - 1), 0)
    n = F.sum("_n").over(w)
    return daily.select(
        "city", "crawl_date", n.cast("bigint").alias("rows_7d"), (F.sum("_s").over(w) / n).cast("double").alias("avg_7d")
    )


def cheapest_hotels_per_city_date(latest: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` cheapest hotels of each city and check-in by their latest price."""
    w = Window.partitionBy("city", "checkin_date").orderBy("price_vnd", "hotel_name")
    ranked = latest.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= top).select("city", "checkin_date", "rank", "hotel_name", "price_vnd")


def hotel_price_calendar(latest: DataFrame, start: _dt.date = SEASON_START, days: int = SEASON_DAYS) -> DataFrame:
    """One row per hotel, one column per season check-in day holding its latest price."""
    end = start + _dt.timedelta(days=days - 1)
    rows = latest.where(F.col("checkin_date").between(F.lit(start), F.lit(end)))
    rows = rows.withColumn("_day", F.datediff("checkin_date", F.lit(start)) + 1)
    wide = rows.groupBy(*HOTEL).pivot("_day", list(range(1, days + 1))).agg(F.max("price_vnd"))
    return wide.select(*HOTEL, *[F.col(str(d)).alias(f"d{d:02d}") for d in range(1, days + 1)])


def rating_price_correlation(stg: DataFrame) -> DataFrame:
    """Per city: Pearson correlation of a card's rating and price over rated, priced rows."""
    rows = stg.where(F.col("city").isNotNull() & F.col("price_vnd").isNotNull() & (F.col("rating") > 0))
    p = F.col("price_vnd").cast("double")
    agg = rows.groupBy("city").agg(
        _count().alias("n"),
        F.covar_pop("rating", p).alias("_cov"),
        F.stddev_pop("rating").alias("_sr"),
        F.stddev_pop(p).alias("_sp"),
    )
    ok = (F.col("n") >= 2) & (F.col("_sr") > 0) & (F.col("_sp") > 0)
    corr = F.try_divide(F.col("_cov"), F.col("_sr") * F.col("_sp"))
    return agg.select("city", "n", F.when(ok, corr).alias("corr"))


def sold_out_rate(raw: DataFrame) -> DataFrame:
    """Per city and valid check-in date: raw rows, sold-out rows and their share."""
    d = parse_ymd("checkin_date")
    rows = raw.where(d.isNotNull()).withColumn("checkin_date", d)
    agg = rows.groupBy("city", "checkin_date").agg(
        _count().alias("rows"), F.count_if(F.col("price_vnd") == F.lit(SOLD_OUT)).alias("sold_out")
    )
    return agg.withColumn("sold_out_share", F.col("sold_out") / F.col("rows"))


def stay_availability_calendar(raw: DataFrame) -> DataFrame:
    """Per hotel stay: how often it was observed, how often sold out, and the share.

    Counts every raw row with a city, a name and a readable check-in date; other texts without a
    price don't count as sold out.
    """
    rows = _named(raw).select(
        "city", strip_ws("hotel_name").alias("hotel_name"), parse_ymd("checkin_date").alias("checkin_date"), "price_vnd"
    )
    stays = rows.where(F.col("checkin_date").isNotNull()).groupBy(*STAY).agg(
        _count().alias("observations"), F.count_if(F.col("price_vnd") == F.lit(SOLD_OUT)).alias("sold_out")
    )
    return stays.withColumn("sold_out_share", F.col("sold_out") / F.col("observations"))


def stay_price_volatility(stg: DataFrame) -> DataFrame:
    """Per stay: observations, distinct prices, price range and the range relative to the minimum.

    Stays whose price moves a lot between observations point at dynamic pricing or at parsing
    trouble; one grouping, combined map-side.
    """
    rows = usable_rows(stg)
    agg = rows.groupBy(*STAY).agg(
        _count().alias("observations"),
        F.count_distinct("price_vnd").alias("distinct_prices"),
        F.min("price_vnd").alias("min_price"),
        F.max("price_vnd").alias("max_price"),
    )
    spread = F.when(
        F.col("min_price") > 0,
        F.lit(100.0) * (F.col("max_price") - F.col("min_price")).cast("double") / F.col("min_price").cast("double"),
    )
    return agg.withColumn("spread_pct", spread)


def city_supply_daily(stg: DataFrame) -> DataFrame:
    """Per city and observation day: distinct hotels seen, observations and distinct check-ins.

    Separates changes in what the site lists (supply) from changes in price.
    """
    rows = usable_rows(stg)
    return rows.groupBy("city", utc_date("crawl_time").alias("crawl_date")).agg(
        F.count_distinct("hotel_name").alias("hotels"),
        _count().alias("observations"),
        F.count_distinct("checkin_date").alias("checkin_dates"),
    )

"""Are advertised discounts real? Struck-out prices against what was asked for the same stay before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import parse_utc_timestamp, parse_ymd, strip_ws
from starmart.operators.reports import STAY
from starmart.schemas import NO_NAME

_AMOUNT = r"VND[\s\p{Z}]*([0-9][0-9.]*)"


def price_amounts(text: str) -> Column:
    """Every amount in a price text, in order; NULL for one beyond 64 bits."""
    digits = F.regexp_extract_all(text, F.lit(_AMOUNT), 1)
    return F.transform(digits, lambda d: F.replace(d, F.lit("."), F.lit("")).try_cast("bigint"))


def check_discounts(listings: DataFrame) -> DataFrame:
    """One row per observation with a struck-out ``old_price`` above its price.

    ``earlier`` counts the observations of the same stay with a smaller crawl time, ``highest_before`` is the
    highest price among them, and ``overstated`` says whether the old price exceeds it (NULL without any).
    Observations are ``listings`` (raw texts) with a name, a date, a time and one or two readable amounts.
    The order of arrival doesn't matter.
    """
    amounts = price_amounts("price_vnd")
    seen = listings.select(
        "city",
        strip_ws("hotel_name").alias("hotel_name"),
        parse_ymd("checkin_date").alias("checkin_date"),
        parse_utc_timestamp("crawl_time").alias("crawl_time"),
        amounts.alias("amounts"),
    ).where(
        ~F.col("hotel_name").isin(NO_NAME, "")
        & F.col("checkin_date").isNotNull()
        & F.col("crawl_time").isNotNull()
        & F.size("amounts").between(1, 2)
        & ~F.exists("amounts", F.isnull)
    )
    priced = seen.select(*STAY, "crawl_time", F.when(F.size("amounts") == 2, F.col("amounts")[0]).alias("old_price"), F.element_at("amounts", -1).alias("price"))
    # One row per stay and second: even the most watched stay has no more of them than the season has seconds.
    seconds = priced.groupBy(*STAY, "crawl_time").agg(F.count(F.lit(1)).alias("n"), F.max("price").alias("most"))
    before = Window.partitionBy(*STAY).orderBy("crawl_time").rowsBetween(Window.unboundedPreceding, -1)
    history = seconds.select(
        *STAY, "crawl_time", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.max("most").over(before).alias("highest_before")
    )
    return priced.where("old_price > price").join(history, [*STAY, "crawl_time"]).select(
        *STAY, "crawl_time", "old_price", "price", "earlier", "highest_before", (F.col("old_price") > F.col("highest_before")).alias("overstated")
    )

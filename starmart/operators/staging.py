"""Raw scraped rows to typed staging rows.

One narrow stage: scan, filter, project. Nothing here shuffles, so staging scales with the
number of scan tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    is_priced,
    parse_price,
    parse_rating,
    parse_utc_timestamp,
    parse_ymd,
    review_count,
    review_label,
    review_lines,
    strip_ws,
)
from starmart.schemas import SOLD_OUT


def filter_priced(df: DataFrame, col: str = "price_vnd", sold_out: str = SOLD_OUT) -> DataFrame:
    """Keep rows whose price text is present, not the sold-out text, and holds an ASCII digit.

    Written as a plain conjunction so the not-NULL and not-equal parts reach the Parquet scan.
    """
    p = F.col(col)
    return df.where(p.isNotNull() & (p != F.lit(sold_out)) & p.rlike("[0-9]"))


def stage_rows(raw: DataFrame, strict_dates: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """Typed, priced observations from raw rows (every repeat kept).

    Price: all digits joined (NULL on overflow). Rating: first number, comma as decimal point,
    0.0 when none. Review: first line as label, digits of the second line as count. Dates
    ``yyyy-M-d`` and crawl time ``yyyy-MM-dd HH:mm:ss`` (UTC); malformed values become NULL,
    or stop the job with ``strict_dates``. Columns named in ``carry`` come along unchanged.
    """
    lines = review_lines("review_text")
    return filter_priced(raw).select(
        F.col("city"),
        strip_ws("hotel_name").alias("hotel_name"),
        parse_price("price_vnd").alias("price_vnd"),
        parse_rating("rating").alias("rating"),
        review_label(lines).alias("review_score_text"),
        review_count(lines).alias("review_count"),
        parse_ymd("checkin_date", strict_dates).alias("checkin_date"),
        parse_ymd("checkout_date", strict_dates).alias("checkout_date"),
        F.col("day_of_week"),
        parse_utc_timestamp("crawl_time", strict_dates).alias("crawl_time"),
        F.col("batch_id").cast("bigint").alias("batch_id"),
        *carry,
    )


def usable_rows(stg: DataFrame) -> DataFrame:
    """Staging rows with every field a price report needs: city, name, check-in, price, time."""
    return stg.where(
        F.col("city").isNotNull()
        & F.col("hotel_name").isNotNull()
        & F.col("checkin_date").isNotNull()
        & F.col("price_vnd").isNotNull()
        & F.col("crawl_time").isNotNull()
    )


def strict_batches(raw: DataFrame) -> DataFrame:
    """Per batch: whether every date and time of its priced rows can be read, and how many can't.

    Missing values are allowed; a text that staging would turn into NULL refuses the whole batch.
    """
    def unreadable(col: str, parsed: Column) -> Column:
        return F.count_if(is_priced("price_vnd") & F.col(col).isNotNull() & parsed.isNull())

    counts = raw.groupBy(F.col("batch_id").cast("bigint").alias("batch_id")).agg(
        unreadable("checkin_date", parse_ymd("checkin_date")).alias("bad_checkin"),
        unreadable("checkout_date", parse_ymd("checkout_date")).alias("bad_checkout"),
        unreadable("crawl_time", parse_utc_timestamp("crawl_time")).alias("bad_crawl_time"),
    )
    return counts.withColumn("accepted", F.col("bad_checkin") + F.col("bad_checkout") + F.col("bad_crawl_time") == 0)

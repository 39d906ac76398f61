"""Data-quality reports over raw rows: rule violations, defect profiles, copies, late rows, text shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpointed
from starmart.functions import (
    ascii_digits_long,
    has_ascii_digit,
    is_priced,
    parse_utc_timestamp,
    parse_ymd,
    review_lines,
    strip_ws,
    weekday_name_vn,
)
from starmart.operators.relational import broadcast_if_small
from starmart.schemas import RAW_SCHEMA, SOLD_OUT

RAW_FIELDS = tuple(RAW_SCHEMA.fieldNames())


def _count() -> F.Column:
    return F.count(F.lit(1))


def rule_violations(raw: DataFrame) -> F.Column:
    """Sorted codes of the format rules a raw row breaks (an empty array when clean)."""
    priced = is_priced("price_vnd")
    cin, cout = parse_ymd("checkin_date"), parse_ymd("checkout_date")
    dow = F.col("day_of_week")
    rules = [
        ("bad_checkin_date", cin.isNull()),
        ("bad_checkout_date", cout.isNull()),
        ("bad_crawl_time", parse_utc_timestamp("crawl_time").isNull()),
        ("bad_day_of_week", dow.isNull() | (cout.isNotNull() & (dow != weekday_name_vn(cout)))),
        ("checkout_not_next_day", cin.isNotNull() & cout.isNotNull() & (cout != F.date_add(cin, 1))),
        ("no_hotel_name", F.col("hotel_name").isNull()),
        ("price_overflow", priced & ascii_digits_long("price_vnd").isNull()),
        ("unpriced", ~priced),
    ]
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in rules])
    return F.array_sort(F.array_compact(codes))


def validate_raw_listings(raw: DataFrame) -> DataFrame:
    """Every raw row breaking at least one rule, with the codes of the rules it breaks."""
    checked = raw.select(*RAW_FIELDS, rule_violations(raw).alias("reasons"))
    return checked.where(F.size("reasons") > 0)


def raw_quality_profile(raw: DataFrame) -> DataFrame:
    """Per batch, counts of each kind of defect in the raw price, rating, review, date and time texts."""
    p = F.col("price_vnd")
    priced = is_priced(p)
    not_sold_out = p.isNotNull() & (p != F.lit(SOLD_OUT))
    lines = review_lines("review_text")
    rating_default = F.col("rating").isNull() | ~has_ascii_digit("rating")
    review_default = ascii_digits_long(strip_ws(F.get(lines, 1))).isNull()

    def n(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return raw.groupBy("batch_id").agg(
        _count().alias("rows"),
        n(p == F.lit(SOLD_OUT)).alias("sold_out"),
        n(p.isNull()).alias("price_null"),
        n(not_sold_out & ~has_ascii_digit(p)).alias("price_no_digit"),
        n(not_sold_out & has_ascii_digit(p) & ascii_digits_long(p).isNull()).alias("price_overflow"),
        n(priced & rating_default).alias("rating_default"),
        n(priced & review_default).alias("review_default"),
        n(parse_ymd("checkin_date").isNull()).alias("bad_checkin"),
        n(parse_utc_timestamp("crawl_time").isNull()).alias("bad_crawl_time"),
    )


def duplicate_raw_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows identical in all ten columns (NULL equal to NULL) with two or more copies.

    Only rows whose hash occurs more than once are compared as a whole, so a task that reads millions of
    different rows holds their hashes, not their texts.
    """
    hashed = raw.select(F.xxhash64(*RAW_FIELDS).alias("_hash"), *RAW_FIELDS)
    repeated = hashed.groupBy("_hash").agg(_count().alias("_n")).where("_n >= 2").select("_hash").transform(checkpointed)
    rows = hashed.join(broadcast_if_small(repeated), "_hash", "left_semi")
    return rows.groupBy("_hash", *RAW_FIELDS).agg(_count().alias("copies")).where(F.col("copies") >= 2).drop("_hash")


def late_rows(raw: DataFrame) -> DataFrame:
    """Raw rows observed before the newest observation landed by any earlier batch.

    The newest time per batch is one row per batch; a running maximum over earlier batches gives
    each batch's watermark; that table (one row per batch) is joined back, and adaptive
    execution broadcasts it from its measured size.
    """
    rows = raw.withColumn("crawl_ts", parse_utc_timestamp("crawl_time")).where(F.col("crawl_ts").isNotNull())
    per_batch = raw.groupBy("batch_id").agg(F.max(parse_utc_timestamp("crawl_time")).alias("_max"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_id", F.max("_max").over(earlier).alias("watermark"))
    joined = rows.join(marks, "batch_id")
    late = joined.where(F.col("crawl_ts") < F.col("watermark"))
    secs = (F.unix_seconds("watermark") - F.unix_seconds("crawl_ts")).cast("bigint")
    return late.select(*RAW_FIELDS, "crawl_ts", "watermark", secs.alias("late_seconds"))


def price_text_shapes(raw: DataFrame) -> DataFrame:
    """Distinct price texts with every ASCII digit masked as '9', and how many raw rows have each."""
    shape = F.translate("price_vnd", "0123456789", "9999999999").alias("shape")
    return raw.groupBy(shape).agg(_count().alias("rows"))

"""Hotel and date dimensions: build, merge batch by batch, and the legacy-parity variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpointed
from starmart.functions import format_date, is_peak_holiday, is_weekend_label, weekday_name_vn
from starmart.operators.relational import (
    assign_consecutive_keys,
    latest_per_key,
    new_members,
    null_safe_on,
    union_distinct,
)
from starmart.schemas import DIM_HOTELS_COLUMNS, PEAK_HOLIDAYS

HOTEL_KEY = ("city", "hotel_name")
# Order that picks a hotel's latest row: newest crawl time (NULL oldest); equal times are broken
# by the greater rating, review count and review label.
LATEST_ORDER = ("crawl_time", "rating", "review_count", "review_score_text")


def latest_hotel_rows(stg: DataFrame) -> DataFrame:
    """Per hotel, its latest staging row's order fields (city, hotel_name, crawl_time, rating, ...)."""
    return latest_per_key(stg, HOTEL_KEY, LATEST_ORDER, ())


def _as_dim_attributes(latest: DataFrame, *more: str) -> DataFrame:
    return latest.select(
        "city",
        "hotel_name",
        F.col("rating").alias("latest_rating"),
        F.col("review_score_text").alias("latest_review_text"),
        F.col("review_count").alias("latest_review_count"),
        F.col("crawl_time").alias("latest_crawl_time"),
        *more,
    )


def hotel_attributes(stg: DataFrame) -> DataFrame:
    """One row per (city, hotel_name) with its latest rating and review, without a key."""
    return _as_dim_attributes(latest_hotel_rows(stg))


def build_dim_hotels(stg: DataFrame) -> DataFrame:
    """One keyed row per (city, hotel_name) with its latest rating and review.

    Keys run 1..N in (city, hotel_name) code-point order, NULLs first. The stored row also keeps
    ``latest_crawl_time``, the time of the row its attributes come from.
    """
    return assign_consecutive_keys(hotel_attributes(stg), HOTEL_KEY, "hotel_key", start=1)


def publish_dim_hotels(dim: DataFrame) -> DataFrame:
    """The published hotel dimension columns."""
    return dim.select(*DIM_HOTELS_COLUMNS)


def merge_dim_hotels(dim: DataFrame, stg: DataFrame, max_key: int | None = None, restate: bool = False) -> tuple[DataFrame, int]:
    """Fold the staging rows of any number of loads into the stored hotel dimension, in one pass.

    Known hotels keep their key and take the latest of the new rows when it is later by the
    latest order. New hotels get keys from the largest key plus one, ordered by their first
    ``load_id``, city and hotel_name, which are the keys that merging load after load would give
    them. NULL city or name matches NULL. Merging the same rows twice gives the same dimension.
    With ``restate`` (``stg`` then holds every load) known hotels take the latest of these rows
    even if it is older: the row that the dimension remembers may have been replaced.

    The rows are reduced to one per hotel and checkpointed before anything is joined, so the
    joins carry no skew and staging is read once. ``max_key`` is the dimension's largest key when
    the caller recorded it (otherwise it is computed); the new largest key is returned with the
    merged dimension.
    """
    attrs = ("latest_rating", "latest_review_text", "latest_review_count", "latest_crawl_time")
    latest = stg.groupBy(*HOTEL_KEY).agg(
        F.min("load_id").alias("_first_load"), F.max(F.struct(*[F.col(c) for c in LATEST_ORDER])).alias("_m")
    )
    cand = checkpointed(_as_dim_attributes(latest.select(*HOTEL_KEY, "_m.*", "_first_load"), "_first_load"))
    old, new = dim.alias("d"), cand.alias("c")

    def order(side: str):
        return F.struct(*[F.col(f"{side}.{c}") for c in ("latest_crawl_time", "latest_rating", "latest_review_count", "latest_review_text")])

    takes_new = F.col("c._first_load").isNotNull() & (F.lit(restate) | (order("c") > order("d")))
    refreshed = old.join(new, null_safe_on(old, new, HOTEL_KEY), "left").select(
        F.col("d.hotel_key").alias("hotel_key"),
        F.col("d.city").alias("city"),
        F.col("d.hotel_name").alias("hotel_name"),
        *[F.when(takes_new, F.col(f"c.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in attrs],
    )
    fresh = new_members(cand, dim, HOTEL_KEY, null_safe=True)
    if max_key is None:
        max_key = dim.agg(F.max("hotel_key")).first()[0] or 0
    n_fresh = fresh.count()
    keyed = assign_consecutive_keys(fresh, ("_first_load", *HOTEL_KEY), "hotel_key", start=int(max_key) + 1, rows=n_fresh)
    return refreshed.unionByName(keyed.drop("_first_load")), int(max_key) + n_fresh


def merge_dim_hotels_literal(dim: DataFrame, candidates: DataFrame) -> DataFrame:
    """The legacy warehouse scripts' hotel merge, kept for parity checks.

    Candidates already present under plain equality are dropped (so a NULL city or name is added
    again every time), existing rows keep their old attributes, and every row is renumbered
    1..N in (city, hotel_name) order.
    """
    cols = ["city", "hotel_name", "latest_rating", "latest_review_text", "latest_review_count", "latest_crawl_time"]
    added = new_members(candidates.select(*cols), dim, HOTEL_KEY, null_safe=False)
    combined = dim.select(*cols).unionByName(added)
    return assign_consecutive_keys(combined, HOTEL_KEY, "hotel_key", start=1)


# ---------------------------------------------------------------------------------- dates


def stacked_dates(stg: DataFrame) -> DataFrame:
    """Check-in and checkout dates of every row in one column, carrying the raw weekday label.

    One scan of staging instead of one per role.
    """
    pair = F.explode(
        F.array(
            F.struct(F.col("checkin_date").alias("date_key"), F.col("day_of_week").alias("label")),
            F.struct(F.col("checkout_date").alias("date_key"), F.col("day_of_week").alias("label")),
        )
    )
    return stg.select(pair.alias("p")).select("p.date_key", "p.label")


def date_attributes(dates: DataFrame, label_col: str | None = None, holidays=PEAK_HOLIDAYS) -> DataFrame:
    """Calendar attributes of each ``date_key``.

    The weekday name comes from the date itself, or from ``label_col`` when given (the raw
    label, for parity with the legacy scripts).
    """
    d = F.col("date_key")
    name = weekday_name_vn(d) if label_col is None else F.col(label_col)
    return dates.select(
        d.alias("date_key"),
        format_date(d).alias("full_date"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.month(d).cast("bigint").alias("month"),
        F.year(d).cast("bigint").alias("year"),
        name.alias("day_of_week_vn"),
        is_weekend_label(name).alias("is_weekend"),
        is_peak_holiday(d, holidays).alias("is_peak_holiday"),
    )


def build_dim_date(stg: DataFrame, holidays=PEAK_HOLIDAYS) -> DataFrame:
    """One row per distinct staging check-in or checkout date (a NULL date forming one row)."""
    dates = stacked_dates(stg).select("date_key").distinct()
    return date_attributes(dates, None, holidays)


def merge_dim_date(dim: DataFrame, new: DataFrame) -> DataFrame:
    """Add only dates not yet present (NULL matching NULL); existing rows never change."""
    return dim.unionByName(new_members(new, dim, ["date_key"], null_safe=True))


def build_dim_date_literal(stg: DataFrame, holidays=PEAK_HOLIDAYS) -> DataFrame:
    """The legacy date dimension: each date takes the smallest raw label paired with it.

    The raw label names the checkout's weekday, so a date seen only as a check-in carries the
    next day's name. Distinct pairs are taken first so the string minimum aggregates few rows.
    """
    labels = stacked_dates(stg).distinct().groupBy("date_key").agg(F.min("label").alias("label"))
    return date_attributes(labels, "label", holidays)


def merge_dim_date_literal(old: DataFrame, new: DataFrame) -> DataFrame:
    """The legacy date merge: a whole-row distinct union, which can keep one date twice."""
    return union_distinct(old, new)


def dim_date_literal_history(stg: DataFrame, holidays=PEAK_HOLIDAYS) -> DataFrame:
    """Every row the legacy run-by-run date dimension ever holds, in one pass.

    Run k labels a date with the smallest label among batches up to k. Per (date, batch) minima
    come first, leaving one row per date and batch; a running minimum over batches then gives
    each run's label, and the distinct labels are the rows a whole-row union keeps.
    """
    pairs = stg.select(
        "batch_id",
        F.explode(
            F.array(
                F.struct(F.col("checkin_date").alias("date_key"), F.col("day_of_week").alias("label")),
                F.struct(F.col("checkout_date").alias("date_key"), F.col("day_of_week").alias("label")),
            )
        ).alias("p"),
    ).select("batch_id", "p.date_key", "p.label")
    mins = pairs.distinct().groupBy("date_key", "batch_id").agg(F.min("label").alias("label"))
    running = mins.select(
        "date_key",
        F.min("label").over(Window.partitionBy("date_key").orderBy("batch_id")).alias("label"),
    ).distinct()
    return date_attributes(running, "label", holidays)

"""What batch after batch leaves behind, in one pass: legacy hotel merge, dimension change log, stay upserts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dimensions import HOTEL_KEY, LATEST_ORDER, _as_dim_attributes
from starmart.operators.relational import assign_consecutive_keys, null_safe_on
from starmart.operators.reports import STAY
from starmart.operators.staging import usable_rows


def _running_latest(stg: DataFrame) -> DataFrame:
    """Per hotel and batch that saw it: ``latest``, its latest row over this and all earlier batches.

    Rows are combined to one per hotel and batch before the shuffle, so the window sorts a hotel's
    batches, never its observations.
    """
    best = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER])).alias("latest")
    w = Window.partitionBy(*HOTEL_KEY).orderBy("batch_id")
    return stg.groupBy(*HOTEL_KEY, "batch_id").agg(best).withColumn("latest", F.max("latest").over(w))


def merged_hotels_literal(stg: DataFrame, batches: DataFrame) -> DataFrame:
    """The hotel dimension that the legacy warehouse scripts end with, for parity checks.

    They add candidates by plain equality and never refresh what is there: a named hotel keeps the
    latest row of the first batch that saw it. A hotel without a city or name never matches, so
    each batch from its first one on adds it again with its latest row so far. All rows are
    numbered 1..N in (city, hotel_name) order. ``batches`` holds every ``batch_id`` once.
    """
    w = Window.partitionBy(*HOTEL_KEY).orderBy("batch_id")
    numbered = assign_consecutive_keys(batches, ["batch_id"], "_no")
    seen = _running_latest(stg).join(numbered, "batch_id")
    until = F.coalesce(F.lead("_no").over(w) - 1, F.lit(batches.count()))
    spans = seen.select(*HOTEL_KEY, "latest.*", "_no", until.alias("_until"), F.row_number().over(w).alias("_nth"))
    unnamed = F.col("city").isNull() | F.col("hotel_name").isNull()
    repeats = F.when(unnamed, F.sequence("_no", "_until")).otherwise(F.array("_no"))
    added = spans.where(unnamed | (F.col("_nth") == 1)).withColumn("_run", F.explode(repeats))
    return assign_consecutive_keys(_as_dim_attributes(added), HOTEL_KEY, "hotel_key")


def dimension_changes(stg: DataFrame, dim: DataFrame) -> DataFrame:
    """Per batch: the hotels known before it whose latest rating or review it changed.

    ``dim`` gives the hotels their keys.
    """
    w = Window.partitionBy(*HOTEL_KEY).orderBy("batch_id")
    steps = _running_latest(stg).withColumn("before", F.lag("latest").over(w)).where(F.col("before").isNotNull())
    attrs = {"rating": "rating", "review_text": "review_score_text", "review_count": "review_count"}
    same = [F.col(f"before.{c}").eqNullSafe(F.col(f"latest.{c}")) for c in attrs.values()]
    changed = steps.where(~reduce(and_, same))
    values = [F.col(f"{side}.{c}").alias(f"{name}_{a}") for a, c in attrs.items() for side, name in (("before", "old"), ("latest", "new"))]
    keys = dim.select("hotel_key", *HOTEL_KEY)
    return changed.join(keys, null_safe_on(changed, keys, HOTEL_KEY)).select("batch_id", "hotel_key", changed["city"], changed["hotel_name"], *values)


def best_stay_rows(stg_batch: DataFrame) -> DataFrame:
    """Per stay, the batch's latest usable observation (greatest time, then smallest price)."""
    rows = usable_rows(stg_batch)
    agg = rows.groupBy(*STAY).agg(F.max(F.struct(F.col("crawl_time"), (-F.col("price_vnd")).alias("neg"))).alias("_m"))
    return agg.select(*STAY, (-F.col("_m.neg")).alias("price_vnd"), F.col("_m.crawl_time").alias("crawl_time"))


def upsert_latest_stays(stored: DataFrame, stg_batch: DataFrame) -> DataFrame:
    """Merge a batch into the latest-price-per-stay table.

    An incoming stay is inserted, or replaces the stored row only when it is later (greater
    time, or equal time with a smaller price). Stay keys are never NULL here, so a plain
    full outer join on them is exact; both sides hold one row per stay.
    """
    new = best_stay_rows(stg_batch).alias("n")
    old = stored.alias("o")
    j = old.join(new, list(STAY), "full_outer")
    o_key = F.struct(F.col("o.crawl_time"), -F.col("o.price_vnd"))
    n_key = F.struct(F.col("n.crawl_time"), -F.col("n.price_vnd"))
    take_new = F.col("o.crawl_time").isNull() | (F.col("n.crawl_time").isNotNull() & (n_key > o_key))
    return j.select(
        *STAY,
        F.when(take_new, F.col("n.price_vnd")).otherwise(F.col("o.price_vnd")).alias("price_vnd"),
        F.when(take_new, F.col("n.crawl_time")).otherwise(F.col("o.crawl_time")).alias("crawl_time"),
    )


def _latest_stay_schema():
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField("city", T.StringType()),
            T.StructField("hotel_name", T.StringType()),
            T.StructField("checkin_date", T.DateType()),
            T.StructField("price_vnd", T.LongType()),
            T.StructField("crawl_time", T.TimestampType()),
        ]
    )


LATEST_STAY_SCHEMA = _latest_stay_schema()

"""Mergeable summaries per load: totals over all history without reading old loads again.

A load is summed up once, from its own rows: an exact row count, a HyperLogLog sketch of its hotels and a
KLL sketch of its prices. Sketches of several loads merge into what one pass over all their rows would have
given, within the same error, so totals up to any load need only the stored summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOTEL_BITS = 14  # 16,384 registers: about 0.7% standard error
PRICE_ITEMS = 1_000  # prices kept per level: ranks are off by less than 0.5% of the rows, 99 times in 100

CITY_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("observations", T.LongType()),
        T.StructField("hotels", T.BinaryType()),
        T.StructField("prices", T.BinaryType()),
    ]
)


def city_summaries(stg: DataFrame) -> DataFrame:
    """One mergeable summary per ``load_id`` and ``city`` of staging rows; combined in each task before the shuffle."""
    return stg.groupBy("load_id", "city").agg(
        F.count(F.lit(1)).alias("observations"),
        F.hll_sketch_agg("hotel_name", HOTEL_BITS).alias("hotels"),
        F.kll_sketch_agg_bigint("price_vnd", PRICE_ITEMS).alias("prices"),
    )


def running_city_summary(summaries: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Per load and city the totals of this and all smaller loads: ``batch_id``, ``city``, ``observations``, ``hotels``, ``median_price``.

    ``loads`` lists all loads; one that brought nothing for a city repeats the totals before it. Cities show
    up with their first row. ``median_price`` is a price that occurs, NULL where no row has one.
    """
    loads_so_far = Window.partitionBy("city").orderBy("load_id").rowsBetween(Window.unboundedPreceding, 0)
    until = F.lead("load_id").over(Window.partitionBy("city").orderBy("load_id"))
    prices = F.kll_merge_agg_bigint("prices", PRICE_ITEMS).over(loads_so_far)
    totals = summaries.select(
        "city",
        "load_id",
        until.alias("until"),
        F.sum("observations").over(loads_so_far).alias("observations"),
        F.hll_sketch_estimate(F.hll_union_agg("hotels").over(loads_so_far)).alias("hotels"),
        prices.alias("prices"),
    )
    priced = F.kll_sketch_get_n_bigint("prices") > 0
    covered = F.filter(F.lit(sorted(loads)).cast("array<bigint>"), lambda b: (b >= F.col("load_id")) & (F.col("until").isNull() | (b < F.col("until"))))
    return totals.select(
        F.explode(covered).alias("batch_id"),
        "city",
        "observations",
        "hotels",
        F.when(priced, F.kll_sketch_get_quantile_bigint("prices", F.lit(0.5))).alias("median_price"),
    )

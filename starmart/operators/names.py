"""Hotel-name matching: spelling variants and near-identical name clusters within a city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpointed
from starmart.functions import name_normal_form
from starmart.functions.text import nfc
from starmart.operators.aggregates import lower_median
from starmart.operators.dimensions import LATEST_ORDER
from starmart.operators.graph import connected_components


def _names(stg: DataFrame) -> DataFrame:
    named = stg.where(F.col("city").isNotNull() & F.col("hotel_name").isNotNull())
    counts = named.groupBy("city", "hotel_name").agg(F.count(F.lit(1)).alias("observations"))
    # The normal form is computed once per distinct name, not per observation.
    return counts.withColumn("norm_name", name_normal_form("hotel_name"))


def hotel_name_variants(stg: DataFrame) -> DataFrame:
    """Raw names that share their (city, normal form) with another raw name.

    Normal form: NFC, lower case, every white-space run as one space, trimmed.
    """
    names = _names(stg)
    spellings = F.count(F.lit(1)).over(Window.partitionBy("city", "norm_name"))
    return names.withColumn("_k", spellings).where(F.col("_k") >= 2).select(
        "city", "norm_name", "hotel_name", "observations"
    )


def one_edit_edges(names: DataFrame) -> DataFrame:
    """Edges ``u``, ``v`` linking names whose normal forms are equal or one edit apart, within a city.

    ``names`` holds ``node``, ``city`` and ``norm_name``. Exact keys, no pairwise comparison:

    * same length, differing in at most position i: both give (i, norm without position i);
    * one insertion or deletion: the shorter's whole norm equals the longer's norm without
      some position.

    Each shortened form is kept as a 128-bit digest, so a name costs 32 bytes per character, not
    a copy of itself. Every name of a group is linked to the group's smallest node: one edge per
    member, never all pairs, and the components are those of the full one-edit graph.
    """
    without = F.concat(F.expr("substring(norm_name, 1, i - 1)"), F.expr("substring(norm_name, i + 1)"))
    shorter = (
        names.where(F.length("norm_name") > 0)
        .select("node", "city", "norm_name", F.explode(F.sequence(F.lit(1), F.length("norm_name"))).alias("i"))
        .select("node", "i", F.unhex(F.md5(F.concat_ws("\0", "city", without))).alias("k"))
        .transform(checkpointed)
    )
    whole = names.select("node", F.unhex(F.md5(F.concat_ws("\0", "city", "norm_name"))).alias("k"))
    least = F.min("node").alias("v")
    substituted = shorter.join(shorter.groupBy("i", "k").agg(least), ["i", "k"])
    shortened = shorter.unionByName(whole.withColumn("i", F.lit(0))).join(whole.groupBy("k").agg(least), "k")
    edges = substituted.select(F.col("node").alias("u"), "v").unionByName(shortened.select(F.col("node").alias("u"), "v"))
    return edges.where("u != v")


def hotel_name_components(stg: DataFrame) -> DataFrame:
    """Per (city, raw name): its one-edit cluster (smallest raw name in it) and the cluster size."""
    node = F.concat("city", F.lit("\0"), "hotel_name").alias("node")
    names = _names(stg).select(node, "city", "hotel_name", "norm_name").transform(checkpointed)
    linked = names.join(connected_components(one_edit_edges(names)), "node", "left")
    first = F.coalesce(F.expr("substring(component, length(city) + 2)"), "hotel_name")
    comps = linked.select("city", "hotel_name", first.alias("component"))
    sizes = comps.groupBy("city", "component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, ["city", "component"]).select("city", "hotel_name", "component", "size")


def master_hotels(stg: DataFrame) -> DataFrame:
    """Every recorded ``city`` and ``hotel_name`` with its ``master_city`` and ``master_name``.

    Spellings belong together when city and name agree but for case, Unicode form and white space
    (for the city: Unicode form only). The most frequent spelling names the hotel.
    """
    names = _names(stg).withColumn("master_city", nfc("city")).transform(checkpointed)
    uses = names.groupBy("master_city", "norm_name", "hotel_name").agg(F.sum("observations").alias("n"))
    named = uses.groupBy("master_city", "norm_name").agg(F.min(F.struct(-F.col("n"), "hotel_name")).alias("_most"))
    named = named.select("master_city", "norm_name", F.col("_most.hotel_name").alias("master_name"))
    return names.join(named, ["master_city", "norm_name"]).select("city", "hotel_name", "master_city", "master_name")


def hotel_master(stg: DataFrame, masters: DataFrame) -> DataFrame:
    """One record per master hotel over all its spellings: observations, latest rating and review, median price.

    Observations are summed up per recorded spelling before these are joined to their master hotels, so a
    hotel that holds a large share of all observations never has them gathered in one task.
    """
    keys, spelling = ["master_city", "master_name"], ["city", "hotel_name"]
    summed = stg.groupBy(*spelling).agg(F.count(F.lit(1)).alias("observations"), F.max(F.struct(*LATEST_ORDER)).alias("_last"))
    sums = summed.join(masters, spelling).groupBy(*keys).agg(F.sum("observations").alias("observations"), F.max("_last").alias("_last"))
    asked = stg.where("price_vnd IS NOT NULL").groupBy(*spelling, "price_vnd").agg(F.count(F.lit(1)).alias("rows"))
    spellings = masters.groupBy(*keys).agg(F.count_distinct("hotel_name").alias("spellings"))
    prices = lower_median(asked.join(masters, spelling), keys, "price_vnd", "median_price", "rows")
    return sums.join(spellings, keys).join(prices, keys, "left").select(
        F.col("master_city").alias("city"),
        F.col("master_name").alias("hotel_name"),
        "spellings",
        "observations",
        F.col("_last.rating").alias("latest_rating"),
        F.col("_last.review_score_text").alias("latest_review_text"),
        F.col("_last.review_count").alias("latest_review_count"),
        "median_price",
    )

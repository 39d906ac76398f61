"""Mixing sources to target weights: how often each document is taken so that its source reaches its target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.tables import documents, row_key, small_side, stored

WEIGHTS = (5, 2, 1)  # given to sources in their order, again and again
TOTAL = 1.5  # size of the mix, in sizes of the input
REPEATS = 2.0  # most times that a source may be repeated
SEEDS = 32  # draws that a source chooses from


def word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, total: float = TOTAL, repeats: float = REPEATS) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``.

    The whole mix is shared by weight. No source gets more than ``repeats`` times its size; what it
    can't take goes to the others by weight. With sources in ascending order of size per weight,
    that comes to one water level: the highest that any source would see if all before it were full.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(order - 1, F.lit(len(weights))) + 1)
    shared = sizes.withColumn("weight", turn).withColumn("full", F.col("source_size") * repeats)
    every = Window.partitionBy()
    before = Window.orderBy(F.col("full") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = total * F.sum("source_size").over(every) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = F.max("level").over(every)
    return (
        shared.withColumn("level", left / open_weight)
        .withColumn("target", F.least("full", F.col("weight") * level))
        .select("source", "source_size", "target")
    )


def _drawn(rate: Column, seed: Column) -> Column:
    """1 if a number drawn from a hash of the seed and the row's ``key`` lies below the rate's fraction."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, "key"), 11) / F.lit(float(1 << 53))
    return F.when(draw < rate - F.floor(rate), 1).otherwise(0)


def copies_of_documents(docs: DataFrame, seeds: int = SEEDS, **shares) -> DataFrame:
    """``doc`` (a struct with all columns of ``docs``), ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes it.

    A source's rate is its target over its size. Each document is taken as often as the rate's
    whole part says, and once more if a number drawn from a hash of a seed and the document lies
    below the rest, so reruns agree. A few very long documents can carry such a draw far from its
    mean; each source therefore uses the one of several seeds whose draw comes nearest its target.
    Null texts have size 0, and a null source is a source like any other. Rows that are equal are
    drawn alike. Only the table of sources, one row each, passes through single tasks.
    """
    sized = stored(docs.select(row_key().alias("key"), "source", word_count().alias("size")))
    targets = stored(source_targets(sized, **shares).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))))
    named = small_side(targets.withColumnRenamed("source", "_source"))
    taken = [F.sum(F.col("size") * _drawn(F.col("rate"), F.lit(k))).alias(f"_{k}") for k in range(seeds)]
    drawn = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).groupBy("_source").agg(F.first("target").alias("target"), F.first("source_size").alias("source_size"), F.first("rate").alias("rate"), *taken)
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    best = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - wanted), F.lit(k).alias("seed")) for k in range(seeds)]))
    chosen = stored(drawn.select("_source", "source_size", "target", "rate", best["seed"].alias("seed")))
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("key"), word_count().alias("size"))
    joined = rows.join(small_side(chosen), F.col("doc.source").eqNullSafe(F.col("_source")), "left")
    copies = F.floor("rate") + _drawn(F.col("rate"), F.col("seed"))
    return joined.select("doc", "size", "source_size", "target", copies.cast("long").alias("copies"))


def mix_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with the same columns, whatever their names."""
    taken = copies_of_documents(docs, **shares).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its size in words, its source's size and target, and the words that the mix takes."""
    docs = documents(spark, base_dir).select("doc_id", "text", "source")
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return copies_of_documents(docs).select("doc.doc_id", "size", "source_size", "target", taken)

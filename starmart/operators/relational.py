"""Generic relational building blocks: latest row per key, gap-free keys, anti joins, size-checked broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import checkpointed

# Largest dimension (in rows) that is shipped to every task instead of being shuffled.
BROADCAST_MAX_ROWS = 2_000_000
# Largest stored table (bytes of Parquet on storage) broadcast without counting its rows.
BROADCAST_MAX_STORED_BYTES = 32 * 1024 * 1024
# Most rows numbered by one sorted window in a single task; larger sets use range partitions.
SINGLE_TASK_KEYS = 1_000_000

_POS_MASK = (1 << 33) - 1  # monotonically_increasing_id keeps the row position in its low 33 bits


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` where NULL matches NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of its greatest row by ``order`` (NULL lowest), as an aggregate.

    ``max(struct(order..., values...))`` is combined map-side before the shuffle, so a key that
    holds a large share of all rows costs one small partial row per task, never a whole group
    in one task.
    """
    ordered = list(order) + [v for v in values if v not in order]
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ordered])


def assign_consecutive_keys(
    df: DataFrame, order_cols: Sequence[str], key_col: str, start: int = 1, rows: int | None = None
) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps in ``order_cols`` order (NULLs first).

    A window over the whole table would move every row into one task. Instead the rows are
    range-partitioned on the order, sorted within each partition and tagged with their partition
    and position; that tagging is checkpointed, since range bounds are sampled and could differ
    on recomputation. Per-partition counts (one row per partition) give each partition its
    offset, which is broadcast back. Sets counted to hold at most ``SINGLE_TASK_KEYS`` rows are
    numbered by one sorted window instead, which costs fewer jobs. ``rows`` passes the row
    count when the caller already knows it.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    if (df.count() if rows is None else rows) <= SINGLE_TASK_KEYS:
        # Counted to be small: one sorted window numbers them directly.
        key = (F.lit(start - 1).cast("bigint") + F.row_number().over(Window.orderBy(*order))).alias(key_col)
        return df.select(key, *[c for c in df.columns if c != key_col])
    tagged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POS_MASK)))
        .transform(checkpointed)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    keyed = tagged.join(F.broadcast(offsets), "_pid")
    key = (F.lit(start).cast("bigint") + F.col("_off") + F.col("_pos")).alias(key_col)
    return keyed.select(key, *[c for c in df.columns if c != key_col])


def broadcast_if_stored_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_STORED_BYTES) -> DataFrame:
    """Broadcast a table read from storage when its files are within ``max_bytes``.

    The size comes from the file system, with no Spark job; above the bound the join shuffles.
    """
    from starmart.sources.fs import stored_bytes

    files = df.inputFiles()
    return F.broadcast(df) if files and stored_bytes(df.sparkSession, files) <= max_bytes else df


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a dimension only after counting that it is within ``max_rows``.

    Above the bound the plain DataFrame is returned and the join shuffles both sides, with
    adaptive execution splitting a skewed key.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def new_members(candidates: DataFrame, dim: DataFrame, keys: Sequence[str], null_safe: bool = True) -> DataFrame:
    """Candidates whose key is not yet in the dimension (``NOT EXISTS``).

    With ``null_safe`` a NULL key part matches a NULL; otherwise NULL never matches, so such
    candidates always count as new.
    """
    if null_safe:
        return candidates.join(dim.select(*keys), null_safe_on(candidates, dim, keys), "left_anti")
    return candidates.join(dim.select(*keys), list(keys), "left_anti")


def union_distinct(old: DataFrame, new: DataFrame) -> DataFrame:
    """``UNION DISTINCT`` over whole rows (NULL equal to NULL)."""
    return old.unionByName(new).distinct()


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in ascending order of ``cols`` (range-partitioned sort; stored order is not kept by unions)."""
    return df.orderBy(*cols)

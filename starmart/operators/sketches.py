"""Approximate answers with stated error bounds: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def approx_distinct(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``group`` (relative standard deviation ``rsd``).

    Each task keeps a fixed-size sketch per group; sketches merge after the shuffle.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("approx"))


def approx_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Per group, ``percentile_approx`` of ``value`` at ``qs``: values that occur, with rank
    error at most n / ``accuracy``, plus the exact row count."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(qs), accuracy).alias("_q")
    )


def _misra_gries(counts: dict, k: int) -> dict:
    """Keep at most ``k`` counters, lowering all by the (k+1)-th largest (Misra-Gries pruning)."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def heavy_hitters(df: DataFrame, keys: Sequence[str], share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with estimated counts, in bounded memory.

    Every task keeps a Misra-Gries summary of at most ``counters`` keys over its rows (counted
    per Arrow batch with pandas), so a task's memory does not grow with its input. Summaries
    are merged by summing. Each estimate undercounts by at most N / (counters + 1), so keeping
    estimates of at least ``share`` * N - N / (counters + 1) keeps every true heavy hitter.
    """
    keys = list(keys)
    schema = T.StructType([df.schema[k] for k in keys] + [T.StructField("_c", T.LongType())])
    total = df.count()

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict = {}
        for pdf in batches:
            for key, c in pdf.groupby(keys, dropna=False).size().items():
                key = key if isinstance(key, tuple) else (key,)
                summary[key] = summary.get(key, 0) + int(c)
            summary = _misra_gries(summary, counters)
        yield pd.DataFrame([list(key) + [c] for key, c in summary.items()], columns=schema.fieldNames())

    partial = df.select(*keys).mapInPandas(summarize, schema)
    merged = partial.groupBy(*keys).agg(F.sum("_c").cast("bigint").alias("est_rows"))
    floor = share * total - total / (counters + 1)
    return merged.where(F.col("est_rows") >= F.lit(floor))


def _register() -> None:
    from starmart.functions._ship import ship_by_value

    ship_by_value(__name__)


_register()

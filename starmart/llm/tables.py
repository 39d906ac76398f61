"""Helpers the corpus operators share: row keys, input tables, and joins against tables of a checked size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.config import checkpointed as stored

SMALL_BYTES = 64 << 20  # of a table that is sent whole to every executor

__all__ = ["documents", "row_key", "small_side", "stored"]


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def row_key() -> Column:
    """Identifies a document row by its id and text, so that null or repeated ids do no harm.

    Rows equal in both share a key, which is right wherever equal rows get equal results.
    """
    return F.xxhash64("doc_id", "text")


def _row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes; items of lists count as 8 bytes for each of their fields."""
    total = F.lit(16)
    for f in df.schema.fields:
        column, size = F.col(f"`{f.name}`"), F.lit(8)
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            size = size + F.coalesce(F.octet_length(column), F.lit(0))
        elif isinstance(f.dataType, T.ArrayType):
            item = f.dataType.elementType
            size = size + 8 * len(item.fields if isinstance(item, T.StructType) else "1") * F.coalesce(F.size(column), F.lit(0))
        total = total + size
    return total.cast("long")


def small_side(df: DataFrame) -> DataFrame:
    """A table kept with ``stored`` marked for broadcast if measured to be small; else unmarked, and the join shuffles."""
    total = df.agg(F.sum(_row_bytes(df))).first()[0] or 0
    return F.broadcast(df) if total <= SMALL_BYTES else df

"""A stored table that a stream updates by key, rewriting only the part of it that changed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.relational import null_safe_on
from starmart.schemas import with_columns
from starmart.sources.store import TableStore

BUCKETS = 32


class KeyedTable:
    """One row per key, dealt to buckets by a hash of the key.

    A micro-batch reads and rewrites the buckets that hold its keys; all others keep their files. Each
    rewritten bucket records the micro-batch it has seen, so a micro-batch that comes again after a stop
    is applied just where it is missing. The number of buckets belongs to the table and must not change.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType, keys: Sequence[str], buckets: int = BUCKETS):
        self.store, self.name, self.schema, self.keys, self.buckets = store, name, schema, list(keys), buckets

    def _rows(self, takes: dict[int, int]) -> DataFrame:
        schema = with_columns(self.schema, bucket=T.LongType(), take=T.LongType())
        if not takes or not self.store.has_files(self.name):
            return self.store.spark.createDataFrame([], schema)
        newest = F.create_map(*[F.lit(n).cast("bigint") for pair in takes.items() for n in pair])
        df = self.store.spark.read.schema(schema).parquet(self.store.path(self.name))
        return df.where(F.col("bucket").isin(list(takes)) & (F.col("take") == F.try_element_at(newest, F.col("bucket"))))

    def upsert(self, changes: DataFrame, epoch: int) -> None:
        """Apply micro-batch ``epoch``: its rows replace those of equal key; NULL equals NULL.

        A column ``_gone`` marks rows whose key is to be removed instead. ``changes`` is computed once,
        stored as a work table and dropped at the end.
        """
        work = f"{self.name}_changes"
        self.store.write_version(work, changes, epoch)
        fresh = self.store.read_version(work, changes.schema, epoch)
        fresh = fresh.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)))
        held = self.store.takes(self.name)
        touched = [r[0] for r in fresh.select("bucket").distinct().collect() if held.get(r[0], 0) <= epoch]
        if touched:
            fresh = fresh.where(F.col("bucket").isin(touched))
            old = self._rows({b: held[b] for b in touched if b in held}).drop("take")
            kept = old.join(fresh, null_safe_on(old, fresh, ["bucket", *self.keys]), "left_anti")
            stays = fresh.where(~F.col("_gone")) if "_gone" in fresh.columns else fresh
            rows = kept.unionByName(stays.select(*kept.columns)).withColumn("take", F.lit(epoch + 1).cast("bigint"))
            self.store.write_parts(self.name, rows, ["bucket", "take"], {b: epoch + 1 for b in touched})
            self.store.sweep(self.name)
        self.store.drop_version(work, epoch)

    def read(self) -> DataFrame:
        return self._rows(self.store.takes(self.name)).select(*self.schema.fieldNames())

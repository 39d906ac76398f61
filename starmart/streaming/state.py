"""Price drops as observations arrive: every stay's history is stored, and a micro-batch looks at neighbours in it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.reports import STAY
from starmart.operators.sequential import scan_in_order
from starmart.schemas import with_columns
from starmart.sources.store import TableStore
from starmart.streaming.keyed import KeyedTable

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("checkin_date", T.DateType()),
        T.StructField("micros", T.LongType()),
        T.StructField("price_vnd", T.LongType()),
    ]
)
DROPS_SCHEMA = with_columns(OBSERVATION_SCHEMA, prev_price=T.LongType(), change_pct=T.DoubleType())
HISTORY, NEIGHBOURS = "observed_prices", "observed_prices_near"


class PriceDrops:
    """The table of price drops, and the history of observations by time and price that it follows from.

    A micro-batch adds its observations to the history as a part of their own, so one that comes again
    replaces itself. Of a stay's older observations only the last before its first new one and those that
    follow are compared. Just the new observations and those that now follow one can change. An
    observation that comes again changes nothing.
    """

    def __init__(self, store: TableStore, drop_pct: float):
        self.store, self.drop_pct = store, drop_pct
        self.table = KeyedTable(store, "price_drops", DROPS_SCHEMA, OBSERVATION_SCHEMA.fieldNames())

    def apply(self, observations: DataFrame, epoch: int) -> None:
        """Add micro-batch ``epoch`` to the history and bring the drops up to date."""
        if not self.store.is_done(HISTORY, epoch):
            rows = observations.distinct().withColumn("epoch", F.lit(epoch).cast("bigint"))
            self.store.write_parts(HISTORY, rows, ["epoch"], {epoch: 1})
        near = self._neighbours(epoch)
        self.store.write_version(NEIGHBOURS, near, epoch)
        self.table.upsert(self._changes(self.store.read_version(NEIGHBOURS, near.schema, epoch), epoch), epoch)
        self.store.drop_version(NEIGHBOURS, epoch)

    def _neighbours(self, epoch: int) -> DataFrame:
        """The new observations and the older ones next to or after them, each with the micro-batch that first brought it."""
        seen = self.store.read_parts(HISTORY, with_columns(OBSERVATION_SCHEMA, epoch=T.LongType()), "epoch")
        new = seen.where(F.col("epoch") == epoch)
        if min(self.store.done_parts(HISTORY)) == epoch:
            return new
        at = F.struct("micros", "price_vnd")
        starts = new.groupBy(*STAY).agg(F.min(at).alias("start"))
        old = seen.where(F.col("epoch") < epoch).join(starts, list(STAY))
        last = old.where(at < F.col("start")).groupBy(*STAY).agg(F.max(F.struct("micros", "price_vnd", "epoch")).alias("last"))
        rows = new.unionByName(last.select(*STAY, "last.*")).unionByName(old.where(at >= F.col("start")).drop("start"))
        return rows.groupBy(*OBSERVATION_SCHEMA.fieldNames()).agg(F.min("epoch").alias("epoch"))

    def _changes(self, near: DataFrame, epoch: int) -> DataFrame:
        """Drops of observations that are new or follow a new one; ``_gone`` where an older observation has none (any more)."""
        rows = scan_in_order(near, STAY, ["micros", "price_vnd"], lag=["price_vnd", "epoch"]).withColumnRenamed("prev_price_vnd", "prev_price")
        is_new = F.col("epoch") == epoch
        rows = rows.where(is_new | (F.col("prev_epoch") == epoch))
        change = F.lit(100.0) * (F.col("price_vnd") - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double")
        rows = rows.withColumn("change_pct", F.when(F.col("prev_price") != 0, change))
        gone = ~F.coalesce(F.col("change_pct") <= -self.drop_pct, F.lit(False))
        return rows.withColumn("_gone", gone).where(~is_new | ~F.col("_gone")).select(*DROPS_SCHEMA.fieldNames(), "_gone")

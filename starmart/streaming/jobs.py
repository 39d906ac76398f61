"""Structured Streaming jobs: ``job(spark, base_dir) -> DataFrame``.

Each job reads a file stream (the landed raw store, one file per trigger, or the stored result
pages), keeps its progress in a checkpoint folder under the run's store, and writes through a
sink that is idempotent per micro-batch: the file sink's commit log, or ``foreachBatch`` writing
a batch-id-keyed partition or table version. A restart therefore neither drops nor repeats a row.
The jobs run with an ``availableNow`` trigger (process everything there is, then stop); the same
plans run continuously with a processing-time trigger. ``store_dir`` names a lasting folder for
tables and progress: a job started again on it goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.config import new_run_dir
from starmart.functions import is_priced, parse_utc_timestamp
from starmart.operators.cards import pages_to_raw
from starmart.operators.dimensions import HOTEL_KEY, LATEST_ORDER
from starmart.operators.reports import STAY
from starmart.operators.staging import stage_rows, usable_rows
from starmart.plans import star
from starmart.schemas import RAW_SCHEMA, RESULT_PAGES_SCHEMA, STAGING_SCHEMA
from starmart.sources import fs
from starmart.sources.inputs import read_input
from starmart.sources.store import TableStore
from starmart.streaming.keyed import KeyedTable
from starmart.streaming.state import PriceDrops

DRAW_SEED = 20251201
# Bytes of stored files read per micro-batch. A limit in files would make a micro-batch of every few small ones.
BYTES_PER_TRIGGER = 256 << 20


def file_stream(spark: SparkSession, path: str, schema: T.StructType, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """A Parquet file stream over a folder, or over a single stored file (matched by a glob)."""
    source = path if fs.is_dir(spark, path) else path[:-1] + f"[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_trigger).parquet(source)


def _landed_raw_stream(spark: SparkSession, base_dir: str, name: str, store_dir: str | None) -> tuple[TableStore, DataFrame]:
    store = TableStore(spark, store_dir or new_run_dir(spark, name))
    star.land_batches(store, read_input(spark, base_dir, "raw_listings"), resume=True)
    return store, file_stream(spark, store.path(star.RAW), RAW_SCHEMA)


# Most partitions of a stream's state. Each of their tasks reports figures on all of them to the driver.
STATE_PARTITIONS = 32


def _run(writer, store: TableStore, name: str) -> None:
    """Run the stream over all there is. It takes the session's settings as they are when it starts."""
    conf, key = store.spark.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(key)
    conf.set(key, min(int(usual), STATE_PARTITIONS))
    try:
        q = writer.option("checkpointLocation", store.path(f"_checkpoints/{name}")).trigger(availableNow=True).start()
    finally:
        conf.set(key, usual)
    q.awaitTermination()


# ------------------------------------------------------------------------------- jobs


def run_stage_stream(store: TableStore, raw: DataFrame) -> DataFrame:
    """Run (or resume) the staging stream into ``store``; return the staging table."""
    writer = stage_rows(raw).writeStream.format("parquet").option("path", store.path("staging")).partitionBy("batch_id")
    _run(writer, store, "staging")
    return store.spark.read.schema(STAGING_SCHEMA).parquet(store.path("staging")).select(*STAGING_SCHEMA.fieldNames())


def stream_stage_listings(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stage raw rows as they land, appending to a staging table stored by batch_id."""
    store, raw = _landed_raw_stream(spark, base_dir, "stream_stage_listings", store_dir)
    return run_stage_stream(store, raw)


HOTEL_STATE_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("latest_rating", T.DoubleType()),
        T.StructField("latest_review_text", T.StringType()),
        T.StructField("latest_review_count", T.LongType()),
    ]
)


def stream_latest_hotel_state(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Each hotel's latest rating and review, kept as streaming state and upserted into a table.

    The per-hotel maximum by the latest order lives in Spark's state store; each micro-batch
    emits the hotels it changed, which replace their rows in the state table.
    """
    store, raw = _landed_raw_stream(spark, base_dir, "stream_latest_hotel_state", store_dir)
    best = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER])).alias("m")
    state = stage_rows(raw).groupBy(*HOTEL_KEY).agg(best).select(
        *HOTEL_KEY,
        F.col("m.rating").alias("latest_rating"),
        F.col("m.review_score_text").alias("latest_review_text"),
        F.col("m.review_count").alias("latest_review_count"),
    )

    table = KeyedTable(store, "hotel_state", HOTEL_STATE_SCHEMA, HOTEL_KEY)
    _run(state.writeStream.outputMode("update").foreachBatch(table.upsert), store, "hotel_state")
    return table.read()


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("priced_rows", T.LongType()),
    ]
)


def stream_city_hourly_counts(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Scraped and priced rows per city and clock hour of observation, late rows included.

    No watermark: every window's count stays open in the state store, so a row however late
    still counts; the state holds one row per city and hour.
    """
    store, raw = _landed_raw_stream(spark, base_dir, "stream_city_hourly_counts", store_dir)
    rows = raw.withColumn("ts", parse_utc_timestamp("crawl_time")).where(F.col("ts").isNotNull())
    counts = rows.groupBy("city", F.window("ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_priced("price_vnd")).alias("priced_rows")
    )
    out = counts.select(
        "city", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "rows", "priced_rows"
    )

    table = KeyedTable(store, "hourly_counts", HOURLY_SCHEMA, ("city", "window_start"))
    _run(out.writeStream.outputMode("update").foreachBatch(table.upsert), store, "hourly_counts")
    return table.read()


def stream_price_drop_alerts(
    spark: SparkSession, base_dir: str, drop_pct: float = 20.0, store_dir: str | None = None
) -> DataFrame:
    """Alerts for observations at least ``drop_pct`` percent below the stay's previous price.

    The state is every stay's stored history, to which each micro-batch adds its observations. A late
    observation changes the predecessor of the one after it, whose alert is then replaced or taken back.
    The final table is the same whatever the arrival order.
    """
    store, raw = _landed_raw_stream(spark, base_dir, "stream_price_drop_alerts", store_dir)
    obs = usable_rows(stage_rows(raw)).select(*STAY, F.unix_micros("crawl_time").alias("micros"), "price_vnd")
    drops = PriceDrops(store, drop_pct)
    _run(obs.writeStream.foreachBatch(drops.apply), store, "price_drops")
    return drops.table.read().select(
        *STAY, F.timestamp_micros("micros").alias("crawl_time"), "prev_price", "price_vnd", "change_pct"
    )


def run_refresh_stream(store: TableStore, raw: DataFrame) -> star.StarLoader:
    """Run (or resume) the star refresh stream into ``store``."""
    loader = star.StarLoader(store)

    def apply(df: DataFrame, epoch: int) -> None:
        loader.apply(epoch, df)

    _run(raw.writeStream.foreachBatch(apply), store, "star")
    return loader


def refresh_star_stream(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The star refresh per micro-batch: stage, merge both dimensions, append facts."""
    store, raw = _landed_raw_stream(spark, base_dir, "refresh_star_stream", store_dir)
    return run_refresh_stream(store, raw).fact()


COLLECTED_COLUMNS = ("page_id", "card_no", *star.RAW_COLUMNS)


def stream_pages_to_raw(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Newly stored result pages to raw rows (one random card per page), appended per micro-batch.

    Each micro-batch lands as its own raw batch (batch_id = the micro-batch id), so a replayed
    micro-batch replaces itself.
    """
    store = TableStore(spark, store_dir or new_run_dir(spark, "stream_pages_to_raw"))
    pages = file_stream(spark, f"{base_dir.rstrip('/')}/result_pages.parquet", RESULT_PAGES_SCHEMA)
    rows = pages_to_raw(pages, DRAW_SEED)

    def land(df: DataFrame, epoch: int) -> None:
        if not store.is_done("raw_collected", epoch):
            out = df.withColumn("batch_id", F.lit(epoch).cast("bigint"))
            store.write_parts("raw_collected", out, ["batch_id"], done={epoch: 1})

    _run(rows.writeStream.foreachBatch(land), store, "pages")
    schema = T.StructType(
        [T.StructField("page_id", T.LongType()), T.StructField("card_no", T.LongType())]
        + [RAW_SCHEMA[c] for c in star.RAW_COLUMNS]
        + [T.StructField("batch_id", T.LongType())]
    )
    return store.read_parts("raw_collected", schema).select(*COLLECTED_COLUMNS)

"""Streaming jobs end where the batch jobs do, and restarts neither drop nor repeat rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.config import new_run_dir
from starmart.plans import jobs, star
from starmart.schemas import RAW_SCHEMA
from starmart.sources.inputs import read_input
from starmart.sources.store import TableStore
from starmart.streaming import jobs as streams
from tests.compare import  rows_of_spark
from tests.test_two_runs import ROWS


def test_stream_pages_to_raw_equals_batch(spark, sf_small):
    got = streams.stream_pages_to_raw(spark, sf_small)
    want = jobs.pages_to_raw(spark, sf_small)
    assert Counter(rows_of_spark(got, want.columns)) == Counter(rows_of_spark(want, want.columns))


def test_restart_neither_drops_nor_repeats(spark, sf_small):
    store = TableStore(spark, new_run_dir(spark, "restart"))
    raw = read_input(spark, sf_small, "raw_listings")
    star.land_batches(store, raw)
    source = streams.file_stream(spark, store.path(star.RAW), raw.schema)
    first = streams.run_stage_stream(store, source).count()
    again = streams.run_stage_stream(store, source).count()
    assert first == again == jobs.staged(spark, sf_small).count()
    loader = streams.run_refresh_stream(store, source)
    n = loader.fact().count()
    assert streams.run_refresh_stream(store, source).fact().count() == n


def test_micro_batches_follow_bytes_not_files(spark):
    store = TableStore(spark, new_run_dir(spark, "small-files"))
    row = F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(ROWS[0], RAW_SCHEMA)])
    raw = spark.range(40).select(row.alias("r"), "id").select("r.*", "id").withColumn("batch_id", F.col("id")).drop("id")
    star.land_batches(store, raw)
    loader = streams.run_refresh_stream(store, streams.file_stream(spark, store.path(star.RAW), RAW_SCHEMA))
    assert store.done_parts(star.STAGING) == [0] and loader.fact().count() == 40


@pytest.mark.parametrize("job", [streams.stream_latest_hotel_state, streams.stream_city_hourly_counts])
def test_streams_keep_their_state_in_few_partitions(spark, tmp_path, monkeypatch, job):
    spark.createDataFrame(ROWS, RAW_SCHEMA).write.parquet(f"{tmp_path}/raw_listings.parquet")
    monkeypatch.setattr(streams, "STATE_PARTITIONS", 3)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    job(spark, str(tmp_path), store_dir=f"{tmp_path}/store")
    assert len({p.name for p in (tmp_path / "store/_checkpoints").glob("*/state/0/[0-9]*")}) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == before

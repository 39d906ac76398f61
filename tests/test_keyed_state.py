"""Keyed tables rewrite only what a micro-batch touches; price drops follow late observations."""

from starmart.config import new_run_dir
from starmart.plans import star
from starmart.schemas import RAW_SCHEMA
from starmart.sources import fs
from starmart.sources.store import TableStore
from starmart.streaming import jobs as streams
from starmart.streaming.keyed import KeyedTable
from tests.test_two_runs import ROWS


def _files(spark, store, name):
    """Every bucket's folders and files."""
    root = store.path(name)
    buckets = [b for b in fs.list_names(spark, root) if b.startswith("bucket=")]
    return {b: {t: fs.list_names(spark, f"{root}/{b}/{t}") for t in fs.list_names(spark, f"{root}/{b}")} for b in buckets}


def test_untouched_buckets_keep_their_files_over_a_restart(spark):
    root = new_run_dir(spark, "keyed")
    schema = spark.createDataFrame([], "k long, v string").schema
    table = lambda: KeyedTable(TableStore(spark, root), "t", schema, ["k"], buckets=8)
    first = table()
    first.upsert(spark.createDataFrame([*((i, "a") for i in range(50)), (None, "a")], schema), 0)
    before = _files(spark, first.store, "t")
    again = table()  # as after a restart
    again.upsert(spark.createDataFrame([(7, "b"), (None, "b")], schema), 1)
    after = _files(spark, again.store, "t")
    assert len(before) == 8 and 6 <= sum(before[b] == after[b] for b in before) < 8
    want = {**{i: "a" for i in range(50)}, 7: "b", None: "b"}
    assert dict(map(tuple, again.read().collect())) == want
    # The same micro-batch once more, and one that removes a row.
    again.upsert(spark.createDataFrame([(7, "c")], schema), 1)
    assert dict(map(tuple, table().read().collect())) == want
    again.upsert(spark.createDataFrame([(7, None, True), (8, "d", False)], "k long, v string, _gone boolean"), 2)
    del want[7]
    assert dict(map(tuple, table().read().collect())) == {**want, 8: "d"}


def test_only_the_newest_takes_of_a_bucket_stay(spark):
    store = TableStore(spark, new_run_dir(spark, "takes"))
    table = KeyedTable(store, "t", spark.range(0).schema, ["id"], buckets=1)
    for epoch in range(5):
        early = table.read() if epoch == 4 else None
        table.upsert(spark.range(epoch, epoch + 1), epoch)
    assert early.count() == 4 and table.read().count() == 5
    assert list(_files(spark, store, "t")["bucket=0"]) == ["take=4", "take=5"] and fs.list_names(spark, store.path("t_changes")) == []


def test_replaced_versions_go_and_early_readers_finish(spark):
    store = TableStore(spark, new_run_dir(spark, "sweep"))
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    for n in range(10):
        early = star.StarLoader(store).dim_hotels() if n else None
        loader = star.refresh_star(store, raw.where(f"batch_id = {n % 2 + 1}"))
        assert early is None or early.count() > 0
    assert store.versions(star.DIM_HOTELS) == [9, 10] == store.versions(star.DIM_DATE)
    assert all(len(fs.list_names(spark, f"{store.path(t)}/load_id={b}")) == 2 for t in (star.STAGING, star.FACT) for b in (1, 2))
    assert loader.fact().count() == 3


def test_a_late_observation_replaces_the_alert_after_it(spark, tmp_path):
    def listing(price, minute, batch):
        return ("Huế", "A Hotel", f"VND {price}", "9,0", "Tốt\n2 đánh giá", "2025-12-04", "2025-12-05", "Thứ Sáu", f"2025-11-28 08:{minute:02d}:00", batch)

    path, root = f"{tmp_path}/raw_listings.parquet", new_run_dir(spark, "late-alerts")

    def alerts(*rows):
        spark.createDataFrame(rows, RAW_SCHEMA).write.mode("overwrite").parquet(path)
        found = streams.stream_price_drop_alerts(spark, str(tmp_path), store_dir=root).collect()
        return {(r.crawl_time.replace(tzinfo=None).minute, r.prev_price, r.price_vnd) for r in found}

    assert alerts(listing(1000, 0, 1), listing(500, 20, 1)) == {(20, 1000, 500)}
    assert alerts(listing(600, 10, 2), listing(500, 20, 2)) == {(10, 1000, 600)}
    assert alerts(listing(100, 30, 3), listing(0, 40, 3), listing(50, 50, 3)) == {(10, 1000, 600), (30, 500, 100), (40, 100, 0)}

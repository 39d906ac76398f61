"""Old batches leave the star schema for an archive, and come back from it unchanged."""

from collections import Counter

import pytest

from starmart.config import new_run_dir
from starmart.plans import star
from starmart.schemas import RAW_SCHEMA
from starmart.sources import fs
from starmart.sources.store import TableStore

# Made up for the test. Batch 1 holds the newest row of A Hotel, which came early, and the only one of D Hotel.
ROWS = [
    ("Huế", "A Hotel", "VND 500.000", "9,0", "Tốt\n10 đánh giá", "2025-12-05", "2025-12-06", "Thứ Bảy", "2025-11-30 08:00:00", 1),
    ("Huế", "D Hotel", "VND 400.000", "7,0", "Tốt\n5 đánh giá", "2025-12-07", "2025-12-08", "Thứ Hai", "2025-11-27 08:00:00", 1),
    ("Huế", "D Hotel", "VND 400.000", "7,0", "Tốt\n5 đánh giá", "2025-12-07", "2025-12-08", "Thứ Hai", "2025-11-27 08:00:00", 1),
    ("Huế", "", "Hết phòng", None, None, None, None, None, None, 1),
    ("Huế", "B Hotel", "VND 300.000", "6,0", "Tốt\n7 đánh giá", "2025-12-06", "2025-12-07", "Chủ Nhật", "2025-11-28 08:00:00", 2),
    ("Huế", "A Hotel", "VND 550.000", "8,0", "Tốt\n11 đánh giá", "2025-12-05", "2025-12-06", "Thứ Bảy", "2025-11-29 08:00:00", 3),
]


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def loaded(spark):
    store = TableStore(spark, new_run_dir(spark, "retirement"))
    raw = spark.createDataFrame(ROWS, RAW_SCHEMA)
    return store, raw, star.refresh_star(store, raw)


def _tables(loader):
    return _rows(loader.fact()), _rows(loader.dim_hotels()), _rows(loader.dim_date())


def test_retired_rows_go_and_dimensions_stay(spark, loaded):
    store, raw, loader = loaded
    fact, hotels, dates = _tables(loader)
    assert star.retire_batches(store, keep=2) == []
    old = _rows(raw.where("batch_id = 1"))
    assert _rows(star.read_archive(store)) == old
    assert _rows(star.read_raw(store)) == _rows(raw) - old
    kept, *dimensions = _tables(star.StarLoader(store))
    assert dimensions == [hotels, dates]
    assert kept.total() == 2 and kept <= fact
    assert loader.staging().count() == 2
    for table, column in ((star.RAW, "batch_id"), (star.STAGING, "load_id"), (star.FACT, "load_id")):
        assert f"{column}=1" not in fs.list_names(spark, store.path(table))
    # Again, also as a later run sees the tables, and with landing resumed: nothing changes.
    for again in (store, TableStore(spark, store.root)):
        star.refresh_star(again, raw, resume=True)
        star.retire_batches(again, keep=2)
        assert _tables(star.StarLoader(again)) == (kept, hotels, dates)


def test_archived_batch_comes_back(spark, loaded):
    store, raw, loader = loaded
    before = _tables(loader)
    star.retire_batches(store, keep=1)
    assert _tables(star.restore_batches(store, [1, 2])) == before
    assert star.read_archive(store).count() == 0 and _rows(star.read_raw(store)) == _rows(raw)
    star.retire_batches(store, keep=2)
    # A correction makes the hotels' attributes anew; A Hotel still remembers its retired newest row.
    star.repair_star(store, raw.where("batch_id = 3").replace("VND 550.000", "VND 560.000"))
    assert _rows(loader.dim_hotels()) == before[1]
    assert sorted(r.price_vnd for r in star.StarLoader(store).fact().collect()) == [300000, 560000]


def test_stopped_retirement_goes_on(spark, loaded, monkeypatch):
    store, raw, loader = loaded
    whole = _tables(loader)
    mark = TableStore.mark_done

    def stop(self, table, takes):
        if table == star.RETIRED:
            raise InterruptedError
        mark(self, table, takes)

    monkeypatch.setattr(TableStore, "mark_done", stop)
    with pytest.raises(InterruptedError):
        star.retire_batches(store, keep=2)
    monkeypatch.undo()
    assert _tables(star.StarLoader(TableStore(spark, store.root))) == whole
    star.retire_batches(TableStore(spark, store.root), keep=2)
    assert star.StarLoader(TableStore(spark, store.root)).fact().count() == 2


def test_nothing_to_retire(loaded):
    store, raw, loader = loaded
    before = _tables(loader)
    assert star.retire_batches(store, keep=3) == []
    assert _tables(loader) == before


def test_many_batches_are_landed_in_one_write(spark, monkeypatch):
    writes, write = [], TableStore.write_parts
    monkeypatch.setattr(TableStore, "write_parts", lambda self, table, *args, **kw: writes.append(table) or write(self, table, *args, **kw))
    raw = spark.createDataFrame([(*ROWS[0][:-1], n) for n in range(201)], RAW_SCHEMA)
    store = TableStore(spark, new_run_dir(spark, "many"))
    assert star.land_batches(store, raw) == list(range(201)) and writes == [star.RAW]


def test_removed_folders_are_forgotten_with_all_inside(spark, tmp_path):
    made = [f"{tmp_path}/a", f"{tmp_path}/a/deep/er", f"{tmp_path}/ab"]
    for folder in made:
        fs.make_dir(spark, folder)
    with pytest.raises(PermissionError):
        fs.remove_made(spark, made[0], str(tmp_path))
    assert fs.list_names(spark, str(tmp_path)) == ["a", "ab"]
    fs.remove_made(spark, made[0])
    assert [fs.made_here(spark, folder) for folder in made] == [False, False, True]

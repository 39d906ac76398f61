"""Loading raw batches into the star schema.

``build_star`` derives all four tables from a raw DataFrame in memory. ``StarLoader`` keeps
them in a :class:`~starmart.sources.store.TableStore` and brings them up to date with all loads
that are new or were written again, however many these are and in whatever order they came:

1. land the raw rows (partition per batch, replaced on replay),
2. stage the new loads' rows,
3. merge them into the hotel dimension (stable keys) and the date dimension (new dates only),
4. write their fact rows.

Each step records which take of which load it has done, so a rerun goes on at the first unfinished
step, and a load that was landed again passes through all steps again and replaces itself. Staging
is written before the dimensions and the dimensions before the fact, so no fact row ever lacks its
hotel. The number of Spark jobs doesn't depend on the number of loads.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.dimensions import (
    build_dim_date,
    build_dim_date_literal,
    build_dim_hotels,
    merge_dim_date,
    merge_dim_date_literal,
    merge_dim_hotels,
    merge_dim_hotels_literal,
    publish_dim_hotels,
)
from starmart.operators.fact import build_fact, keys_by_slot, spread_large_groups
from starmart.operators.staging import stage_rows
from starmart.operators.summaries import CITY_SUMMARY_SCHEMA, city_summaries, running_city_summary
from starmart.schemas import (
    DIM_DATE_SCHEMA,
    DIM_HOTELS_COLUMNS,
    DIM_HOTELS_SCHEMA,
    FACT_COLUMNS,
    FACT_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    STAGING_SCHEMA,
    with_columns,
)
from starmart.sources.catalog import Namespace
from starmart.sources.store import TableStore, check_schema

RAW, STAGING, DIM_HOTELS, DIM_DATE, FACT = "raw", "staging", "dim_hotels", "dim_date", "fact_hotel_prices"
CITY_SUMMARY = "city_summary"
DIMENSIONS = "dimensions"  # under this name stands which loads both dimensions hold
ARCHIVE = "archive"
RETIRED = "retired"  # under this name stands which takes of which loads were retired


@dataclass
class Star:
    staging: DataFrame
    dim_hotels: DataFrame
    dim_date: DataFrame
    fact: DataFrame


def build_star(raw: DataFrame) -> Star:
    """All four tables from raw rows in one go, without storage."""
    stg = stage_rows(raw)
    dim_hotels = build_dim_hotels(stg)
    dim_date = build_dim_date(stg)
    return Star(stg, dim_hotels, dim_date, build_fact(stg, dim_hotels, dim_date, stored_dims=False))


PUBLISHED = ("raw_listings", "staging", "dim_hotels", "dim_date", "fact_hotel_prices")


ROWS_PER_BUCKET = 1_000_000  # rows of raw listings that a bucket of the published staging table stands for; a task sorts them in memory
FEWEST_BUCKETS = 10  # smaller tables are not stored in buckets


def staging_buckets(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for the published staging table of this many raw rows; 0: none."""
    buckets = rows // rows_per_bucket
    return buckets if buckets >= FEWEST_BUCKETS else 0


def publish_star(tables: Namespace, raw: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> None:
    """Build all tables from ``raw`` as new versions, then show them under their names together.

    Each table is written once and the next one built from what was stored. Large staging tables are
    stored in buckets by hotel, and so is a work table of hotel keys: the fact's join, and any later join of
    staging by hotel, then needs no shuffle. Hotels with more rows than a bucket should have are spread over
    several. Versions that nothing reads any more are removed at the end.
    """
    check_schema(raw, RAW_SCHEMA)
    landed = tables.write("raw_listings", raw.hint("rebalance"))
    buckets = staging_buckets(tables.rows["raw_listings"], rows_per_bucket)
    hotel = ["city", "hotel_name", "slot"] if buckets else ["city", "hotel_name"]
    if buckets:
        spread, large = spread_large_groups(stage_rows(landed), hotel[:2], rows_per_bucket)
        by_hotel = (buckets, hotel)
        stg = tables.write("staging", spread.repartition(buckets, *hotel), STAGING_SCHEMA.fieldNames(), by_hotel)
    else:
        stg = tables.write("staging", stage_rows(landed))
    hotels = tables.write("dim_hotels", build_dim_hotels(stg), columns=DIM_HOTELS_COLUMNS)
    dates = tables.write("dim_date", build_dim_date(stg))
    if buckets:
        keys = tables.write("hotel_keys", keys_by_slot(hotels, large).repartition(buckets, *hotel), buckets=by_hotel)
        tables.write("fact_hotel_prices", build_fact(stg, keys, dates, stored_dims=False, hotel=hotel))
        tables.drop("hotel_keys")
    else:
        tables.write("fact_hotel_prices", build_fact(stg, hotels, dates))
    tables.publish()
    tables.sweep(PUBLISHED)


def land_batches(store: TableStore, raw: DataFrame, resume: bool = False) -> list[int]:
    """Land every batch of ``raw`` under the fixed raw schema; returns all batch ids the store now holds.

    The batch's columns must match the raw schema exactly, otherwise nothing is stored. Each
    batch is its own partition, replaced as a whole, so a batch landed again replaces itself and
    is never doubled. ``resume`` goes on with a landing that was stopped: batches that are
    completely stored stay as they are.
    """
    check_schema(raw, RAW_SCHEMA)
    store.ensure_table(RAW, RAW_SCHEMA)
    stored = store.takes(RAW)
    ids = sorted(r[0] for r in raw.select("batch_id").where("batch_id IS NOT NULL").distinct().collect())
    todo = [b for b in ids if not (resume and b in stored)]
    if todo:  # in one write: each write reads the whole of ``raw``
        store.write_parts(RAW, raw.where(F.col("batch_id").isin(todo)), ["batch_id"], {b: stored.get(b, 0) + 1 for b in todo})
    return store.done_parts(RAW)


def _live(store: TableStore, table: str) -> dict[int, int]:
    """The loads of ``table`` with their takes, without retired ones."""
    gone = store.takes(RETIRED)
    return {load: take for load, take in store.takes(table).items() if take > gone.get(load, 0)}


def read_raw(store: TableStore) -> DataFrame:
    raw = store.read_parts(RAW, RAW_SCHEMA).select(*RAW_SCHEMA.fieldNames())
    return raw.where(F.col("batch_id").isin(list(_live(store, RAW)))) if store.takes(RETIRED) else raw


def read_archive(store: TableStore) -> DataFrame:
    """The raw rows of all batches that are retired now."""
    gone = set(store.takes(ARCHIVE)) - set(_live(store, RAW))
    return store.read_parts(ARCHIVE, RAW_SCHEMA).select(*RAW_SCHEMA.fieldNames()).where(F.col("batch_id").isin(list(gone)))


def _take_of(takes: Mapping[int, int]) -> Column:
    """The take that ``takes`` names for a row's ``load_id``; only loads written again need an entry."""
    again = [F.lit(n).cast("bigint") for load, take in takes.items() if take > 1 for n in (load, take)]
    return F.coalesce(F.try_element_at(F.create_map(*again), F.col("load_id")), F.lit(1)) if again else F.lit(1).cast("bigint")


class StarLoader:
    """Keep the star schema in ``store`` up to date; see the module notes for the protocol."""

    def __init__(self, store: TableStore):
        self.store = store

    def _pending(self, table: str, source: str) -> dict[int, int]:
        """Loads of ``source``, with their takes, that ``table`` doesn't hold yet."""
        held = self.store.takes(table)
        return {load: take for load, take in _live(self.store, source).items() if held.get(load, 0) < take}

    def _rows(self, table: str, schema: T.StructType, takes: Mapping[int, int] | None = None) -> DataFrame:
        """Rows of the given loads (default: all), each in its newest take, with ``load_id`` and ``take``."""
        takes = _live(self.store, table) if takes is None else takes
        schema = with_columns(schema, load_id=T.LongType(), take=T.LongType())
        if not takes:
            return self.store.spark.createDataFrame([], schema)
        df = self.store.spark.read.schema(schema).parquet(self.store.path(table))
        return df.where(F.col("load_id").isin(list(takes)) & (F.col("take") == _take_of(takes)))

    def _write(self, table: str, rows: DataFrame, takes: Mapping[int, int]) -> None:
        self.store.write_parts(table, rows.withColumn("take", _take_of(takes)), ["load_id", "take"], takes)
        self.store.sweep(table)

    def stage(self, load_id: int, raw_rows: DataFrame) -> None:
        """Stage one load's raw rows; a load that is already staged is left alone."""
        if not self.store.is_done(STAGING, load_id):
            self._write(STAGING, stage_rows(raw_rows).withColumn("load_id", F.lit(load_id).cast("bigint")), {load_id: 1})

    def stage_landed_batches(self) -> None:
        """Stage every landed batch that is new or was landed again, each as its own load."""
        pending = self._pending(STAGING, RAW)
        if pending:
            raw = read_raw(self.store).where(F.col("batch_id").isin(list(pending)))
            self._write(STAGING, stage_rows(raw).withColumn("load_id", F.col("batch_id")), pending)

    def merge_dimensions(self) -> None:
        """Merge all staged loads that the dimensions lack into both; the two run as concurrent jobs."""
        s = self.store
        pending = self._pending(DIMENSIONS, STAGING)
        if not pending:
            return
        again = any(take > 1 for take in pending.values())
        stg = self._rows(STAGING, STAGING_SCHEMA, None if again else pending)
        if again and s.takes(RETIRED):  # hotels remember retired rows too
            archived = stage_rows(read_archive(s)).withColumn("load_id", F.col("batch_id"))
            stg = stg.unionByName(archived, allowMissingColumns=True)

        def hotels() -> None:
            version = s.latest_version(DIM_HOTELS)
            known = 0 if version is None else s.get_meta(DIM_HOTELS, version, "max_key")
            merged, max_key = merge_dim_hotels(s.read_version(DIM_HOTELS, DIM_HOTELS_SCHEMA, version), stg, known, restate=again)
            s.write_version(DIM_HOTELS, merged, (version or 0) + 1)
            s.set_meta(DIM_HOTELS, (version or 0) + 1, "max_key", max_key)

        def dates() -> None:
            version = s.latest_version(DIM_DATE)
            merged = merge_dim_date(s.read_version(DIM_DATE, DIM_DATE_SCHEMA, version), build_dim_date(stg))
            s.write_version(DIM_DATE, merged, (version or 0) + 1)

        with ThreadPoolExecutor(max_workers=2) as pool:
            for f in [pool.submit(hotels), pool.submit(dates)]:
                f.result()
        s.mark_done(DIMENSIONS, pending)
        s.sweep(DIM_HOTELS)
        s.sweep(DIM_DATE)

    def write_facts(self) -> None:
        """Write the fact rows of all staged loads that the fact lacks.

        Hotel keys never change once given and dates are only added, so joining with the newest
        dimensions gives every load the keys it would have had at any earlier time.
        """
        s = self.store
        pending = self._pending(FACT, STAGING)
        if pending:
            hotels = s.read_latest(DIM_HOTELS, DIM_HOTELS_SCHEMA)
            dates = s.read_latest(DIM_DATE, DIM_DATE_SCHEMA)
            self._write(FACT, build_fact(self._rows(STAGING, STAGING_SCHEMA, pending), hotels, dates, carry=("load_id",)), pending)

    def summarize_cities(self) -> DataFrame:
        """Sum up the staged loads that have no summary yet; totals per load and city over all summaries."""
        pending = self._pending(CITY_SUMMARY, STAGING)
        if pending:
            self._write(CITY_SUMMARY, city_summaries(self._rows(STAGING, STAGING_SCHEMA, pending)), pending)
        return running_city_summary(self._rows(CITY_SUMMARY, CITY_SUMMARY_SCHEMA, self.store.takes(CITY_SUMMARY)), self.store.done_parts(STAGING))

    def apply(self, load_id: int, raw_rows: DataFrame) -> None:
        """Stage one load, then bring dimensions and fact up to date."""
        self.stage(load_id, raw_rows)
        self.merge_dimensions()
        self.write_facts()

    def apply_landed_batches(self) -> None:
        """Bring staging, dimensions and fact up to date with the landed batches."""
        self.stage_landed_batches()
        self.merge_dimensions()
        self.write_facts()

    def fact(self) -> DataFrame:
        return self._rows(FACT, FACT_SCHEMA).select(*FACT_COLUMNS)

    def staging(self) -> DataFrame:
        return self._rows(STAGING, STAGING_SCHEMA).select(*STAGING_SCHEMA.fieldNames())

    def dim_hotels(self) -> DataFrame:
        return publish_dim_hotels(self.store.read_latest(DIM_HOTELS, DIM_HOTELS_SCHEMA))

    def dim_date(self) -> DataFrame:
        return self.store.read_latest(DIM_DATE, DIM_DATE_SCHEMA)


def refresh_star(store: TableStore, raw: DataFrame, resume: bool = False) -> StarLoader:
    """Land the batches of ``raw`` and bring the star schema up to date with them."""
    land_batches(store, raw, resume)
    loader = StarLoader(store)
    loader.apply_landed_batches()
    return loader


def _batch_marks(raw: DataFrame) -> DataFrame:
    """A row count and an order-free checksum per batch; columns that are NULL count too."""
    mark = F.xxhash64(*RAW_COLUMNS, *[F.isnull(c) for c in RAW_COLUMNS]).cast("decimal(38,0)")
    return raw.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(mark).alias("mark"))


def changed_batches(store: TableStore, raw: DataFrame) -> list[int]:
    """The batches of ``raw`` that ``store`` lacks or holds with other rows."""
    stored = store.takes(RAW)
    fresh = {r.batch_id: (r.rows, r.mark) for r in _batch_marks(raw.where("batch_id IS NOT NULL")).collect()}
    again = [b for b in fresh if b in stored]
    known = _batch_marks(read_raw(store).where(F.col("batch_id").isin(again))).collect() if again else []
    same = {r.batch_id for r in known if fresh[r.batch_id] == (r.rows, r.mark)}
    return sorted(set(fresh) - same)


def repair_star(store: TableStore, batches: DataFrame) -> StarLoader:
    """Add missed batches to a loaded star schema and replace faulty ones by their corrected rows.

    ``batches`` holds whole batches, whatever their age. Hotels that they bring first get the next keys;
    no hotel ever loses or changes its key, even if a correction takes its last row. Its attributes follow
    the latest observation that is left. Batches that are stored with just these rows are not written
    again, so repeating a repair changes nothing, and a repair that was stopped goes on where it ended.
    """
    check_schema(batches, RAW_SCHEMA)
    changed = changed_batches(store, batches)
    if changed:
        land_batches(store, batches.where(F.col("batch_id").isin(changed)))
    loader = StarLoader(store)
    loader.apply_landed_batches()
    return loader


def retire_batches(store: TableStore, keep: int) -> list[str]:
    """Archive all but the ``keep`` newest batches and remove them from raw store, staging and fact.

    A batch's raw rows are archived before any of its rows goes, and a marker then hides it everywhere
    at once. Both dimensions stay as they are. Repeating this, or going on after a stop, changes nothing more.
    Landing an archived batch again brings it back with the same hotel keys. Whoever reads old
    batches must have finished. Returns folders that another run wrote, for their owner to remove.
    """
    loader = StarLoader(store)
    loader.apply_landed_batches()
    if store.takes(CITY_SUMMARY):
        loader.summarize_cities()
    live = _live(store, RAW)
    old = {batch: live[batch] for batch in sorted(live, reverse=True)[keep:]}
    archived = store.takes(ARCHIVE)
    missing = {batch: take for batch, take in old.items() if archived.get(batch, 0) < take}
    if missing:
        store.write_parts(ARCHIVE, read_raw(store).where(F.col("batch_id").isin(list(missing))), ["batch_id"], missing)
    store.mark_done(RETIRED, old)
    gone = set(store.takes(RAW)) - set(_live(store, RAW))
    return [f for table, column in ((RAW, "batch_id"), (STAGING, "load_id"), (FACT, "load_id")) for f in store.drop_parts(table, column, gone)]


def restore_batches(store: TableStore, batches: Sequence[int]) -> StarLoader:
    """Load archived batches again; batches that aren't retired stay as they are."""
    archived = read_archive(store)
    return refresh_star(store, archived.where(F.col("batch_id").isin(list(batches))))


def refresh_star_literal(store: TableStore, raw: DataFrame) -> DataFrame:
    """The legacy warehouse scripts' run-by-run refresh, reproduced for parity checks.

    Each run re-stages all raw rows landed so far and appends them to staging again, rebuilds
    the dimension candidates from the whole (duplicated) staging table, merges them the
    legacy way (renumbered keys, frozen attributes, whole-row date union) and appends the
    join of all staging to the fact again. Its cost grows with the square of the run count, as
    the original's does. Returns the fact after the last run.
    """
    land_batches(store, raw)
    runs = store.done_parts(RAW)
    all_raw = read_raw(store)
    for k, b in enumerate(runs):
        if b in store.versions(FACT):
            continue
        prev = runs[k - 1] if k else None
        new_stg = stage_rows(all_raw.where(F.col("batch_id") <= b))
        old_stg = store.read_version(STAGING, STAGING_SCHEMA, prev)
        store.write_version(STAGING, old_stg.unionByName(new_stg), b)
        stg = store.read_version(STAGING, STAGING_SCHEMA, b)
        cand = build_dim_hotels(stg)
        old_h = store.read_version(DIM_HOTELS, DIM_HOTELS_SCHEMA, prev)
        hotels = cand if prev is None else merge_dim_hotels_literal(old_h, cand)
        store.write_version(DIM_HOTELS, hotels.select(*DIM_HOTELS_SCHEMA.fieldNames()), b)
        cand_d = build_dim_date_literal(stg)
        old_d = store.read_version(DIM_DATE, DIM_DATE_SCHEMA, prev)
        dates = cand_d if prev is None else merge_dim_date_literal(old_d, cand_d)
        store.write_version(DIM_DATE, dates, b)
        h = store.read_version(DIM_HOTELS, DIM_HOTELS_SCHEMA, b)
        d = store.read_version(DIM_DATE, DIM_DATE_SCHEMA, b)
        old_f = store.read_version(FACT, FACT_SCHEMA, prev)
        store.write_version(FACT, old_f.unionByName(build_fact(stg, h, d)), b)
    return store.read_latest(FACT, FACT_SCHEMA)


__all__ = [
    "RAW_COLUMNS",
    "Star",
    "StarLoader",
    "build_star",
    "land_batches",
    "read_raw",
    "refresh_star",
    "refresh_star_literal",
    "restore_batches",
    "retire_batches",
]

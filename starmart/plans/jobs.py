"""One job per named query: ``job(spark, base_dir) -> DataFrame``.

``base_dir`` is the folder holding the input tables (``raw_listings.parquet``,
``result_pages.parquet``, ``search_cities.parquet``). Jobs that keep tables write them to a
fresh run folder under the shared checkpoint folder (``spark.checkpoint.dir``) and return
what they read back from storage. Loads also take ``store_dir``, a lasting folder: the next run
goes on with the tables it finds there, and batches that come again replace themselves.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.config import checkpointed, new_run_dir
from starmart.operators.dimensions import (
    build_dim_date,
    build_dim_date_literal,
    build_dim_hotels,
    hotel_attributes,
    publish_dim_hotels,
)
from starmart.operators import asof, cards, comparable, discounts, history, offers, quality, reports, search, sketches
from starmart.operators.fact import build_fact
from starmart.operators.relational import sort_rows
from starmart.operators.staging import stage_rows, strict_batches, usable_rows
from starmart.plans import star
from starmart.schemas import DIM_DATE_SCHEMA, DIM_HOTELS_SCHEMA, FACT_SCHEMA, STAGING_SCHEMA
from starmart.sources import backups
from starmart.sources.catalog import Namespace, data_dictionary
from starmart.sources.inputs import read_input
from starmart.sources.store import TableStore


def _store(spark: SparkSession, name: str, store_dir: str | None = None) -> TableStore:
    """The tables kept in ``store_dir``, or new ones in a fresh run folder."""
    return TableStore(spark, store_dir or new_run_dir(spark, name))


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "raw_listings")


def staged(spark: SparkSession, base_dir: str, reuse: bool = False) -> DataFrame:
    """Staging rows of all raw listings, in memory.

    With ``reuse`` the rows are checkpointed once to the shared folder for jobs that run several
    actions over them: later passes read the checkpoint instead of re-staging, nothing stays
    in executor memory, and a lost executor loses nothing.
    """
    stg = stage_rows(_raw(spark, base_dir))
    return stg.transform(checkpointed) if reuse else stg


# --------------------------------------------------------------------------- star schema


def stage_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage every raw batch into a staging table stored by batch_id and read it back."""
    store = _store(spark, "stage_listings")
    store.write_parts("staging", stage_rows(_raw(spark, base_dir)), ["batch_id"], done_from="batch_id")
    return store.read_parts("staging", STAGING_SCHEMA).select(*STAGING_SCHEMA.fieldNames())


def build_dim_hotels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotel dimension over all staging rows, written and read back."""
    store = _store(spark, "build_dim_hotels")
    store.write_version("dim_hotels", build_dim_hotels(staged(spark, base_dir)), 0)
    return publish_dim_hotels(store.read_version("dim_hotels", DIM_HOTELS_SCHEMA, 0))


def build_dim_date_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date dimension over all staging check-in and checkout dates, written and read back."""
    store = _store(spark, "build_dim_date")
    store.write_version("dim_date", sort_rows(build_dim_date(staged(spark, base_dir)), ["date_key"]), 0)
    return store.read_version("dim_date", DIM_DATE_SCHEMA, 0)


def build_dim_date_literal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy date dimension, each date labelled with the raw checkout weekday paired with it."""
    return build_dim_date_literal(staged(spark, base_dir))


def build_fact_hotel_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price fact over all staging rows and both dimensions, written and read back."""
    store = _store(spark, "build_fact_hotel_prices")
    stg = staged(spark, base_dir)
    store.write_version("dim_hotels", build_dim_hotels(stg), 0)
    store.write_version("dim_date", build_dim_date(stg), 0)
    hotels = store.read_version("dim_hotels", DIM_HOTELS_SCHEMA, 0)
    dates = store.read_version("dim_date", DIM_DATE_SCHEMA, 0)
    store.write_version("fact_hotel_prices", build_fact(stg, hotels, dates), 0)
    return store.read_version("fact_hotel_prices", FACT_SCHEMA, 0)


def fact_in_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price fact derived in memory, without writing any table."""
    return star.build_star(_raw(spark, base_dir)).fact


def refresh_star_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Land the raw batches, stage them, merge both dimensions and add their facts; the whole fact."""
    return star.refresh_star(_store(spark, "refresh_star", store_dir), _raw(spark, base_dir)).fact()


def retire_old_batches(spark: SparkSession, base_dir: str, store_dir: str | None = None, keep: int = 2) -> DataFrame:
    """The fact after all but the ``keep`` newest batches were archived and removed; hotels keep their keys.

    With ``store_dir`` only batches that the tables there never held are loaded first.
    """
    store = _store(spark, "retire_old_batches", store_dir)
    star.refresh_star(store, _raw(spark, base_dir), resume=True)
    star.retire_batches(store, keep)
    return star.StarLoader(store).fact()


def _staged_loads(spark: SparkSession, base_dir: str, name: str, store_dir: str | None = None) -> star.StarLoader:
    loader = star.StarLoader(_store(spark, name, store_dir))
    star.land_batches(loader.store, _raw(spark, base_dir))
    loader.stage_landed_batches()
    return loader


def merge_dim_hotels_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The hotel dimension as batches add to it: stable keys, refreshed attributes."""
    loader = _staged_loads(spark, base_dir, "merge_dim_hotels", store_dir)
    loader.merge_dimensions()
    return loader.dim_hotels()


def refresh_star_literal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy run-by-run refresh, re-reading all history each run; its final fact (parity mode)."""
    return star.refresh_star_literal(_store(spark, "refresh_star_literal"), _raw(spark, base_dir))


def land_raw_batches(spark: SparkSession, base_dir: str, store_dir: str | None = None, resume: bool = False) -> DataFrame:
    """Create the raw store if absent and land every batch under the fixed raw schema; read it back.

    ``resume`` goes on after a stop: batches that are completely stored are not written again.
    """
    store = _store(spark, "land_raw_batches", store_dir)
    star.land_batches(store, _raw(spark, base_dir), resume)
    return star.read_raw(store)


def city_summary_by_load(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Per batch and city: observations, distinct hotels and median price of all batches so far, from stored summaries."""
    return _staged_loads(spark, base_dir, "city_summary_by_load", store_dir).summarize_cities()


def price_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable price observation with what was known just before it: last price, rating, history, city median."""
    return asof.price_training_set(usable_rows(staged(spark, base_dir)).transform(checkpointed))


def publish_star_tables(spark: SparkSession, base_dir: str, store_dir: str | None = None, namespace: str = "hotel_prices") -> DataFrame:
    """Publish the raw, staging, dimension and fact tables by name; returns their data dictionary.

    Files go to ``store_dir``. Publishing again replaces the tables. Where the session's catalog has a
    metastore, later applications find the tables too.
    """
    tables = Namespace(spark, namespace, store_dir or new_run_dir(spark, "published"))
    star.publish_star(tables, _raw(spark, base_dir))
    return checkpointed(data_dictionary(tables, star.PUBLISHED))


# --------------------------------------------------------------------------- reports


def new_hotels_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each hotel with the batch that first brought it."""
    return reports.new_hotels_per_batch(staged(spark, base_dir))


def batch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: raw rows, priced rows, hotels and rows reaching the fact."""
    return reports.batch_counts(_raw(spark, base_dir))


def reconcile_staging_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: staging rows against fact rows, with the reasons rows miss the fact."""
    stg = staged(spark, base_dir, reuse=True)
    fact = build_fact(stg, build_dim_hotels(stg), build_dim_date(stg), carry=("batch_id",), stored_dims=False)
    return reports.reconcile_staging_fact(stg, fact)


def review_count_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel: its displayed review count at the first and last observation, and the growth."""
    return reports.review_count_growth(staged(spark, base_dir))


def hotel_observation_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel: observations, first and last time, distinct check-ins and batches, price range."""
    return reports.hotel_observation_span(staged(spark, base_dir))


def hotel_rating_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned rating history: one row per run of equal consecutive ratings of a hotel."""
    return reports.hotel_rating_history(staged(spark, base_dir))


def daily_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price per city and observation day, indexed to the city's first observation day."""
    return reports.daily_price_index(staged(spark, base_dir))


def rolling_price_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing rows and mean price per city and observation day."""
    return reports.rolling_price_average(staged(spark, base_dir))


def price_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations more than ten times above or below their hotel's lower-median price."""
    return reports.price_outliers(staged(spark, base_dir))


def hot_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most observed hotels and their share of all observations."""
    return reports.hot_hotels(staged(spark, base_dir))


def city_price_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotels ranked within their city by lower-median observed price."""
    return reports.city_price_rank(staged(spark, base_dir))


def rating_price_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: Pearson correlation of a card's displayed rating and its price."""
    return reports.rating_price_correlation(staged(spark, base_dir))


def latest_price_per_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel stay: the latest observed price, its time and the observation count."""
    return reports.latest_price_per_stay(staged(spark, base_dir))


def hotel_price_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hotel with its latest price for each season check-in day as a column."""
    return reports.hotel_price_calendar(reports.latest_price_per_stay(staged(spark, base_dir)))


def cheapest_hotels_per_city_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five cheapest hotels of each city and check-in by their latest price."""
    return reports.cheapest_hotels_per_city_date(reports.latest_price_per_stay(staged(spark, base_dir)))


def price_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every observed price change of a hotel stay, with the previous price and relative change."""
    return reports.price_change_events(staged(spark, base_dir))


def city_date_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and check-in: observations, hotels, min, max, mean and lower-median price."""
    return reports.city_date_price_stats(staged(spark, base_dir))


def weekend_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: mean fact price of weekend against weekday check-ins, and the premium."""
    return reports.weekend_premium(staged(spark, base_dir))


def holiday_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: mean fact price of peak-holiday against other check-ins, and the premium."""
    return reports.holiday_premium(staged(spark, base_dir))


def lead_time_price_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: rows and mean price by lead time (check-in minus observation day)."""
    return reports.lead_time_price_curve(staged(spark, base_dir))


def sold_out_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and valid check-in: raw rows, sold-out rows and their share."""
    return reports.sold_out_rate(_raw(spark, base_dir))


def rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotels per city and whole-point bin of their latest rating."""
    return reports.rating_histogram(hotel_attributes(staged(spark, base_dir)))


def validate_raw_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine report: failing raw rows with their rule codes, written and read back."""
    store = _store(spark, "validate_raw_listings")
    failing = quality.validate_raw_listings(_raw(spark, base_dir))
    store.write_version("quarantine", failing, 0)
    return store.read_version("quarantine", failing.schema, 0)


def raw_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: counts of each kind of defect in raw price, rating, review, date and time texts."""
    return quality.raw_quality_profile(_raw(spark, base_dir))


def duplicate_raw_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows identical in every column that occur more than once, with their copy counts."""
    return quality.duplicate_raw_rows(_raw(spark, base_dir))


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows observed before the newest observation landed by an earlier batch."""
    return quality.late_rows(_raw(spark, base_dir))


def price_text_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw price texts with every digit masked, and how many rows have each shape."""
    return quality.price_text_shapes(_raw(spark, base_dir))


# --------------------------------------------------------------------------- collection

# Base address of the search-results page; the site is a parameter of the URL builder.
SEARCH_BASE_URL = "https://stays.example.invalid/searchresults.vi.html"
# Seed of the collector's random draws in the named jobs.
DRAW_SEED = 20251201
# Draws made by the request sampler (1,000 per search of the 450-search season grid).
SAMPLE_DRAWS = 450_000
# Observations per collector run.
RUN_SIZE = 100


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "result_pages")


def _cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "search_cities")


def search_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city with every season check-in, its checkout and checkout weekday."""
    return search.search_grid(_cities(spark, base_dir))


def search_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The result-page URL of every search of the grid."""
    return search.search_urls(search.search_grid(_cities(spark, base_dir)), SEARCH_BASE_URL)


def sample_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Searches drawn uniformly with replacement from the grid, reproducibly."""
    return search.sample_requests(search.search_grid(_cities(spark, base_dir)), SAMPLE_DRAWS, DRAW_SEED)


def extract_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every property card of every stored page with its element texts."""
    return cards.extract_cards(_pages(spark, base_dir)).drop("n_cards")


def cards_to_raw_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every extracted card as a raw listing row."""
    return cards.cards_to_raw_records(_pages(spark, base_dir))


def pages_to_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    """One raw row per page with cards, from a randomly chosen card."""
    return cards.pages_to_raw(_pages(spark, base_dir), DRAW_SEED)


def collect_batch_from_pages(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """One collector run: the first pages with cards, one random card each, backed up and landed.

    The batch gets the number after the largest in the raw store of ``store_dir`` and is added to it.
    """
    store = _store(spark, "collect_batch_from_pages", store_dir)
    pages = cards.first_pages_with_cards(_pages(spark, base_dir), RUN_SIZE)
    rows = cards.pages_to_raw(pages, DRAW_SEED)
    batch_id = max(store.done_parts(star.RAW), default=0) + 1
    store.write_version("collected", rows, batch_id)
    batch = store.read_version("collected", rows.schema, batch_id)
    raw = batch.select(*star.RAW_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))
    backups.write_backups(raw, store.path("csv_backup"))
    star.land_batches(store, raw)
    return batch


def page_card_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and check-in: pages, pages without cards, cards, sold-out and untitled cards."""
    summary = cards.summarize_pages(_pages(spark, base_dir), ("city", "checkin_date"))
    return summary.groupBy("city", "checkin_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("cards") == 0).alias("empty_pages"),
        F.sum("cards").cast("bigint").alias("cards"),
        F.sum("sold_out_cards").cast("bigint").alias("sold_out_cards"),
        F.sum("untitled_cards").cast("bigint").alias("untitled_cards"),
    )


def grid_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per search of the grid: raw rows, priced rows and stored pages covering it, zeros included."""
    from starmart.functions import is_priced, parse_ymd

    grid = search.search_grid(_cities(spark, base_dir)).select("city_no", "city", "checkin_date")
    raw = _raw(spark, base_dir).withColumn("checkin_date", parse_ymd("checkin_date"))
    raw_counts = raw.groupBy("city", "checkin_date").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(is_priced("price_vnd")).alias("priced_rows")
    )
    page_counts = _pages(spark, base_dir).groupBy("city", "checkin_date").agg(F.count(F.lit(1)).alias("pages"))
    out = grid.join(raw_counts, ["city", "checkin_date"], "left").join(page_counts, ["city", "checkin_date"], "left")
    return out.select(
        "city_no",
        "city",
        "checkin_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("raw_rows", "priced_rows", "pages")],
    )


# --------------------------------------------------------------------------- backups


def csv_backup_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write one CSV backup per raw batch and read all backups back."""
    store = _store(spark, "csv_backup_batches")
    backups.write_backups(_raw(spark, base_dir), store.path("csv_backup"))
    return backups.read_backups(spark, store.path("csv_backup"))


def restore_from_csv_backups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the staging table from the CSV backups alone."""
    store = _store(spark, "restore_from_csv_backups")
    backups.write_backups(_raw(spark, base_dir), store.path("csv_backup"))
    restored = backups.read_backups(spark, store.path("csv_backup"))
    store.write_parts("staging", stage_rows(restored), ["batch_id"], done_from="batch_id")
    return store.read_parts("staging", STAGING_SCHEMA).select(*STAGING_SCHEMA.fieldNames())


# --------------------------------------------------------------------------- histories


def merge_dim_hotels_literal_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy hotel merge after the last batch: renumbered keys, frozen attributes (parity mode)."""
    batches = _raw(spark, base_dir).select("batch_id").distinct()
    return publish_dim_hotels(history.merged_hotels_literal(staged(spark, base_dir), batches))


def merge_dim_date_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row the legacy run-by-run whole-row date union keeps (parity mode)."""
    from starmart.operators.dimensions import dim_date_literal_history

    return dim_date_literal_history(staged(spark, base_dir))


def dim_hotels_changes_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch after the first: hotels whose latest rating or review changed, old and new values."""
    loader = _staged_loads(spark, base_dir, "dim_hotels_changes_per_batch")
    loader.merge_dimensions()
    return history.dimension_changes(loader.staging(), loader.dim_hotels())


def upsert_latest_stay_prices(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """The latest price per stay: the stored table with all incoming observations merged into it."""
    store = _store(spark, "upsert_latest_stay_prices", store_dir)
    table, schema = "latest_stay_prices", history.LATEST_STAY_SCHEMA
    merged = history.upsert_latest_stays(store.read_latest(table, schema), staged(spark, base_dir))
    store.write_version(table, merged, (store.latest_version(table) or 0) + 1)
    return store.read_latest(table, schema)


# --------------------------------------------------------------------------- sketches


def approx_distinct_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct hotel names per city (HyperLogLog++, 1% standard error)."""
    rows = staged(spark, base_dir).where(F.col("city").isNotNull() & F.col("hotel_name").isNotNull())
    return sketches.approx_distinct(rows, "city", "hotel_name").select("city", F.col("approx").alias("approx_hotels"))


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile price per city, with the exact row count."""
    rows = staged(spark, base_dir).where(F.col("price_vnd").isNotNull())
    q = sketches.approx_quantiles(rows, "city", "price_vnd", (0.5, 0.9, 0.99))
    return q.select("city", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotels holding at least 1% of named observations, counted in bounded memory."""
    rows = staged(spark, base_dir).where(F.col("city").isNotNull() & F.col("hotel_name").isNotNull())
    return sketches.heavy_hitters(rows, ("city", "hotel_name"))


# --------------------------------------------------------------------------- names


def hotel_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotels recorded under spellings that differ only in case, Unicode form or white space."""
    from starmart.operators.names import hotel_name_variants as variants

    return variants(staged(spark, base_dir))


def hotel_name_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters of near-identical hotel names within a city (transitive one-edit links)."""
    from starmart.operators.names import hotel_name_components as components

    return components(staged(spark, base_dir))


# --------------------------------------------------------------------------- models


def predict_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted price of every held-out observation."""
    from starmart.operators import models

    return models.predict_price(staged(spark, base_dir, reuse=True))


def predict_sold_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sold-out probability of every held-out raw row."""
    from starmart.operators import models

    return models.predict_sold_out(_raw(spark, base_dir).transform(checkpointed))


def kmeans_price_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hotels clustered by their price profile."""
    from starmart.operators import models

    return models.kmeans_price_profiles(staged(spark, base_dir, reuse=True))


def stay_price_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel stay: observations, distinct prices, price range and its size relative to the minimum."""
    return reports.stay_price_volatility(staged(spark, base_dir))


def city_supply_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and observation day: distinct hotels seen, observations and distinct check-ins."""
    return reports.city_supply_daily(staged(spark, base_dir))


def stay_availability_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hotel stay: the share of observations that showed it sold out."""
    return reports.stay_availability_calendar(_raw(spark, base_dir))


def stay_price_forecast_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the price model per week of lead time; the predictions behind it are written first."""
    from starmart.operators import models

    store = _store(spark, "stay_price_forecast_error")
    predictions = predict_price(spark, base_dir)
    store.write_version("predictions", predictions, 0)
    return models.price_forecast_error(store.read_version("predictions", predictions.schema, 0))


def best_value_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    """A traveller's shortlist: offers that no other of the city and date beats on price and rating."""
    stg = staged(spark, base_dir, reuse=True)
    return offers.best_value_hotels(offers.open_offers(_raw(spark, base_dir), stg), hotel_attributes(stg))


def compare_with_competitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rated offer against those of similarly rated hotels in the same city for the same date."""
    stg = staged(spark, base_dir, reuse=True)
    open_now = offers.open_offers(_raw(spark, base_dir), stg)
    return offers.compare_with_competitors(offers.rated_offers(open_now, hotel_attributes(stg)).transform(checkpointed))


def cheapest_multi_night_stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, arrival and two to seven nights: the hotel where staying throughout costs least."""
    return offers.cheapest_multi_night_stays(offers.open_offers(_raw(spark, base_dir), staged(spark, base_dir, reuse=True)))


def like_for_like_date_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and check-in date: how much dearer it is when the same hotels are compared."""
    stays = reports.latest_price_per_stay(offers.plausible_prices(staged(spark, base_dir, reuse=True)))
    return comparable.like_for_like_date_prices(stays)


def check_discounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every advertised discount, from listings and stored pages, against the prices asked before."""
    listings = _raw(spark, base_dir).select(*star.RAW_COLUMNS).unionByName(cards_to_raw_records(spark, base_dir).select(*star.RAW_COLUMNS))
    return discounts.check_discounts(listings)


def hotel_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per hotel over all its spellings; the table that maps spellings to hotels is written first."""
    from starmart.operators import names

    store = _store(spark, "hotel_master")
    stg = staged(spark, base_dir)
    masters = names.master_hotels(stg)
    store.write_version("master_hotels", masters, 0)
    return names.hotel_master(stg, store.read_version("master_hotels", masters.schema, 0))


def stage_batches_strictly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage only batches whose dates and times can all be read; report per batch what was refused and why."""
    store = _store(spark, "stage_batches_strictly")
    report = strict_batches(_raw(spark, base_dir)).transform(checkpointed)
    accepted = stage_rows(_raw(spark, base_dir)).join(report.where("accepted").select("batch_id"), "batch_id", "left_semi")
    store.write_parts("staging", accepted.select(*STAGING_SCHEMA.fieldNames()), ["batch_id"], done_from="batch_id")
    staged_rows = store.read_parts("staging", STAGING_SCHEMA).groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    return report.join(staged_rows, "batch_id", "left").select(
        "batch_id", "accepted", F.coalesce("n", F.lit(0)).cast("bigint").alias("staged_rows"), "bad_checkin", "bad_checkout", "bad_crawl_time"
    )


# The moment for which the named job plans searches; a deployment passes the current time.
PLAN_TIME = _dt.datetime(2025, 12, 14, tzinfo=_dt.timezone.utc)


def plan_next_searches(spark: SparkSession, base_dir: str, now: _dt.datetime = PLAN_TIME) -> DataFrame:
    """The next collector run: upcoming searches whose results are missing or oldest, with their URLs."""
    from starmart.functions import parse_utc_timestamp, parse_ymd

    rows = _raw(spark, base_dir).select("city", parse_ymd("checkin_date").alias("checkin_date"), parse_utc_timestamp("crawl_time").alias("seen_at"))
    pages = cards.summarize_pages(_pages(spark, base_dir), ("city", "checkin_date", "fetched_at")).where("cards > 0")
    seen = rows.unionByName(pages.select("city", "checkin_date", F.col("fetched_at").alias("seen_at")))
    plan = search.plan_next_searches(search.search_grid(_cities(spark, base_dir)), seen, now, RUN_SIZE)
    urls = search.search_urls(plan, SEARCH_BASE_URL)
    return plan.join(urls, ["city_no", "checkin_date"]).select("plan_no", "city_no", "city", "checkin_date", "last_seen", "url")


def pages_to_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price fact of every card on every stored page, with its page and place; all tables are written."""
    store, card = _store(spark, "pages_to_star"), ("page_id", "card_no")

    def kept(table: str, rows: DataFrame) -> DataFrame:
        store.write_version(table, rows, 0)
        return store.read_version(table, rows.schema, 0)

    raw = kept(star.RAW, cards.cards_to_raw_records(_pages(spark, base_dir)).withColumn("batch_id", F.lit(1).cast("bigint")))
    stg = kept(star.STAGING, stage_rows(raw, carry=card))
    hotels = kept(star.DIM_HOTELS, build_dim_hotels(stg))
    dates = kept(star.DIM_DATE, build_dim_date(stg))
    return kept(star.FACT, build_fact(stg, hotels, dates, carry=card).select(*card, *FACT_SCHEMA.fieldNames()))

"""From stored result pages to raw listing rows, as the collector builds them.

Pages are parsed where they lie: ``mapInArrow`` runs the standard-library HTML parser over
Arrow batches of pages in each task, so no page is shuffled and no page reaches the driver.
Everything after the parse (defaults, trimming, dates, the random card choice) is JVM-side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import format_date, format_utc_timestamp, strip_ws, weekday_name_vn
from starmart.functions.html_cards import Card, parse_cards
from starmart.schemas import NO_NAME, NO_REVIEW, SOLD_OUT

CARD_FIELDS = T.StructType(
    [
        T.StructField("card_no", T.LongType()),
        T.StructField("n_cards", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("rating", T.StringType()),
        T.StructField("review", T.StringType()),
    ]
)

PAGES_AT_ONCE = 64  # pages whose cards a task gives out together

PAGE_SUMMARY_FIELDS = T.StructType(
    [
        T.StructField("cards", T.LongType()),
        T.StructField("sold_out_cards", T.LongType()),
        T.StructField("untitled_cards", T.LongType()),
    ]
)


def _spread(pages: DataFrame) -> DataFrame:
    """Hash-spread pages over the cluster's cores when the scan yields fewer partitions.

    Parsing is CPU-bound Python; a large Parquet file read as one split would otherwise parse
    in one task. Hashing on page_id keeps the spread deterministic on retry.
    """
    if pages.isStreaming:
        return pages
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores, "page_id")
    return pages


def describe_pages(
    batches: Iterable[pa.RecordBatch], describe: Callable[[list[Card]], list[tuple]], names: Sequence[str], types: Sequence[pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """The rows that ``describe`` gives for each page's cards, after the page's own columns; html comes last in ``batches``.

    Rows are given out every few pages, so a task holds one Arrow batch of pages and little else.
    """
    for whole in batches:
        for start in range(0, whole.num_rows, PAGES_AT_ONCE):
            *carried, html = whole.slice(start, PAGES_AT_ONCE).columns
            at, rows = [], []
            for i, text in enumerate(html):
                found = describe(parse_cards(text.as_py()))
                at += [i] * len(found)
                rows += found
            made = [pa.array([row[n] for row in rows], kind) for n, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([c.take(pa.array(at, pa.int64())) for c in carried] + made, names=list(names))


def _map_pages(
    pages: DataFrame, carry: Sequence[str], html_col: str, fields: T.StructType, describe: Callable[[list[Card]], list[tuple]]
) -> DataFrame:
    schema = T.StructType([pages.schema[c] for c in carry] + fields.fields)
    names = schema.fieldNames()
    types = [pa.int64() if isinstance(f.dataType, T.LongType) else pa.string() for f in fields]
    return pages.select(*carry, html_col).mapInArrow(lambda batches: describe_pages(batches, describe, names, types), schema)


def extract_cards(pages: DataFrame, carry: Sequence[str] = ("page_id",), html_col: str = "html") -> DataFrame:
    """One row per property card, in document order, with its texts (NULL for a missing element).

    ``carry`` columns of the page are repeated on each of its cards; ``n_cards`` is the page's
    card count. Pages with NULL, empty or card-less html give no rows.
    """

    def describe(cards: list[Card]) -> list[tuple]:
        return [(i, len(cards), c.name, c.price, c.rating, c.review) for i, c in enumerate(cards, start=1)]

    return _map_pages(_spread(pages.select(*carry, html_col)), carry, html_col, CARD_FIELDS, describe)


def summarize_pages(pages: DataFrame, carry: Sequence[str], html_col: str = "html") -> DataFrame:
    """One row per page: its cards, cards without a price element and cards without a title."""

    def describe(cards: list[Card]) -> list[tuple]:
        return [(len(cards), sum(c.price is None for c in cards), sum(c.name is None for c in cards))]

    spread = _spread(pages.select("page_id", *[c for c in carry if c != "page_id"], html_col))
    return _map_pages(spread, carry, html_col, PAGE_SUMMARY_FIELDS, describe)


def normalize_cards(cards: DataFrame) -> DataFrame:
    """Fill the collector's defaults for missing elements and trim the texts.

    Missing title: 'Không rõ'; missing price: 'Hết phòng' (a no-break space in a price becomes a
    space); missing score: ''; missing review: 'Chưa có'. A present but empty element stays ''.
    """
    return (
        cards.withColumn("hotel_name", F.coalesce(strip_ws("name"), F.lit(NO_NAME)))
        .withColumn("price_vnd", F.coalesce(strip_ws(F.translate("price", "\u00a0", " ")), F.lit(SOLD_OUT)))
        .withColumn("rating", F.coalesce(strip_ws("rating"), F.lit("")))
        .withColumn("review_text", F.coalesce(strip_ws("review"), F.lit(NO_REVIEW)))
    )


def to_raw_records(cards: DataFrame, date_col: str = "checkin_date", time_col: str = "fetched_at") -> DataFrame:
    """Attach the searched city, stay dates, checkout weekday and observation time as raw text."""
    checkout = F.date_add(F.col(date_col), 1)
    return normalize_cards(cards).select(
        "page_id",
        "card_no",
        "city",
        "hotel_name",
        "price_vnd",
        "rating",
        "review_text",
        format_date(date_col).alias("checkin_date"),
        format_date(checkout).alias("checkout_date"),
        weekday_name_vn(checkout).alias("day_of_week"),
        format_utc_timestamp(time_col).alias("crawl_time"),
    )


PAGE_COLUMNS = ("page_id", "city", "checkin_date", "fetched_at")


def cards_to_raw_records(pages: DataFrame) -> DataFrame:
    """Every card of every page as a raw listing row."""
    return to_raw_records(extract_cards(pages, PAGE_COLUMNS))


def choose_one_card(cards: DataFrame, seed: int) -> DataFrame:
    """Keep one card per page, drawn uniformly from its ``n_cards`` by a seeded hash of the page.

    The draw is a pure function of (seed, page), so a retried task draws the same card, and it
    is a filter: no shuffle, no window.
    """
    pick = F.pmod(F.xxhash64(F.lit(seed), F.col("page_id")), F.col("n_cards")) + 1
    return cards.where(F.col("card_no") == pick)


def pages_to_raw(pages: DataFrame, seed: int) -> DataFrame:
    """One raw row per page with cards, from a card chosen uniformly at random for ``seed``."""
    return to_raw_records(choose_one_card(extract_cards(pages, PAGE_COLUMNS), seed))


def first_pages_with_cards(pages: DataFrame, n: int) -> DataFrame:
    """The first ``n`` pages by (fetched_at, page_id) that hold at least one card."""
    summary = summarize_pages(pages, ("page_id", "fetched_at"))
    first = summary.where(F.col("cards") > 0).orderBy("fetched_at", "page_id").limit(n).select("page_id")
    return pages.join(F.broadcast(first), "page_id", "left_semi")


def _register() -> None:
    from starmart.functions._ship import ship_by_value

    ship_by_value(__name__)


_register()

"""Golden pages for card extraction and the collector's defaults."""

import datetime as dt
from html.parser import HTMLParser

import pyarrow as pa

from starmart.functions.html_cards import parse_cards
from starmart.operators.cards import PAGES_AT_ONCE, cards_to_raw_records, describe_pages, pages_to_raw
from starmart.schemas import RESULT_PAGES_SCHEMA

CARD = """<div data-testid="property-card">
  <div data-testid="title"> B &amp; B Hotel </div>
  <span data-testid="price-and-discounted-price">VND&nbsp;500.000</span>
  <div data-testid="review-score">
    <div>8,0</div>
    <div><div>Tốt</div><div>10 đánh giá</div></div>
  </div>
</div>"""

VARIANTS = [
    CARD,
    CARD.replace('<div data-testid="title"> B &amp; B Hotel </div>', ""),
    CARD.replace(" B &amp; B Hotel ", ""),
    CARD.replace('<span data-testid="price-and-discounted-price">VND&nbsp;500.000</span>', ""),
    CARD.replace(
        """<div data-testid="review-score">
    <div>8,0</div>
    <div><div>Tốt</div><div>10 đánh giá</div></div>
  </div>""",
        "",
    ),
    CARD.replace("<div><div>Tốt</div><div>10 đánh giá</div></div>", ""),
]

EXPECTED = [
    ("B & B Hotel", "VND 500.000", "8,0", "Tốt\n10 đánh giá"),
    ("Không rõ", "VND 500.000", "8,0", "Tốt\n10 đánh giá"),
    ("", "VND 500.000", "8,0", "Tốt\n10 đánh giá"),
    ("B & B Hotel", "Hết phòng", "8,0", "Tốt\n10 đánh giá"),
    ("B & B Hotel", "VND 500.000", "", "Chưa có"),
    ("B & B Hotel", "VND 500.000", "8,0", "8,0"),
]


def test_parse_cards_raw_texts():
    cards = parse_cards("<html><body>" + "".join(VARIANTS) + "<script>var x = '<div>';</script></body></html>")
    assert len(cards) == len(VARIANTS)
    assert cards[0].price == "VND 500.000"
    assert cards[1].name is None and cards[2].name == ""
    assert cards[3].price is None
    assert cards[4].rating is None and cards[4].review is None
    assert parse_cards(None) == [] and parse_cards("") == [] and parse_cards("<p>Không có kết quả</p>") == []


def _pages(spark, htmls):
    t = dt.datetime(2025, 11, 27, 8, 0, 0, tzinfo=dt.timezone.utc)
    rows = [(i, "Huế", dt.date(2025, 12, 5), t, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, RESULT_PAGES_SCHEMA)


def test_cards_to_raw_records(spark):
    pages = _pages(spark, ["<html>" + "".join(VARIANTS) + "</html>", None, "", "<p>no cards</p>"])
    rows = sorted(cards_to_raw_records(pages).collect(), key=lambda r: r.card_no)
    assert [(r.hotel_name, r.price_vnd, r.rating, r.review_text) for r in rows] == EXPECTED
    r = rows[0]
    assert (r.city, r.checkin_date, r.checkout_date, r.day_of_week, r.crawl_time) == (
        "Huế",
        "2025-12-05",
        "2025-12-06",
        "Thứ Bảy",
        "2025-11-27 08:00:00",
    )


def test_one_card_per_page_is_uniform(spark):
    many = "<html>" + CARD * 25 + "</html>"
    pages = _pages(spark, [many] * 4000)
    picks = [r.card_no for r in pages_to_raw(pages, seed=3).collect()]
    assert len(picks) == 4000
    counts = [picks.count(k) for k in range(1, 26)]
    assert min(counts) > 100 and max(counts) < 230
    again = [r.card_no for r in pages_to_raw(pages, seed=3).collect()]
    assert sorted(picks) == sorted(again)


def test_cards_are_given_out_every_few_pages():
    pages = pa.record_batch({"page_id": range(200), "html": [CARD * 2] * 200})
    out = list(describe_pages([pages], lambda cards: [(c.name,) for c in cards], ["page_id", "name"], [pa.string()]))
    assert max(b.num_rows for b in out) == 2 * PAGES_AT_ONCE
    assert [r["page_id"] for b in out for r in b.to_pylist()] == [i for i in range(200) for _ in range(2)]


def test_plain_tags_are_read_in_one_go(monkeypatch):
    slow, general = [], HTMLParser.parse_starttag
    monkeypatch.setattr(HTMLParser, "parse_starttag", lambda self, i: slow.append(i) or general(self, i))
    (card,) = parse_cards(CARD)
    assert (card.name, card.price, card.rating, card.review, slow) == ("B & B Hotel", "VND\u00a0500.000", "8,0", "Tốt\n10 đánh giá", [])
    # An attribute's text is no attribute, and loosely written tags are still read.
    (card,) = parse_cards('<DIV data-testid=property-card><p title="a data-testid=" id="title">x</p><div data-testid=\'title\'>A</div ></DIV>')
    assert card.name == "A" and len(slow) == 2

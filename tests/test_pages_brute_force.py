"""Page jobs agree with parsing every stored page directly in Python."""

from collections import Counter

import pytest

from starmart.config import new_run_dir
from starmart.functions.html_cards import parse_cards
from starmart.plans import jobs, star
from starmart.sources import backups, fs
from starmart.sources.store import TableStore
from tests.compare import duck


def _pages(base):
    return duck(base).sql("SELECT page_id, city, checkin_date, fetched_at, html FROM result_pages").fetchall()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_extract_cards_and_stats(spark, request, which):
    base = request.getfixturevalue(which)
    pages = _pages(base)
    want_cards = Counter()
    want_stats = {}
    for page_id, city, checkin, _, html in pages:
        cards = parse_cards(html)
        for i, c in enumerate(cards, start=1):
            want_cards[(page_id, i, c.name, c.price, c.rating, c.review)] += 1
        s = want_stats.setdefault((city, checkin), [0, 0, 0, 0, 0])
        s[0] += 1
        s[1] += not cards
        s[2] += len(cards)
        s[3] += sum(c.price is None for c in cards)
        s[4] += sum(c.name is None for c in cards)
    got_cards = Counter(tuple(r) for r in jobs.extract_cards(spark, base).collect())
    assert got_cards == want_cards
    got_stats = {
        (r.city, r.checkin_date): [r.pages, r.empty_pages, r.cards, r.sold_out_cards, r.untitled_cards]
        for r in jobs.page_card_stats(spark, base).collect()
    }
    assert got_stats == want_stats


def test_collect_batch_takes_first_pages_with_cards(spark, sf_mid):
    pages = _pages(sf_mid)
    with_cards = sorted((fetched, page_id, len(parse_cards(html))) for page_id, _, _, fetched, html in pages if parse_cards(html))
    want = {page_id: n for _, page_id, n in with_cards[:100]}
    rows = jobs.collect_batch_from_pages(spark, sf_mid).collect()
    assert {r.page_id for r in rows} == set(want)
    assert all(1 <= r.card_no <= want[r.page_id] for r in rows)


def test_a_second_collector_run_adds_a_batch(spark, sf_small):
    root = new_run_dir(spark, "collected")
    sizes = [jobs.collect_batch_from_pages(spark, sf_small, root).count() for _ in range(2)]
    store = TableStore(spark, root)
    assert store.done_parts(star.RAW) == [1, 2]
    assert star.read_raw(store).count() == sum(sizes) == backups.read_backups(spark, store.path("csv_backup")).count()
    assert all(sum(n.startswith("part-") for n in fs.list_names(spark, f"{store.path('csv_backup')}/batch_id={b}")) == 1 for b in (1, 2))

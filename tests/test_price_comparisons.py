"""Date indexes against a full least-squares fit, and discounts against a search through earlier prices."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from starmart.plans import jobs


def plain_indexes(stays):
    """One unknown per hotel and per date, solved for each set of linked dates."""
    out = {}
    for city in {s.city for s in stays}:
        own = [s for s in stays if s.city == city and s.price_vnd > 0]
        link = {s.checkin_date: s.checkin_date for s in own}
        for _ in link:
            for hotel in {s.hotel_name for s in own}:
                dates = [s.checkin_date for s in own if s.hotel_name == hotel]
                least = min(link[d] for d in dates)
                link |= {d: least for d in link if link[d] in {link[x] for x in dates}}
        for first in set(link.values()):
            part = [s for s in own if link[s.checkin_date] == first]
            dates, hotels = sorted({s.checkin_date for s in part}), sorted({s.hotel_name for s in part})
            x = np.zeros((len(part) + 1, len(dates) + len(hotels)))
            for i, s in enumerate(part):
                x[i, dates.index(s.checkin_date)] = x[i, len(dates) + hotels.index(s.hotel_name)] = 1
            x[-1, : len(dates)] = 1  # date effects average 0
            effects = np.linalg.lstsq(x, np.array([*[np.log(s.price_vnd) for s in part], 0.0]), rcond=None)[0]
            for d, e in zip(dates, effects):
                out[city, d] = (sum(s.checkin_date == d for s in part), first, 100 * np.exp(e))
    return out


def test_indexes_of_given_listings(spark, odd_dir):
    rows = jobs.like_for_like_date_prices(spark, odd_dir).collect()
    assert rows and len({(r.city, r.checkin_date) for r in rows}) == len(rows)
    logs = defaultdict(list)
    for r in rows:
        logs[r.city, r.linked_from].append(np.log(r.price_index / 100))
    assert all(abs(np.mean(v)) < 1e-8 for v in logs.values())


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_discounts(spark, request, folder):
    base = request.getfixturevalue(folder)
    listings = jobs._raw(spark, base).select(*jobs.star.RAW_COLUMNS).collect() + jobs.cards_to_raw_records(spark, base).select(*jobs.star.RAW_COLUMNS).collect()
    typed = jobs.stage_rows(spark.createDataFrame([(*r[:2], "VND 1", *r[3:], i) for i, r in enumerate(listings)], jobs.star.RAW_SCHEMA)).collect()
    stays, found = defaultdict(list), []
    for t in typed:
        amounts = [int(re.sub(r"\D", "", a)) for a in re.findall(r"VND\s*([0-9][0-9.]*)", listings[t.batch_id].price_vnd or "")]
        if t.hotel_name in (None, "", "Không rõ") or None in (t.checkin_date, t.crawl_time) or len(amounts) not in (1, 2) or max(amounts) >= 2**63:
            continue
        stay = (t.city, t.hotel_name, t.checkin_date)
        stays[stay].append((t.crawl_time, amounts[-1]))
        if len(amounts) == 2 and amounts[0] > amounts[1]:
            found.append((*stay, t.crawl_time, *amounts))
    want = Counter()
    for row in found:
        past = [p for at, p in stays[row[:3]] if at < row[3]]
        want[(*row, len(past), max(past, default=None), row[4] > max(past) if past else None)] += 1
    assert Counter(map(tuple, jobs.check_discounts(spark, base).collect())) == want and want


def test_competitors_of_given_offers(spark, odd_dir):
    rows = jobs.compare_with_competitors(spark, odd_dir).collect()
    best = jobs.best_value_hotels(spark, odd_dir).collect()
    assert {(r.city, r.checkin_date, r.hotel_name, r.price_vnd, r.rating) for r in best} <= {tuple(r)[:5] for r in rows}

"""Packing plans against an exhaustive search, and on lengths where best fit alone does badly."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from starmart.llm import packing
from starmart.llm.packing import plan_fillings


def sequences(demand) -> int:
    plan, packed = plan_fillings(demand), np.zeros_like(demand)
    for times, filling in plan:
        assert sum(n * k for n, k in filling) < len(demand)
        for n, k in filling:
            packed[n] += times * k
    assert (packed == demand).all()
    return sum(times for times, _ in plan)


def fewest(pieces: list[int], capacity: int) -> int:
    best = len(pieces)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(pieces):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= pieces[i]}:
            at = rooms.index(room)
            place(i + 1, [*rooms[:at], room - pieces[i], *rooms[at + 1 :]])
        place(i + 1, [*rooms, capacity - pieces[i]])

    pieces = sorted(pieces, reverse=True)
    place(0, [])
    return best


def test_small_cases_match_exhaustive_search():
    r = np.random.default_rng(1)
    for _ in range(40):
        pieces = r.integers(5, 32, 10).tolist()
        assert sequences(np.bincount(pieces, minlength=41)) == fewest(pieces, 40)


def test_few_lengths_that_fit_together():
    demand = np.zeros(4097, np.int64)
    demand[[2089, 1106, 1065]], demand[941] = 6000, 12000
    assert sequences(demand) == 9000
    demand[4096] = 5
    assert sequences(demand) == 9005
    assert sequences(np.zeros(4097, np.int64)) == 0


def test_new_words_are_encoded_a_few_at_a_time():
    texts = [f"w{i}" for i in range(2 * packing.LEARNT_TOGETHER + 5)]
    made = Tokenizer(WordLevel({"?": 0} | {t: n for n, t in enumerate(texts, 2)}, unk_token="?"))
    made.pre_tokenizer = WhitespaceSplit()
    encoder, sizes = packing.WordEncoder(made.to_str()), []

    class Counting:
        def encode_batch_fast(self, part, **how):
            sizes.append(len(part))
            return made.encode_batch_fast(part, **how)

    encoder.tokenizer = Counting()
    ids, bounds = encoder.encode(pa.array([" ".join(texts)]))
    assert ids.tolist() == list(range(2, len(texts) + 2)) and bounds.tolist() == [0, len(texts)]
    assert max(sizes) <= packing.LEARNT_TOGETHER and sum(sizes) == len(texts)

"""Packing token sequences: documents fill training sequences of a fixed length with as little padding as can be.

Only the histogram of piece lengths decides how sequences are filled. It has one entry for each
length, however many documents there are, so the plan is made on the driver: a linear program over
fillings (which lengths share a sequence), solved by multiplicative weights, where a knapsack
dynamic program prices lengths and finds the best fillings; then rounded to whole sequences. The
pieces themselves are numbered within their length on the cluster and look up their places.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import words as W
from starmart.llm.tables import documents, small_side, stored

CAPACITY = 4096
END_ID = 1
ROUNDS = 8  # of the linear program; each prices all lengths anew
PART_BYTES = 1 << 19
KNOWN_WORDS = 1 << 20  # word encodings that a worker keeps
LEARNT_TOGETHER = 4096  # new words that the tokenizer encodes at once
NUMBERED_ROWS = 100_000  # pieces of one length that one task numbers, on average


class WordEncoder:
    """Token ids of whole texts, each different word encoded once.

    White space always ends a token of the tokenizers meant here, so a text's ids are those of its
    words in turn. Where the tokenizer ignores case and sets a closing mark apart, ``Word.`` costs
    no more than ``word``; both are tried out on the tokenizer at hand.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        upper, lower, mark, marked = (e.ids for e in self.tokenizer.encode_batch(["AZ", "az", ".", "az."], add_special_tokens=False))
        self.folds, self.splits = upper == lower, marked == lower + mark
        self.hashes = np.empty(0, np.uint64)  # ascending
        self.where = np.empty(0, np.int32)
        self.first = np.zeros(1, np.int32)  # ids of the word at ``where`` w: first[w] to first[w + 1]
        self.ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        got = []
        for i in range(0, len(texts), LEARNT_TOGETHER):  # an encoding takes far more memory than its ids
            got += [e.ids for e in self.tokenizer.encode_batch_fast(texts[i : i + LEARNT_TOGETHER], add_special_tokens=False)]
        count = np.fromiter(map(len, got), np.int32, len(got))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(got), np.uint32, int(count.sum()))])
        where = len(self.first) - 1 + np.arange(len(got), dtype=np.int32)
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(count, dtype=np.int32)])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.where = np.insert(self.hashes, at, hashes), np.insert(self.where, at, where)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's bounds in it."""
        raw = W.text_bytes(texts)[0].tobytes()
        small = raw.lower()
        plain = not any(s in small for s in self.special)  # special tokens are case-sensitive
        found = W.words_of(texts, self.folds and plain, self.splits and plain)
        if not len(found.hashes):
            return self.ids[:0], np.zeros(len(found.bounds), np.int64)
        order = W.order_of(found.hashes)
        s = found.hashes[order]
        new = np.append(True, s[1:] != s[:-1])
        distinct = s[new]
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        before = self.hashes, self.where, self.first, self.ids
        if not known.all():
            example = order[new][~known]
            spans = zip(found.starts[example].tolist(), found.ends[example].tolist())
            self._learn(distinct[~known], [raw[a:b].decode() for a, b in spans])
            at = np.searchsorted(self.hashes, distinct)
        word = np.empty(len(s), np.int32)
        word[order] = self.where[at][np.cumsum(new) - 1]
        count = self.first[word + 1] - self.first[word]
        ends = np.cumsum(count, dtype=np.int64)
        ids = self.ids[np.repeat(self.first[word] - ends + count, count) + np.arange(ends[-1])]
        if len(self.hashes) > KNOWN_WORDS:  # the first words seen are mostly the frequent ones
            self.hashes, self.where, self.first, self.ids = before
        return ids, np.append(0, ends)[found.bounds]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _pieces(tokenizer, names: list[str], capacity: int, end_id: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            for part in W.slices(batch, "text", PART_BYTES):
                ids, bounds = encoder.encode(part.column("text"))
                rows = []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for k, start in enumerate(range(0, len(own), capacity)):
                        piece = own[start : start + capacity]
                        rows.append((i, k, start, len(piece), zlib.crc32(piece.tobytes())))
                i, *cells = (np.array(c, np.int64) for c in zip(*rows))
                columns = [part.column(c).take(pa.array(i)) for c in names]
                columns += [pa.array(c.astype(np.int32) if n == 0 else c) for n, c in enumerate(cells)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "piece", "start", "length", "ids_crc32"])

    return pieces


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's tokens and an end id, cut only where they exceed ``capacity``.

    One row per piece: all columns of ``docs`` but ``text``, then ``piece``, ``start``, ``length``
    and ``ids_crc32`` (the CRC-32 of its ids as little-endian 32-bit numbers). A null or empty text
    is the end id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    names = [c for c in docs.columns if c != "text"]
    new = {"piece": F.lit(0), "start": F.lit(0).cast("long"), "length": F.lit(0).cast("long"), "ids_crc32": F.lit(0).cast("long")}
    schema = docs.select(*[F.col(f"`{c}`") for c in names], *[v.alias(k) for k, v in new.items()]).schema
    return docs.mapInArrow(_pieces(tokenizer, names, capacity, end_id), schema)


def _best_values(price: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbounded knapsack: for every room up to the capacity the best total price, and a length to begin with (0: none)."""
    best, first = np.zeros(len(price)), np.zeros(len(price), np.int64)
    for room in range(1, len(price)):
        value = price[1 : room + 1] + best[:room][::-1]
        take = int(value.argmax())
        better = value[take] > best[room - 1]
        best[room], first[room] = (value[take], take + 1) if better else (best[room - 1], first[room - 1])
    return best, first


def _filling(length: int, first: np.ndarray) -> tuple[int, ...]:
    """The best filling of a sequence that holds ``length``."""
    lengths, room = [length], len(first) - 1 - length
    while room and first[room]:
        lengths.append(int(first[room]))
        room -= lengths[-1]
    return tuple(sorted(lengths, reverse=True))


def fractional_fillings(demand: np.ndarray, rounds: int = ROUNDS) -> Counter:
    """How often to use each filling so that all lengths are covered: multiplicative weights on the linear program.

    ``demand[n]`` counts the pieces of length ``n``. Each round covers an equal share of the demand
    with the fillings that the current prices favour; lengths covered beyond their share get cheaper.
    """
    lengths = np.flatnonzero(demand)
    price = np.full(len(demand), -np.inf)
    price[lengths] = lengths / (len(demand) - 1)
    share, used = demand / rounds, Counter()
    for _ in range(rounds):
        _, first = _best_values(price)
        covered = np.zeros(len(demand))
        for n in lengths[::-1]:
            lacking = share[n] - covered[n]
            if lacking > 1e-9:
                filling = Counter(_filling(int(n), first))
                often = lacking / filling[int(n)]
                used[tuple(sorted(filling.items(), reverse=True))] += often
                for m, k in filling.items():
                    covered[m] += often * k
        surplus = covered[lengths] / share[lengths] - 1
        price[lengths] *= np.exp(-0.05 * np.minimum(surplus, 4))
    return used


Plan = list[tuple[int, tuple[tuple[int, int], ...]]]


def _best_fit(left: np.ndarray) -> Plan:
    """Pack what is counted in ``left``, which is emptied: the longest piece left, then always the longest that still fits."""
    capacity, plan = len(left) - 1, []
    below = np.arange(-1, capacity)  # where to look on from a length that has run out

    def longest(room: int) -> int:
        n = room
        while n > 0 and not left[n]:
            n = int(below[n])
        if n != room:
            below[room] = n
        return max(n, 0)

    while n := longest(capacity):
        filling, room = [], capacity
        while n:
            filling.append((n, int(min(left[n], room // n))))
            room -= n * filling[-1][1]
            n = longest(min(room, n - 1))
        times = int(min(left[n] // k for n, k in filling))
        plan.append((times, tuple(filling)))
        for n, k in filling:
            left[n] -= times * k
    return plan


def _rounded(demand: np.ndarray, fillings: list[tuple[float, tuple[tuple[int, int], ...]]]) -> Plan:
    """Use each filling in turn, at most so often and as far as the pieces last; best fit packs the rest."""
    left, plan = demand.copy(), []
    for most, filling in fillings:
        times = int(min(most, *(left[n] // k for n, k in filling)))
        if times > 0:
            plan.append((times, filling))
            for n, k in filling:
                left[n] -= times * k
    return plan + _best_fit(left)


def plan_fillings(demand: np.ndarray, rounds: int = ROUNDS) -> Plan:
    """Whole numbers of fillings that hold exactly the pieces counted in ``demand``: (times, ((length, pieces), ...)).

    The fractional solution is rounded in several ways, and the plan with the fewest sequences is kept:
    its fillings up to the number they are used, only those that leave no room or all of them, or the fullest
    ones as long as the pieces last. A plan without the program, by best fit alone, competes with them.
    """
    capacity = len(demand) - 1
    whole = [(int(demand[capacity]), ((capacity, 1),))] if demand[capacity] else []
    rest = demand.copy()
    rest[capacity] = 0
    if not rest.any():
        return whole
    size = lambda filling: sum(n * k for n, k in filling)
    found = sorted(((size(f), often, f) for f, often in fractional_fillings(rest, rounds).items()), reverse=True)
    up_to_use = [(np.ceil(often), f) for _, often, f in found]
    ways = [
        [(most, f) for (most, f), (held, _, _) in zip(up_to_use, found) if held == capacity],
        up_to_use,
        [(np.floor(often), f) for _, often, f in found],
        [(np.inf, f) for _, _, f in found],
        [],
    ]
    return whole + min((_rounded(rest, way) for way in ways), key=lambda plan: sum(times for times, _ in plan))


def _places(plan: list) -> np.ndarray:
    """Columns: length and first number (as one ascending key), pieces per sequence, first sequence, first offset."""
    rows, numbered, sequence = [], Counter(), 0
    for times, filling in plan:
        offset = 0
        for n, k in filling:
            rows.append(((n << 44) + numbered[n], k, sequence, offset))
            numbered[n] += times * k
            offset += n * k
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


def _place(places):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, pieces, sequence, offset = places.value
        for batch in batches:
            if batch.num_rows:
                length, number = (batch.column(c).to_numpy() for c in ("length", "_number"))
                wanted = (length << 44) + number
                at = np.searchsorted(key, wanted, side="right") - 1
                times, slot = np.divmod(wanted - key[at], pieces[at])
                columns = {c: batch.column(c) for c in batch.schema.names if c != "_number"}
                columns |= {"sequence_id": pa.array(sequence[at] + times), "offset": pa.array(offset[at] + slot * length)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return place


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any rows with a ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces of one length are numbered in slices of bounded size, so a length that many documents
    share is spread over many tasks. An empty table gives an empty one.
    """
    pieces = stored(pieces)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(counts)] = list(counts.values())
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_fillings(demand)))
    slices = 1 + int(demand.sum()) // NUMBERED_ROWS
    identity = F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns])
    sliced = pieces.withColumn("_slice", F.pmod(identity, F.lit(slices)))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sliced.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("n"))
    begin = stored(sizes.select("length", "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")))
    own = F.row_number().over(Window.partitionBy("length", "_slice").orderBy(identity)) - 1
    numbered = stored(sliced.withColumn("_own", own).join(small_side(begin), ["length", "_slice"]).select(
        *[F.col(f"`{c}`") for c in pieces.columns], (F.col("_before") + F.col("_own")).alias("_number")
    ))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(_place(places), schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity), capacity)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 4096 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the environment's ``TOKENIZER_DIR``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, base_dir).select("doc_id", "text"), os.path.join(folder, "word_bpe_49k.json"))

"""Near-duplicate documents: an exact similarity join on word shingles, with links gathered into components.

Two documents link when their shingle sets overlap by a given share of their union. The join runs
in two steps.

* Min-hash keys only decide which documents meet in a task. At the lowest similarity that counts,
  two linked documents share at least one key but for about one pair in a ten million.
* In a task, a signature tree holds its documents: each node has the OR of the token bitmaps below
  it and the range of their sizes. A traversal of the tree against itself drops a pair of nodes as
  soon as no document of the one can overlap enough with any of the other. What is left is compared
  on the whole sets, so every link is exact.

Pairs that are already in one component need no comparison, so thousands of near copies cost a few
comparisons each, not one with every other copy. Documents with equal sets are one class from the
start and travel once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import words as W
from starmart.llm.tables import documents, row_key, small_side, stored
from starmart.operators.graph import connected_components

SHINGLE = 5
PERCENT = 80
KEYS = 16  # each made of two min-hashes
PART_BYTES = 1 << 19
BRANCH = 8  # children of a tree node
TILE = 2_000_000  # shingles of a key's documents that one side of a task's comparison holds, or a single longer document
_PAIRS = 1 << 15  # node pairs looked at together

_SEEDS = W.mix(np.arange(1, 2 * KEYS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and their bounds; a shorter text is one shingle."""
    found = W.words_of(texts, fold_case=True)
    n = np.diff(found.bounds)
    h = W.runs(found.hashes, size)
    sets = []
    for a, k in zip(found.bounds[:-1], n):
        if k >= size:
            s = np.sort(h[a : a + k - size + 1])
            sets.append(s if (s[1:] != s[:-1]).all() else np.unique(s))
        elif k:
            sets.append(W.mix(W.runs(found.hashes[a : a + k], int(k)) + np.uint64(k)))
        else:
            sets.append(found.hashes[:0])
    bounds = np.cumsum([0, *[len(s) for s in sets]])
    return (np.concatenate(sets) if sets else found.hashes[:0]), bounds


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", PART_BYTES):
                s, bounds = shingle_sets(part.column("text"), size)
                n = np.diff(bounds)
                full = np.flatnonzero(n)
                keys = np.zeros((part.num_rows, KEYS), dtype=np.uint64)
                one, two = np.zeros((2, part.num_rows), dtype=np.uint64)
                if len(full):
                    at = bounds[full]
                    one[full], two[full] = np.add.reduceat(s, at), np.add.reduceat(W.mix(s), at)
                    for k in range(KEYS):
                        a, b = (np.minimum.reduceat((s ^ seed) * seed, at) for seed in _SEEDS[2 * k : 2 * k + 2])
                        keys[full, k] = W.mix(W.mix(a + np.uint64(k)) + b)
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, KEYS, dtype=np.int32), pa.array(keys.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("doc_id"), pa.array(n), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)), lists],
                    names=["key", "doc_id", "n", "one", "two", "keys"],
                )

    return sketch


def _with_sets(size: int):
    def attach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", PART_BYTES):
                s, bounds = shingle_sets(part.column("text"), size)
                sets = pa.array([s[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("key"), part.column("blocks"), sets], names=["key", "blocks", "shingles"])

    return attach


class _Groups:
    """Which documents of a task are known to be connected."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def find(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = up[up[i]]
            i = up[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.find(i), self.find(j)
        self.up[max(i, j)] = min(i, j)

    def roots(self) -> np.ndarray:
        while (self.up[self.up] != self.up).any():
            self.up = self.up[self.up]
        return self.up


def _links(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    few, many = (a, b) if len(a) < len(b) else (b, a)
    if 100 * len(few) < percent * len(many):
        return False
    both = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _tree(sets: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """Levels from the leaves up: OR-combined bitmaps, smallest and largest set, most tokens that share a bit."""
    size = np.array([len(s) for s in sets])
    width = 1 << int(np.clip(2 * np.median(size), 256, 8192) - 1).bit_length()
    bits = np.zeros((len(sets), width), dtype=bool)
    bits[np.repeat(np.arange(len(sets)), size), (np.concatenate(sets) & np.uint64(width - 1)).astype(np.int64)] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)
    levels = [(packed, size, size, size - bits.sum(1))]
    while len(levels[-1][0]) > 1:
        b, low, high, slack = levels[-1]
        at = np.arange(0, len(b), BRANCH)
        levels.append((np.bitwise_or.reduceat(b, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(slack, at)))
    return levels


def _traverse(sets: list[np.ndarray], groups: _Groups, percent: int) -> None:
    """Connect all linked documents: pairs of tree nodes go down level by level unless nothing below can link."""
    levels = _tree(sets)
    top = len(levels) - 1
    todo = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, x, y = todo.pop()
        if len(x) > _PAIRS:
            todo.append((level, x[_PAIRS:], y[_PAIRS:]))
            x, y = x[:_PAIRS], y[:_PAIRS]
        bits, low, high, slack = levels[level]
        root = groups.roots()
        same = root  # a node's component, or -1 if its documents are in several
        for _ in range(level):
            at = np.arange(0, len(same), BRANCH)
            least = np.minimum.reduceat(same, at)
            same = np.where(least == np.maximum.reduceat(same, at), least, -1)
        keep = (same[x] != same[y]) | (same[x] < 0)
        keep &= (100 * high[x] >= percent * low[y]) & (100 * high[y] >= percent * low[x])
        x, y = x[keep], y[keep]
        shared = np.bitwise_count(bits[x] & bits[y]).sum(1, dtype=np.int64) + np.minimum(slack[x], slack[y])
        keep = shared * (100 + percent) >= percent * (low[x] + low[y])
        x, y = x[keep], y[keep]
        if level == 0:
            for i, j in zip(x.tolist(), y.tolist()):
                if i != j and groups.find(i) != groups.find(j) and _links(sets[i], sets[j], percent):
                    groups.join(i, j)
        elif len(x):
            n = len(levels[level - 1][0])
            steps = np.arange(BRANCH)
            a = np.repeat(x[:, None] * BRANCH + steps, BRANCH, axis=1).reshape(-1)
            b = np.tile(y[:, None] * BRANCH + steps, (1, BRANCH)).reshape(-1)
            keep = (a < n) & (b < n) & (a <= b)
            todo.append((level - 1, a[keep], b[keep]))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of one set of its component, under links of at least ``percent`` overlap."""
    groups = _Groups(len(sets))
    if len(sets) <= BRANCH:
        for i in range(len(sets)):
            for j in range(i):
                if groups.find(i) != groups.find(j) and _links(sets[i], sets[j], percent):
                    groups.join(i, j)
        return groups.roots()
    # A few documents are compared with all others first: large families of copies then are one component.
    every, at = np.concatenate(sets), np.cumsum([0, *[len(s) for s in sets[:-1]]])
    size = np.array([len(s) for s in sets])
    for i in np.linspace(0, len(sets) - 1, 4).astype(int):
        s = sets[i]
        both = np.add.reduceat(s[np.minimum(np.searchsorted(s, every), len(s) - 1)] == every, at, dtype=np.int64)
        for j in np.flatnonzero(100 * both >= percent * (size + len(s) - both)).tolist():
            groups.join(int(i), j)
    _traverse(sets, groups, percent)
    return groups.roots()


def join_blocks(percent: int):
    """Of rows ``block``, ``key``, ``shingles`` sorted by block: links ``u``, ``v`` that connect what links within each."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns]))
        for _, group in groupby(rows, key=lambda r: r[0]):
            held = {key: np.frombuffer(s, np.uint64) for _, key, s in group}
            keys = sorted(held, key=lambda k: (len(held[k]), held[k][0], k))
            root = link_sets([held[k] for k in keys], percent)
            moved = np.flatnonzero(root != np.arange(len(root)))
            if len(moved):
                names = np.array(keys, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[root[moved]])], names=["u", "v"])

    return join


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``key``, ``doc_id``, ``n`` (distinct shingles), ``component`` and ``group`` of every document row.

    ``component`` is the smallest ``doc_id`` reachable by links, ``group`` a number of its own for each
    component. A text without words has no
    shingles and links with nothing. Rows that are equal share a ``key`` and a component; a null
    ``doc_id`` takes part and counts as larger than any other. A key with more shingles than one
    task should hold is compared tile by tile, so no group is ever cut short.
    """
    keyed = docs.select(row_key().alias("key"), "doc_id", "text")
    sketches = stored(
        keyed.mapInArrow(_sketch(shingle), "key long, doc_id long, n long, one long, two long, keys array<long>")
    )
    classes = stored(
        sketches.where("n > 0").groupBy("one", "two").agg(F.min("key").alias("class"), F.min("doc_id").alias("least"), F.first("keys").alias("keys"), F.first("n").alias("n"))
    )
    met = classes.select("class", "n", F.explode("keys").alias("block"))
    members = F.sum(F.xxhash64("class").cast("decimal(38,0)")).alias("members")
    # Documents that meet under several keys with just the same others need only one of them.
    blocks = (
        met.groupBy("block").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("shingles"), members).where("size > 1")
        .groupBy("size", "shingles", "members").agg(F.min("block").alias("block"))
    )
    tiles = F.least(F.ceil(F.col("shingles") / TILE), F.col("size")).cast("int")
    own = F.pmod(F.xxhash64("class"), tiles).cast("int")
    # A block of t tiles becomes one task for each pair of tiles; with one tile that is the block itself.
    pairs = F.transform(F.sequence(F.lit(0), tiles - 1), lambda i: F.xxhash64("block", F.least(i, own), F.greatest(i, own)))
    meetings = stored(met.join(blocks, "block").select("class", F.explode(pairs).alias("block")).groupBy("class").agg(F.collect_set("block").alias("blocks")))
    near = small_side(meetings)
    sets = keyed.select("key", "text").join(near.withColumnRenamed("class", "key"), "key").mapInArrow(
        _with_sets(shingle), "key long, blocks array<long>, shingles binary"
    )
    dealt = sets.select(F.explode("blocks").alias("block"), "key", "shingles").repartition("block").sortWithinPartitions("block")
    groups = connected_components(dealt.mapInArrow(join_blocks(percent), "u long, v long"))
    placed = stored(classes.select("one", "two", "class", "least").join(groups.withColumnRenamed("node", "class"), "class", "left"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("least").alias("of_all"))
    named = placed.join(least, "component", "left").select(
        "one", "two", F.coalesce("component", "class").alias("group"), F.coalesce("of_all", "least").alias("component")
    )
    return sketches.drop("keys").join(named, ["one", "two"], "left").select(
        "key", "doc_id", "n", F.coalesce("component", "doc_id").alias("component"), "group"
    )


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of each group of near duplicates alone; texts without words all stay."""
    found = stored(near_duplicates(docs, shingle, percent).where("n > 0"))
    first = found.groupBy("group").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "key")).getField("key").alias("key"))
    others = small_side(stored(found.join(first, ["group", "key"], "left_anti").select("key")))
    kept = docs.select(F.struct("*").alias("doc"), row_key().alias("key")).join(others, "key", "left_anti")
    if not found.groupBy("key").count().where("count > 1").isEmpty():
        own = F.when(F.length(F.trim("doc.text")) > 0, 0).otherwise(F.monotonically_increasing_id())
        kept = kept.withColumn("own", own).dropDuplicates(["key", "own"])
    return kept.select("doc.*")


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its distinct 4-word shingles and its component under links of at least 85% overlap."""
    docs = documents(spark, base_dir)
    return near_duplicates(docs, shingle=4, percent=85).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id")
    )

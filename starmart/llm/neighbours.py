"""Nearest vectors by inner product: cross-polytope hashing collects candidates, exact products rank them.

Each table turns all vectors by its own pseudo-random rotation (signs and fast Hadamard transforms)
and files a vector under the signed axis nearest to it. A query looks under many axes of each table,
nearest first. In 64 dimensions unrelated vectors are nearly orthogonal, so a query's twentieth
neighbour stands out little from the rest; the share of axes probed is set for that case.

Vectors are hashed by direction within classes of similar length, and a query searches every class,
so a few very long vectors don't change how the others are filed. Large bins are split into blocks
of bounded size, each of which meets all queries of its bin.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import stored

TABLES = 4
PROBED = 0.3125  # share of the signed axes of each table that a query looks under
NEAREST = 20
QUERY_EVERY = 20
SEED = 7
CLASSES = 2  # of lengths, for each doubling
FEW = 1000  # vectors of a class that need no hashing
BLOCK_BYTES = 32 << 20  # of vectors that a task holds at once
PRODUCTS = 1 << 22  # computed at once
KEPT = 50_000  # queries whose best are kept across blocks
SENT = 10_000  # rows
_HITS = "query_id long, ids binary, scores binary"


def rotate(x: np.ndarray, table: int, seed: int = SEED) -> np.ndarray:
    """Turn the rows of ``x`` (padded to a power of two) by three rounds of random signs and Hadamard transforms."""
    size = 1 << (x.shape[1] - 1).bit_length()
    y = np.zeros((len(x), size))
    y[:, : x.shape[1]] = x
    signs = np.random.default_rng([seed, table, size]).choice([-1.0, 1.0], (3, size))
    for s in signs:
        y *= s
        half = 1
        while half < size:
            pairs = y.reshape(len(y), size // (2 * half), 2, half)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(y), size)
            half *= 2
        y /= np.sqrt(size)
    return y


def _usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch by dimension, without null, zero and non-finite ones."""
    by_size: dict[int, tuple[list, list]] = {}
    for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        if v and None not in v:
            ids, rows = by_size.setdefault(len(v), ([], []))
            ids.append(i)
            rows.append(v)
    for ids, rows in by_size.values():
        x = np.array(rows, dtype=np.float64)
        good = np.isfinite(x).all(1) & (x != 0).any(1)
        if good.any():
            yield np.array(ids)[good], x[good]


def _fewest_copies(ids: np.ndarray, x: np.ndarray, most: int) -> np.ndarray:
    """Of equal vectors only the ``most`` smallest ids can be among the nearest; the positions of those."""
    order = np.lexsort([ids, *x.T])
    s = x[order]
    first = np.flatnonzero(np.append(True, (s[1:] != s[:-1]).any(1)))
    rank = np.arange(len(s)) - np.repeat(first, np.diff(first, append=len(s)))
    return order[rank < most]


def _directions(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``x`` at length 1, and the class of similar lengths that each is in."""
    largest = np.abs(x).max(1)
    x = x / largest[:, None]
    n = np.sqrt((x * x).sum(1))
    return x / n[:, None], np.rint(CLASSES * (np.log2(largest) + np.log2(n))).astype(np.int64)


def _axes(unit: np.ndarray, table: int) -> np.ndarray:
    """The signed axis of a table that each row is filed under."""
    y = rotate(unit, table)
    axis = np.abs(y).argmax(1)
    return axis + y.shape[1] * (y[np.arange(len(y)), axis] < 0)


def _census(tables: int, most: int):
    def census(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many vectors of each dimension and class of lengths are filed under each axis."""
        for batch in batches:
            for ids, x in _usable(batch):
                rows = _fewest_copies(ids, x, most + 1)
                unit, kind = (part[rows] for part in _directions(x))
                for t in range(tables):
                    at, n = np.unique(np.c_[kind, _axes(unit, t)], axis=0, return_counts=True)
                    same = np.ones(len(n), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (same * x.shape[1], at[:, 0], same * t, at[:, 1], n)], names=["size", "kind", "table", "axis", "n"])

    return census


class _Blocks:
    """Numbers the blocks that vectors are compared in: each bin is one block, or several if it is large.

    ``of[size][kind]`` holds the first block and the number of blocks by table and axis. A kind of
    few vectors is one bin without axes; the kind None stands for vectors of all lengths.
    """

    def __init__(self) -> None:
        self.of: dict[int, dict[int | None, tuple[np.ndarray, np.ndarray]]] = {}
        self.total = 0

    def add(self, size: int, kind: int | None, counts: np.ndarray) -> None:
        tiles = -(-counts // max(1, BLOCK_BYTES // (8 * size)))
        first = self.total + np.cumsum(tiles).reshape(tiles.shape) - tiles
        self.of.setdefault(size, {})[kind] = first, tiles
        self.total += int(tiles.sum())


def _file(blocks: _Blocks, probed: float, most: int):
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors go to one block of their bin in each table, queries to all blocks of the bins they look under."""
        for batch in batches:
            asking = np.array([i for i, asks in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()) if asks], np.int64)
            for ids, x in _usable(batch):
                kinds = blocks.of[x.shape[1]]
                vectors = pa.array([v.tobytes() for v in x], pa.binary())
                asks = np.flatnonzero(np.isin(ids, asking))
                rows = _fewest_copies(ids, x, most + 1)  # one more, as a query skips itself
                unit, kind = _directions(x)
                deal = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
                for t in range(max(len(first) for first, _ in kinds.values())):
                    axis = np.zeros(len(x), np.int64)
                    axis[rows] = _axes(unit[rows], t)
                    q = rotate(unit[asks], t)
                    looks = int(np.ceil(2 * q.shape[1] * probed))
                    near = np.argsort(np.concatenate([-q, q], axis=1), axis=1, kind="stable")[:, :looks]
                    for k, (first, tiles) in kinds.items():
                        if t >= len(first):
                            continue
                        mine = rows if k is None else rows[kind[rows] == k]
                        whole = first.shape[1] == 1
                        at = axis[mine] * (not whole)
                        yield from _rows(first[t, at] + deal[mine] % tiles[t, at], False, ids, vectors, mine)
                        under = near[:, :1] * 0 if whole else near
                        n = tiles[t, under].reshape(-1)
                        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                        yield from _rows(np.repeat(first[t, under].reshape(-1), n) + step, True, ids, vectors, np.repeat(np.repeat(asks, under.shape[1]), n))

    return file


def _rows(block: np.ndarray, asks: bool, ids: np.ndarray, vectors: pa.Array, at: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(at), SENT):
        part = at[i : i + SENT]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[i : i + SENT]), pa.array(np.full(len(part), asks)), pa.array(ids[part]), vectors.take(pa.array(part))],
            names=["block", "asks", "vec_id", "vector"],
        )


def _nearest(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``most`` of possibly repeated candidates, ties to the smaller id."""
    ids, at = np.unique(ids, return_index=True)
    order = np.lexsort([ids, -scores[at]])[:most]
    return ids[order], scores[at][order]


def _rank(most: int):
    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by block, filed vectors first; the best so far of some queries are kept across blocks."""
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        name, ids, held = None, [], []
        who, x = np.zeros(0, np.int64), np.zeros((0, 0))

        def look(queries: list[tuple[int, bytes]]) -> None:
            q = np.frombuffer(b"".join(v for _, v in queries)).reshape(len(queries), -1)
            for (query, _), own, score in zip(queries, q, q @ x.T):
                score[who == query] = -np.inf
                least = np.partition(score, -most)[-most] if len(score) > most else -np.inf
                best = np.flatnonzero((score >= least - 1e-9 * (1 + abs(least)) if np.isfinite(least) else True) & (who != query))
                exact = (x[best] * own).sum(1)
                old = found.get(query, (who[:0], exact[:0]))
                found[query] = _nearest(np.append(old[0], who[best]), np.append(old[1], exact), most)

        def hits() -> pa.RecordBatch:
            rows = [(q, i.tobytes(), s.tobytes()) for q, (i, s) in found.items() if len(i)]
            found.clear()
            columns = list(zip(*rows)) if rows else [[], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary()))], names=["query_id", "ids", "scores"]
            )

        for batch in batches:
            queries: list[tuple[int, bytes]] = []
            for block, asks, vec_id, vector in zip(*[c.to_pylist() for c in batch.columns]):
                if block != name:
                    if queries:
                        look(queries)
                    name, ids, held, queries = block, [], [], []
                    who, x = who[:0], x[:0]
                if not asks:
                    ids.append(vec_id)
                    held.append(vector)
                    continue
                if held:
                    who, x = np.array(ids), np.frombuffer(b"".join(held)).reshape(len(held), -1)
                    held = []
                if len(x):
                    queries.append((vec_id, vector))
                    if len(queries) * len(x) >= PRODUCTS:
                        look(queries)
                        queries = []
            if queries:
                look(queries)
            if len(found) >= KEPT:
                yield hits()
        yield hits()

    return rank


def _merge(most: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hits come sorted by query."""
        rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns]))
        out = []
        for query, hits in groupby(rows, key=lambda r: r[0]):
            _, ids, scores = zip(*hits)
            best = _nearest(np.frombuffer(b"".join(ids), np.int64), np.frombuffer(b"".join(scores)), most)
            out.append((np.full(len(best[0]), query), np.arange(1, len(best[0]) + 1, dtype=np.int32), *best))
            if len(out) == 1000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "rank", "vec_id", "score"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query_id", "rank", "vec_id", "score"])

    return merge


def _compared(vectors: DataFrame, blocks: _Blocks, probed: float, most: int) -> DataFrame:
    """The best ``most`` that each row with ``asks`` finds in its blocks."""
    filed = vectors.mapInArrow(_file(blocks, probed, most), "block long, asks boolean, vec_id long, vector binary")
    hits = filed.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(_rank(most), _HITS)
    return hits.repartition("query_id").sortWithinPartitions("query_id").mapInArrow(_merge(most), "query_id long, rank int, vec_id long, score double")


def _wanted(most: int, sizes: dict[int, int]):
    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many neighbours there are for each query, ``most`` at most."""
        for batch in batches:
            for ids, x in _usable(batch):
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.full(len(ids), min(most, sizes[x.shape[1]] - 1)))], names=["query_id", "wanted"])

    return wanted


def nearest_vectors(
    vectors: DataFrame, every: int = QUERY_EVERY, most: int = NEAREST, tables: int = TABLES, probed: float = PROBED, few: int = FEW
) -> DataFrame:
    """For each row of ``vec_id``, ``embedding`` whose id is divisible by ``every``: the ``most`` nearest other rows found.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision. Ties go to the smaller id. Null, empty and zero vectors and those with null or
    non-finite components neither ask nor are found; vectors of different dimensions never meet.
    Equal vectors are filed with their smallest ids only, as many as could be among the nearest.
    Up to ``few`` vectors of similar length are compared with every query. A query that finds less
    than ``most`` is compared with all vectors.
    """
    asks = (F.col("vec_id") % every == 0).alias("asks")
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), asks).where("vec_id is not null")
    census = v.mapInArrow(_census(tables, most), "size long, kind long, table long, axis long, n long")
    counts: dict[tuple[int, int], np.ndarray] = {}
    for size, kind, table, axis, n in census.groupBy("size", "kind", "table", "axis").agg(F.sum("n")).collect():
        counts.setdefault((size, kind), np.zeros((tables, 2 << (size - 1).bit_length()), np.int64))[table, axis] = n
    blocks, everything, sizes = _Blocks(), _Blocks(), Counter()
    for (size, kind), n in sorted(counts.items(), key=lambda c: c[0]):
        total = int(n[0].sum())
        sizes[size] += total
        blocks.add(size, kind, n if total > few else np.array([[total]]))
    for size, n in sizes.items():
        everything.add(size, None, np.array([[n]]))
    found = stored(_compared(v, blocks, probed, most))
    wanted = v.where("asks").mapInArrow(_wanted(most, dict(sizes)), "query_id long, wanted long")
    short = stored(
        wanted.join(found.groupBy("query_id").count(), "query_id", "left").where("coalesce(count, 0) < wanted").select("query_id")
    )
    if short.isEmpty():
        return found
    again = v.drop("asks").join(short.select(F.col("query_id").alias("vec_id"), F.lit(True).alias("asks")), "vec_id", "left")
    return found.join(short, "query_id", "left_anti").unionByName(_compared(again, everything, probed, most))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))

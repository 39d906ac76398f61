"""Short codes for vectors: each of several consecutive parts is replaced by its nearest entry in a codebook.

Codebooks are learned in rounds over all vectors. What decides a round is only which different parts
there are and how often each occurs, so equal parts are merged first and stay in sorted order, where they
form a trie: parts that begin alike lie next to each other. Squared distances to all entries are summed
along the trie, once for each common beginning; at a leaf the least one names the entry, and the leaf adds
its components to that entry's mean, as often as the part occurs.

The trie is walked depth first in runs of neighbouring leaves, so memory doesn't grow with the table.
All sums are of integers and exact, hence results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import small_side, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
LARGEST = 1 << 27  # components are held within this bound, so that no sum of squares overflows
RUN = 1024  # leaves looked at together


def whole_numbers(vector: str, scale: int = SCALE) -> Column:
    """Each component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))


def usable(vector: str) -> Column:
    """False for vectors that are null or hold a null, infinite or undefined component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))), F.lit(False))


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts``, which come sorted: the nearest row of ``book`` (the first of equally near ones) and its squared distance."""
    reach = 2 * max(int(np.abs(parts).max()), int(np.abs(book).max()))
    kind = np.int32 if parts.shape[1] * reach**2 < 1 << 31 else np.int64
    columns = book.T.astype(kind)
    entry, error = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for i in range(0, len(parts), RUN):
        run = parts[i : i + RUN].astype(kind)
        begins = np.zeros(len(run), dtype=bool)  # where a trie node of the present depth begins
        begins[0] = True
        far, above = np.zeros((1, len(book)), kind), np.zeros(len(run), np.int64)
        for d, column in enumerate(columns):
            begins[1:] |= run[1:, d] != run[:-1, d]
            at = np.flatnonzero(begins)
            step = run[at, d, None] - column
            step *= step
            step += far if len(far) == len(at) else far[above[at]]
            far, above = step, np.cumsum(begins) - 1
        least = far.argmin(1)
        entry[i : i + RUN], error[i : i + RUN] = least[above], far[np.arange(len(far)), least][above]
    return entry, error


def _matrix(values: pa.Array) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def _different(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different rows in order of their bytes, each row's place among them, and how often each occurs."""
    packed = np.ascontiguousarray(rows.astype(">i4")).view(np.dtype((np.void, 4 * rows.shape[1]))).reshape(-1)
    found, place, count = np.unique(packed, return_inverse=True, return_counts=True)
    return found, place, count


def _unpacked(found: np.ndarray) -> np.ndarray:
    return np.frombuffer(found.tobytes(), ">i4").reshape(len(found), -1).astype(np.int64)


def _split(parts: int):
    """The different parts of each batch with their counts."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for p, rows in enumerate(np.split(_matrix(batch.column("values")), parts, axis=1)):
                    found, _, count = _different(rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), p, np.int32)), pa.array([f.tobytes() for f in found], pa.binary()), pa.array(count.astype(np.int64))],
                        names=["part", "value", "count"],
                    )

    return split


def _sums(books: np.ndarray):
    """What the parts of a sorted shard add to each entry: ``part``, ``entry``, ``count`` and ``totals`` by component."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(books.shape[:2], np.int64)
        totals = np.zeros(books.shape, np.int64)
        for batch in batches:
            part = batch.column("part").to_numpy()
            for p in np.unique(part):
                mine = batch.slice(int(np.searchsorted(part, p)), int((part == p).sum()))
                rows = np.frombuffer(b"".join(mine.column("value").to_pylist()), ">i4").reshape(mine.num_rows, -1).astype(np.int64)
                times = mine.column("count").to_numpy()
                entry, _ = nearest_entries(rows, books[p])
                np.add.at(count[p], entry, times)
                np.add.at(totals[p], entry, rows * times[:, None])
        p, e = np.nonzero(count)
        if len(p):
            yield pa.RecordBatch.from_arrays(
                [pa.array(p), pa.array(e), pa.array(count[p, e]), pa.array(totals[p, e].tolist(), pa.list_(pa.int64()))],
                names=["part", "entry", "count", "totals"],
            )

    return sums


def _encode(books: np.ndarray):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = np.empty((batch.num_rows, len(books)), np.uint8), np.zeros(batch.num_rows, np.int64)
            for p, rows in enumerate(np.split(_matrix(batch.column("values")), len(books), axis=1)):
                found, place, _ = _different(rows)
                entry, far = nearest_entries(_unpacked(found), books[p])
                codes[:, p] = entry[place]
                error += far[place]
            text = codes.tobytes().hex()
            width = 2 * len(books)
            kept = batch.drop_columns(["values"])
            columns = [*kept.columns, pa.array([text[i : i + width] for i in range(0, len(text), width)]), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept.schema.names, "code", "error"])

    return encode


def numbered_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``values`` (see ``whole_numbers``) of all usable vectors, as long as the longest.

    Shorter vectors are filled up with zeros, and all of them to a multiple of ``parts``.
    """
    kept = vectors.where(usable("embedding")).select("vec_id", "label", whole_numbers("embedding", scale).alias("values"))
    longest = vectors.where(usable("embedding")).agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-max(longest, 1) // parts) * parts
    return kept.withColumn("values", F.concat("values", F.array_repeat(F.lit(0), F.lit(width) - F.size("values"))))


def learn_codebooks(numbered: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and component, learned from all rows of ``numbered``.

    They start as the parts of the ``entries`` smallest ``vec_id`` (fewer if there are fewer vectors). In
    each round every part goes to its nearest entry, and each entry becomes the mean of its parts, rounded
    down; an entry without any stays. Only the codebooks themselves pass through the driver.
    """
    first = numbered.orderBy(F.col("vec_id").asc_nulls_last(), "values").limit(entries).select("values").collect()
    if not first:
        return np.zeros((parts, 0, 1), np.int64)
    books = np.stack(np.split(np.array([r[0] for r in first], np.int64), parts, axis=1))
    different = numbered.select("values").mapInArrow(_split(parts), "part int, value binary, count long")
    trie = stored(different.repartitionByRange("part", "value").sortWithinPartitions("part", "value"))
    for _ in range(rounds):
        added = trie.mapInArrow(_sums(books), "part long, entry long, count long, totals array<long>")
        added = added.select("part", "entry", "count", F.posexplode("totals").alias("at", "total"))
        for r in added.groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("count").alias("count")).collect():
            books[r["part"], r["entry"], r["at"]] = r["total"] // r["count"]
    return books


def encoded_vectors(numbered: DataFrame, books: np.ndarray) -> DataFrame:
    """``numbered`` with ``code`` (two hex digits a part) and ``error`` (squared distance) in place of ``values``."""
    schema = numbered.drop("values").withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    return numbered.mapInArrow(_encode(books), schema)


def codebook_digest(books: np.ndarray) -> str:
    return sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per usable vector of ``embeddings``: its code, its error, the error of its whole label and a digest of the codebooks.

    Vectors without a label share one sum. Repeated ids and vectors keep a row each.
    """
    numbered = numbered_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    books = learn_codebooks(numbered)
    coded = stored(encoded_vectors(numbered, books))
    labels = small_side(stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))))
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))

"""Repeated passages: word sequences that occur more than once in a corpus are found and cut out.

Every position of every text starts a suffix, known by the hash of its first ``window`` words.
Suffixes are dealt out by ranges of these hashes, small enough for a group to fit in a task. Equal
hashes there are a repeat; overlapping repeats together make up the longest ones. No suffix tree is
built: what gets cut depends only on which sequences of ``window`` words occur twice.

Suffixes travel as packed arrays, one row for each part of the corpus and group. A part sends each
distinct sequence once, so a passage that a third of all documents share costs a group one entry
for each part, not one for each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import words as W
from starmart.llm.tables import documents, row_key, small_side, stored

WINDOW = 35
PART_BYTES = 2 << 20  # text hashed together in a task
GROUP_BYTES = 6 << 20  # text whose suffixes make up one group: about a million words
FEWEST_GROUPS = 1024

_PACKED = "prefix int, part long, hashes binary, places binary, keys binary, bounds binary, marked binary"
_MARKS = "part long, keys binary, bounds binary, marked binary"
_SPANS = "key long, starts array<int>, ends array<int>"


def _planes(a: np.ndarray) -> bytes:
    """The array's bytes, all first bytes before all second ones: equal high bytes then compress away."""
    return a.view(np.uint8).reshape(len(a), a.itemsize).T.tobytes()


def _unplanes(raw: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).reshape(-1).view(dtype)


def _rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _deal_suffixes(window: int, groups: int):
    names = ["prefix", "part", "hashes", "places", "keys", "bounds", "marked"]
    types = [pa.int32(), pa.int64(), *[pa.binary()] * 5]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text", PART_BYTES):
                found = W.words_of(part.column("text"))
                h = W.runs(found.hashes, window)
                left = np.repeat(found.bounds[1:], np.diff(found.bounds))[: len(h)] - np.arange(len(h))
                places = np.flatnonzero(left >= window).astype(np.uint32)
                if not len(places):
                    continue
                h = h[places]
                order = W.order_of(h)
                s = h[order]
                new = np.ones(len(s), dtype=bool)
                new[1:] = s[1:] != s[:-1]
                again = ~new
                again[:-1] |= ~new[1:]
                keys = part.column("key").to_numpy(zero_copy_only=False)
                name = int.from_bytes(blake2b(keys.tobytes(), digest_size=8).digest(), "little", signed=True)
                marked = np.sort(places[order[again]])
                rows = [(name % groups, name, None, None, keys.tobytes(), found.bounds.astype(np.uint32).tobytes(), marked.tobytes())]
                s, order = s[new], order[new]
                prefix = ((s >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
                cuts = np.searchsorted(prefix, np.arange(groups + 1))
                for g in np.flatnonzero(np.diff(cuts)):
                    own = np.sort(order[cuts[g] : cuts[g + 1]])
                    rows.append((int(g), name, _planes(h[own]), _planes(np.diff(places[own], prepend=np.uint32(0))), None, None, None))
                yield _rows(rows, names, types)

    return deal


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by prefix; only one group's suffixes are held at a time."""
    names, types = ["part", "keys", "bounds", "marked"], [pa.int64(), *[pa.binary()] * 3]
    rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns]))
    for _, group in groupby(rows, key=lambda r: r[0]):
        out, held = [], []
        for _, part, hashes, places, keys, bounds, marked in group:
            if hashes is None:
                out.append((part, keys, bounds, marked))
            else:
                held.append((part, _unplanes(hashes, np.uint64), places))
        if len(held) > 1:
            s = np.sort(np.concatenate([h for _, h, _ in held]))
            repeated = s[1:][s[1:] == s[:-1]]
            for part, h, places in held if len(repeated) else ():
                hit = repeated[np.minimum(np.searchsorted(repeated, h), len(repeated) - 1)] == h
                if hit.any():
                    where = np.cumsum(_unplanes(places, np.uint32), dtype=np.uint32)
                    out.append((part, None, None, where[hit].tobytes()))
        if out:
            yield _rows(out, names, types)


def _merge_spans(window: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*[c.to_pylist() for c in b.columns]))
        for _, group in groupby(rows, key=lambda r: r[0]):
            keys = bounds = None
            marks = []
            for _, k, b, m in group:
                marks.append(np.frombuffer(m, np.uint32))
                if k is not None:
                    keys, bounds = np.frombuffer(k, np.int64), np.frombuffer(b, np.uint32).astype(np.int64)
            at = np.unique(np.concatenate(marks)).astype(np.int64)
            if not len(at):
                continue
            doc = np.searchsorted(bounds, at, side="right") - 1
            new = np.ones(len(at), dtype=bool)
            new[1:] = (at[1:] > at[:-1] + window) | (doc[1:] != doc[:-1])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1
            owner = doc[first]
            change = np.flatnonzero(np.diff(owner, prepend=-1))
            offsets = pa.array(np.append(change, len(first)).astype(np.int32))
            starts = pa.array((at[first] - bounds[owner]).astype(np.int32))
            ends = pa.array((at[last] + window - bounds[owner]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[owner[change]]), pa.ListArray.from_arrays(offsets, starts), pa.ListArray.from_arrays(offsets, ends)],
                names=["key", "starts", "ends"],
            )

    return merge


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents hold words of a repeated sequence of ``window`` words: ``key`` (see ``row_key``), ``starts``, ``ends``.

    Spans are word positions, end exclusive, ascending and apart. Documents without any are left out.
    """
    keyed = docs.select(row_key().alias("key"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(FEWEST_GROUPS, size // GROUP_BYTES)
    dealt = keyed.mapInArrow(_deal_suffixes(window, groups), _PACKED)
    marks = dealt.repartition("prefix").sortWithinPartitions("prefix").mapInArrow(_find_repeats, _MARKS)
    spans = marks.repartition("part").sortWithinPartitions("part").mapInArrow(_merge_spans(window), _SPANS)
    return spans.dropDuplicates(["key"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        whole = pa.RecordBatch.from_arrays([*rows.columns, rows.column("doc").field("text")], names=[*rows.schema.names, "text"])
        for batch in W.slices(whole, "text", PART_BYTES):
            texts = batch.column("text")
            found = W.words_of(texts)
            n = np.diff(found.bounds)
            removed = np.zeros(batch.num_rows, dtype=np.int64)
            out = texts.to_pylist()
            _, at = W.text_bytes(texts)
            spans = zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist())
            for i, (starts, ends) in enumerate(spans):
                if starts:
                    kept, cursor = [], at[i]
                    for a, b in zip(starts, ends):
                        kept.append(found.data[cursor : found.starts[found.bounds[i] + a]])
                        cursor = found.ends[found.bounds[i] + b - 1]
                    kept.append(found.data[cursor : at[i + 1]])
                    out[i] = b"".join(x.tobytes() for x in kept).decode()
                    removed[i] = sum(ends) - sum(starts)
            doc = batch.column("doc")
            fields = [pa.array(out, pa.string()) if f.name == "text" else doc.field(f.name) for f in doc.type]
            columns = [pa.StructArray.from_arrays(fields, fields=list(doc.type)), pa.array(n.astype(np.int64)), pa.array(removed)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` with each word of a repeated ``window``-word sequence cut from its text, all copies alike.

    Returns ``doc`` (a struct with all columns, whatever their names), ``n_words`` and ``n_removed``. White
    space between the words kept stays as it was. A null text stays null and, like an empty one, has no
    words; a text shorter than the window never changes; a text of repeats alone ends up blank.
    Rows that are equal count as copies of each other. An empty table gives an empty one.
    """
    spans = small_side(stored(repeated_spans(docs, window)))
    joined = docs.select(row_key().alias("key"), F.struct("*").alias("doc")).join(spans, "key", "left").select("doc", "starts", "ends")
    schema = joined.select("doc", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.mapInArrow(_cut, schema)


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many lie in 35-word passages found elsewhere too, and a digest of the rest."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    rest = F.trim(F.regexp_replace(F.coalesce("doc.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(docs).select("doc.doc_id", "n_words", "n_removed", F.sha2(rest, 256).alias("kept_sha256"))

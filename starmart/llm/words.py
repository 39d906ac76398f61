"""Words of whole Arrow batches as NumPy arrays of 64-bit hashes, for operators that compare word sequences.

A word is a maximal run of characters other than space and the control characters tab to carriage
return. Null texts count as empty. Everything here is vectorised over a batch, in blocks of
bounded size, so the cost is a few nanoseconds a byte and memory follows the batch, not its
longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 18  # bytes hashed at a time
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: similar inputs get unrelated outputs."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTES[_SPACE] = 0
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]
# Words of letters and digits: all other ASCII characters separate them, and A-Z count as a-z.
ALPHANUMERIC = np.where([i > 127 or chr(i).isalnum() for i in range(256)], _FOLDED, np.uint64(0))
_MARK = np.isin(np.arange(256), [ord("."), ord(",")])
_LETTER = np.array([chr(i).isascii() and chr(i).isalpha() for i in range(256)])
_powers = np.cumprod(np.full(4096, _ODD, dtype=np.uint64))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.full(1 << int(n - 1).bit_length(), _ODD, dtype=np.uint64))
    return _powers


class Words(NamedTuple):
    """``hashes`` of all words in order; document ``i`` owns words ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's offsets in them; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]] if len(at) else raw[:0], at - at[0] if len(at) else np.zeros(1, np.int64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans ascend, do not overlap and have only white space between them."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + _BLOCK)))
        first = starts[i:j] - starts[i]
        value = table[data[starts[i] : ends[j - 1]]]
        gaps = np.diff(first, append=len(value))
        value *= _powers_to(int(gaps.max()))[np.arange(len(value)) - np.repeat(first, gaps)]
        out[i:j] = np.add.reduceat(value, first)
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def words_of(texts: pa.Array, fold_case: bool = False, split_marks: bool = False, table: np.ndarray | None = None) -> Words:
    """The words of every text.

    ``fold_case`` treats A-Z as a-z. ``split_marks`` makes a word of a single ``.`` or ``,`` that
    closes a word and follows an ASCII letter. A ``table`` of a number for each byte replaces the usual
    one: bytes with 0 separate words, and words of equal numbers are equal.
    """
    data, at = text_bytes(texts)
    inside = ~_SPACE[data] if table is None else (table != 0)[data]
    first = np.empty(len(data), dtype=bool)
    last = np.empty(len(data), dtype=bool)
    if len(data):
        first[0], last[-1] = inside[0], inside[-1]
        first[1:] = inside[1:] & ~inside[:-1]
        last[:-1] = inside[:-1] & ~inside[1:]
        edge = at[(at > 0) & (at < len(data))]  # a word never crosses from one text into the next
        first[edge] = inside[edge]
        last[edge - 1] = inside[edge - 1]
        if split_marks:
            mark = np.flatnonzero(last & _MARK[data])
            mark = mark[(mark > 0) & ~first[mark] & _LETTER[data[mark - 1]]]
            first[mark] = last[mark - 1] = True
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    hashes = hash_spans(data, starts, ends, table if table is not None else _FOLDED if fold_case else _BYTES)
    return Words(hashes, np.searchsorted(starts, at), starts, ends, data)


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position on (by doubling); the last ``n - 1`` positions have none."""
    if len(hashes) < n:
        return np.empty(0, dtype=np.uint64)
    span, h = 1, hashes
    while span * 2 <= n:
        h = mix(h[:-span] * _ODD + h[span:])
        span *= 2
    rest = n - span  # two overlapping runs identify the whole one
    return mix(h[: len(h) - rest] * _ODD + h[rest:]) if rest else h


def slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch with about ``size`` text bytes each (a longer text is a part of its own)."""
    length = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(length, dtype=np.int64) // size
    edges = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *edges], [*edges, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def order_of(hashes: np.ndarray) -> np.ndarray:
    """Positions in ascending order of hash, equal hashes adjacent and in their own order."""
    bits = np.uint64(max(1, int(len(hashes)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    order = (np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)) & low).astype(np.int64)
    h = hashes[order]
    if len(h) and (h[1:] < h[:-1]).any():  # different hashes with equal high bits
        return np.argsort(hashes, kind="stable")
    return order

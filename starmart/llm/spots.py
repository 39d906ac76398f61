"""Spot signatures: fingerprints of texts from short chains of content words that follow common words.

Common words (articles, prepositions, forms of "to be") stand all over running prose but hardly in
menus, lists and adverts. Each one opens a spot: the chain of the content words after it. A text's
fingerprint is the set of its chains, and two texts are as alike as these sets overlap (Jaccard).
Sets of very different size can't overlap much, so a search compares only neighbouring sizes.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import words as W
from starmart.llm.near import join_blocks
from starmart.llm.tables import documents, row_key
from starmart.operators.graph import connected_components

# Words that open a spot: the most frequent function words of English, German, French and Spanish.
ANTECEDENTS = (
    "a an the is are was be to of in on for with that this it as by or and "
    "der die das den dem des ein eine ist und zu mit von für auf im nicht "
    "le la les un une des du de et est que qui dans pour sur pas au "
    "el los las una del y en que por con es se su al para"
)
CHAIN = 2  # content words in a chain
LIKE = 0.8
PART_BYTES = 4 << 20


def _word_hashes(text: str) -> np.ndarray:
    return np.unique(W.words_of(pa.array([text]), fold_case=True).hashes)


_OPENERS = _word_hashes(ANTECEDENTS)


def spot_sets(texts: pa.Array, chain: int = CHAIN) -> list[np.ndarray]:
    """Each text's signatures as an ascending array of distinct 32-bit numbers.

    A text with words but without a complete spot gets one signature for all its words together, so
    that equal texts always have equal, non-empty sets; a text without words has an empty set.
    """
    found = W.words_of(texts, fold_case=True)
    h = found.hashes
    opens = _OPENERS[np.minimum(np.searchsorted(_OPENERS, h), len(_OPENERS) - 1)] == h
    content = h[~opens]
    chains = W.runs(content, chain)
    spot = np.flatnonzero(opens)
    after = spot - np.arange(len(spot))  # the content words before a spot
    text = np.searchsorted(found.bounds, spot, side="right") - 1
    before = np.append(0, np.cumsum(~opens))[found.bounds]
    whole = after + chain <= before[text + 1]
    after, text, spot = after[whole], text[whole], spot[whole]
    signature = (W.mix(chains[after] + h[spot]) >> np.uint64(32)).astype("<u4")
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    sets = [np.unique(signature[a:b]) for a, b in zip(cuts, cuts[1:])]
    for i in np.flatnonzero((np.diff(cuts) == 0) & (np.diff(found.bounds) > 0)):
        own = h[found.bounds[i] : found.bounds[i + 1]]
        sets[i] = (W.runs(own, len(own)) >> np.uint64(32)).astype("<u4")
    return sets


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 without comparing them if their sizes rule out ``least``."""
    few, many = (a, b) if len(a) < len(b) else (b, a)
    if not len(few):
        return float(len(many) == 0)
    if len(few) < least * len(many):
        return 0.0
    both = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
    return both / (len(a) + len(b) - both)


def encode_set(signatures: np.ndarray) -> str:
    return b64encode(signatures.tobytes()).decode()


def decode_set(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), "<u4")


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text", PART_BYTES):
            sets = spot_sets(part.column("text"))
            columns = [*part.columns, pa.array(map(encode_set, sets), pa.string()), pa.array(map(len, sets), pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, "_fingerprint", "_spots"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_fingerprint`` (the signature set as text) and ``_spots`` (its size)."""
    schema = docs.withColumns({"_fingerprint": F.lit(""), "_spots": F.lit(0)}).schema
    return docs.mapInArrow(_fingerprints, schema)


def _deal_by_size(percent: int):
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each size class a set can match in and each of the signatures of which two alike sets share one."""
        for batch in batches:
            blocks, keys, sets = [], [], []
            for key, fingerprint in zip(batch.column("key").to_pylist(), batch.column("_fingerprint").to_pylist()):
                own = decode_set(fingerprint).astype(np.uint64)
                n = len(own)
                classes = {int(np.log(size) / np.log(100 / percent) + 1e-9) for size in (n, n * 100 // percent)} if n else ()
                shared = np.sort(W.mix(own))[: n - -(-n * percent // 100) + 1]
                for size in classes:
                    blocks += (shared ^ np.uint64(size)).view(np.int64).tolist()
                    keys += [key] * len(shared)
                    sets += [own.tobytes()] * len(shared)
            columns = [pa.array(blocks, pa.int64()), pa.array(keys, pa.int64()), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "key", "shingles"])

    return deal


def alike_documents(docs: DataFrame, percent: int = int(100 * LIKE)) -> DataFrame:
    """``node`` and ``component`` (row keys, see ``row_key``) of documents whose fingerprints are alike, over any chain.

    Sets are dealt out by size class, then by the signatures of which two sets that are alike enough
    must share at least one; only there are they compared. Texts without words are alike to nothing.
    """
    marked = fingerprint_documents(docs.select(row_key().alias("key"), "text")).select("key", "_fingerprint")
    dealt = marked.mapInArrow(_deal_by_size(percent), "block long, key long, shingles binary")
    groups = dealt.repartition("block").sortWithinPartitions("block")
    return connected_components(groups.mapInArrow(join_blocks(percent), "u long, v long"))

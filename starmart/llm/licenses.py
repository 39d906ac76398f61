"""Licence notices in documents, found by diagonal voting.

Every run of three words of every document is joined with the runs of known notices. A hit votes for a
diagonal: the place in the document where the notice would begin. A notice that is there in full gets all
its votes on one diagonal; one with words added or left out gets them on a few neighbouring ones, which are
merged. What has enough votes is compared with the notice word by word.

Short phrases are notices like any other, but count only where all their words stand consecutively.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import words as W
from starmart.llm.tables import documents, row_key, small_side, stored

# Phrases that name a licence outright, and the licence's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Names of further licences, and the notices that licences ask to be copied into files, with their labels.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "under the bsd license": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the "
    "rights to use copy modify merge publish distribute sublicense and or sell copies of the software": "mit",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

RUN = 3  # words that are looked up together
SHIFT = 8  # words added or left out between two parts of a notice
SHARE = 0.8  # of a notice's words that must be there, in order
PART_BYTES = 4 << 20
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def _runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every run of words inside a text: the text's number, the run's first word and its hash."""
    found = W.words_of(texts, table=W.ALPHANUMERIC)
    h = W.runs(found.hashes, RUN)
    n = np.diff(found.bounds)
    owner = np.repeat(np.arange(len(n)), n)[: len(h)]
    at = np.arange(len(h)) - found.bounds[owner]
    whole = at + RUN <= n[owner]
    return owner[whole], at[whole], h[whole].view(np.int64)


def _runs_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in W.slices(batch, "text", PART_BYTES):
            owner, at, h = _runs(part.column("text"))
            keys = part.column("key").to_numpy()[owner]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(at.astype(np.int32)), pa.array(h)], names=["key", "at", "run"])


def _candidates(docs: DataFrame, notices: list[str], exact: int) -> DataFrame:
    """Per document with candidates: ``key`` and ``places``, each the notice's number and the words it may span."""
    owner, at, h = (x.tolist() for x in _runs(pa.array(notices)))
    known = docs.sparkSession.createDataFrame(list(zip(h, owner, at)), "run long, notice int, place int")
    size = [notice.count(" ") + 1 - RUN + 1 for notice in notices]
    runs = docs.select(row_key().alias("key"), "text").mapInArrow(_runs_of_documents, "key long, at int, run long")
    # Equal rows share a key and vote alike, so each place of a notice counts once on a diagonal.
    votes = runs.join(F.broadcast(known), "run").groupBy("key", "notice", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.size(F.collect_set("place")).alias("votes"), F.min("at").alias("first"), (F.max("at") + RUN).alias("end")
    )
    order = Window.partitionBy("key", "notice").orderBy("diagonal")
    apart = (F.col("notice") < exact) | (F.col("diagonal") - F.lag("diagonal", 1, -SHIFT - 1).over(order) > SHIFT)
    merged = votes.withColumn("group", F.sum(apart.cast("int")).over(order)).groupBy("key", "notice", "group").agg(
        F.sum("votes").alias("votes"), F.min("first").alias("first"), F.max("end").alias("end")
    )
    wanted = F.element_at(F.array(*map(F.lit, size)), F.col("notice") + 1)
    enough = F.when(F.col("notice") < exact, F.col("votes") == wanted).otherwise(2 * F.col("votes") >= wanted)
    return merged.where(enough).groupBy("key").agg(F.collect_list(F.struct("notice", "first", "end")).alias("places"))


def _verify(notices: list[str], labels: list[str], exact: int, kind: pa.DataType):
    """Compare each candidate with its notice word by word; ``share`` is the part of the notice that is there."""
    wanted = [notice.split() for notice in notices]

    def share(words: list[str], notice: int) -> float:
        if notice < exact:
            return float(words == wanted[notice])
        same = SequenceMatcher(None, words, wanted[notice], autojunk=False).get_matching_blocks()
        return sum(block.size for block in same) / len(wanted[notice])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column("doc")
            whole = pa.RecordBatch.from_arrays([doc, doc.field("text"), batch.column("places")], names=["doc", "text", "places"])
            for part in W.slices(whole, "text", PART_BYTES):
                texts = part.column("text")
                n = np.diff(W.words_of(texts, table=W.ALPHANUMERIC).bounds)
                found: list[list[dict]] = [[] for _ in range(part.num_rows)]
                for i, places in enumerate(part.column("places").to_pylist()):
                    if places:
                        words = WORD.findall(texts[i].as_py().translate(_CAPITALS))
                        for p in sorted(places, key=lambda p: (p["first"], p["notice"])):
                            there = share(words[p["first"] : p["end"]], p["notice"])
                            if there:
                                found[i].append(
                                    {"label": labels[p["notice"]], "exact": p["notice"] < exact, "first": p["first"], "end": p["end"], "share": there}
                                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), pa.array(n.astype(np.int64)), pa.array(found, kind)], names=["doc", "n_words", "notices"]
                )

    return verify


def license_notices(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc`` (a struct with all columns of ``docs``), ``n_words`` and ``notices`` of every row.

    A notice has a ``label``, spans the words from ``first`` up to but not including ``end``, and says which
    ``share`` of the known text is there. ``exact`` marks the ``phrases``, which are there in full; of other
    notices also those with a small share are given, for the caller to judge. Words are runs of letters,
    digits and characters beyond ASCII, regardless of the case of A-Z. Known texts are in lower case, of three words
    or more, with single spaces. A null or empty text has no words and no notices. Equal rows get equal results.
    """
    texts, labels = [*phrases, *notices], [*phrases.values(), *notices.values()]
    places = small_side(stored(_candidates(docs, texts, len(phrases))))
    item = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first", pa.int32()), ("end", pa.int32()), ("share", pa.float64())])
    found = "array<struct<label: string, exact: boolean, first: int, end: int, share: double>>"
    joined = docs.select(row_key().alias("key"), F.struct("*").alias("doc")).join(places, "key", "left").select("doc", "places")
    schema = joined.select("doc", F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(found).alias("notices")).schema
    return joined.mapInArrow(_verify(texts, labels, len(phrases), pa.list_(item)), schema)


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, the places of listed phrases, and the licences that phrases and notices name.

    ``score`` is the largest share of a known notice that the text holds: 1 for a phrase, 0 for none.
    """
    found = license_notices(documents(spark, base_dir).select("doc_id", "text"))
    exact = F.filter("notices", lambda n: n["exact"])
    sure = F.filter("notices", lambda n: n["share"] >= SHARE)
    listed = lambda notices: F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")
    return found.select(
        "doc.doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(exact["first"]).cast("long").alias("first_word"),
        F.array_max(exact["first"]).cast("long").alias("last_word"),
        listed(exact).alias("base_labels"),
        listed(sure).alias("labels"),
        F.least(F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0)), F.lit(1.0)).alias("score"),
    )

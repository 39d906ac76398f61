"""The trie of conversations against a dictionary of all prefixes, on chat turns made up for the test."""

import hashlib
import random

import pytest

from starmart.llm.conversations import gather_turns, prefix_trie, shared_turns

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def made_up_turns():
    r = random.Random(2)
    rows = []
    for c in range(900):
        # A third of all conversations are equal; the others branch off from a few openings.
        words = ["hello", "there", "friend"] if c % 3 == 0 else [str(r.randint(0, 2)) for _ in range(r.randint(1, 7))]
        rows += [(c, i, "user" if i % 2 == 0 else "assistant", w, "x") for i, w in enumerate(words)]
    rows += [(900, 1, "user", "b", "x"), (900, None, None, None, "x"), (900, 1, "user", "b", "x"), (None, 1, "user", "b", "x")]
    return rows


def plain_trie(rows):
    turns = {}
    for c, turn, role, text, _ in rows:
        if c is not None:
            turns.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(said)] for c, said in turns.items()}
    members = {}
    for c, path in sorted(paths.items()):
        for d in range(len(path) + 1):
            members.setdefault(tuple(path[:d]), []).append(c)
    out = set()
    for node, ids in members.items():
        under = [n for n in members if n[: len(node)] == node]
        leaf = lambda n: not any(len(m) == len(n) + 1 and m[:-1] == n for m in under)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        ends = ",".join(str(c) for c in ids if len(paths[c]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in under)
        parent = members[node[:-1]][0] if node else None
        out.add((ids[0], len(node), parent, len(ids), children, sum(map(leaf, under)), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_trie_matches_all_prefixes(spark, coalesce):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)  # without it there are several shards
    try:
        rows = made_up_turns()
        got = [tuple(r) for r in prefix_trie(gather_turns(spark.createDataFrame(rows, SCHEMA))).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    want = plain_trie(rows)
    assert len(got) == len(want) and set(got) == want


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(gather_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_shared_turns_counts_whole_turns():
    a, b = bytes(64), bytes(40) + b"x" * 24
    assert (shared_turns(a, b), shared_turns(a, a), shared_turns(a, a[:32]), shared_turns(b"", a)) == (2, 4, 2, 0)

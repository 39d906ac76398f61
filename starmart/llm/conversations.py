"""Prefix trie of conversations: which openings they share, and how much text storing each opening once saves.

A node is a distinct sequence of first turns; the conversations that start with it are its members.
Conversations are sorted by their turns and dealt to shards by ranges of that order, so a node's members
stand next to each other, and a third of all conversations being equal still spreads over many shards.

* The splitters between shards form a small trie of their own, the skeleton. Only its nodes can have
  members in several shards. It is sent to every task.
* A task walks its sorted shard once, with the open path as a stack, and finishes all other nodes.
* For a skeleton node it gives what it counted; these partial counts are then added up, and the skeleton,
  of at most one path per shard, is rolled up from its leaves to the root.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import small_side, stored

TURN = 16  # bytes of a turn in a path: 12 of a digest of role and text, 4 with the text's length
PIECE = 500  # most ids that are hashed, or sent on, at once
ROWS = 5_000  # rows given back at a time
NO_ENDS = sha256(b"").hexdigest()

_NODES = pa.schema(
    [("key", pa.binary()), ("parent_key", pa.binary())]
    + [(c, pa.int64()) for c in ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ids", pa.string()), ("ends_sha256", pa.string())]
)
_NODES_SQL = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ids string, ends_sha256 string"
)


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation: one short text per turn that stands for its role and text.

    ``conversations`` has a row per turn, with ``conv_id``, ``turn``, ``role``, ``text``. Turns are in
    order of ``turn``, null first, then of role and of a digest of the text, so repeated turn numbers do
    no harm. A null role or text counts as empty; rows without ``conv_id`` belong to no conversation. Texts
    are digested where they are read and never shuffled; a conversation becomes one row of 32 bytes a turn.
    """
    said = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    )
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    mark = F.concat(F.substring(digest, 1, 2 * (TURN - 4)), F.lpad(F.hex(F.length("text")), 8, "0"))
    turns = said.select("conv_id", F.struct("turn", "role", mark.alias("mark")).alias("said"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).getField("mark").alias("turns"))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // TURN
    low, high = 0, n // TURN  # a common start of low turns, none of high
    while high - low > 1:
        mid = (low + high) // 2
        if a[: mid * TURN] == b[: mid * TURN]:
            low = mid
        else:
            high = mid
    return low


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A shard's first and last path."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            path = batch.column("path")
            first, last = first if first is not None else path[0].as_py(), path[-1].as_py()
    if first is not None:
        yield pa.RecordBatch.from_arrays([pa.array([first], pa.binary()), pa.array([last], pa.binary())], names=["first", "last"])


class _Node:
    """An open node: what is known of it from the conversations seen so far."""

    __slots__ = ("path", "common", "least", "convs", "children", "leaves", "saved", "below", "ids", "hash")

    def __init__(self, path: bytes, common: bool):
        self.path, self.common = path, common
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.below: list[tuple] = []  # finished children, which wait for this node's smallest member
        self.ids: list[int] = []
        self.hash = None

    def join(self, least: int, convs: int) -> None:
        self.least = least if self.least is None or least < self.least else self.least
        self.convs += convs

    def hand_on(self, rows: list[tuple]) -> None:
        """Hash the ids of members that end here, or send them to where the whole node is hashed."""
        text = ",".join(map(str, self.ids))
        if self.common:
            rows.append((self.path, None, None, self.ids[0], None, 0, 0, 0, 0, text, None))
        elif self.hash is None:
            self.hash = sha256(text.encode())
        else:
            self.hash.update(f",{text}".encode())
        self.ids = []


def _saved(path: bytes, convs: int) -> int:
    return (convs - 1) * int.from_bytes(path[-4:], "big") if path else 0


def _finish(node: _Node, parent: _Node | None, rows: list[tuple]) -> None:
    """Close a node: give its children their parent, and hand its own row and counts to its parent."""
    if node.ids:
        node.hand_on(rows)
    if parent:
        parent.join(node.least, node.convs)
    rows += [(*r[:4], node.least, *r[5:]) for r in node.below]
    depth = len(node.path) // TURN
    if node.common:
        rows.append((node.path, None, depth, node.least, None, node.convs, node.children, node.leaves, node.saved, None, None))
        return
    leaves = node.leaves or 1
    saved = node.saved + _saved(node.path, node.convs)
    above = parent.path if parent.common else None
    row = (None, above, depth, node.least, None, node.convs, node.children, leaves, saved, None, node.hash and node.hash.hexdigest())
    (rows if parent.common else parent.below).append(row)
    parent.children += 1
    parent.leaves += leaves
    parent.saved += saved


def _walk(splitters: list[bytes]):
    """Of a shard sorted by path and id: finished nodes, and for nodes of the skeleton what the shard adds to them."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Node] = []
        rows: list[tuple] = []
        path = None
        for batch in batches:
            for conv, own in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
                if own != path:
                    keep = 0 if path is None else shared_turns(path, own) + 1
                    while len(stack) > keep:
                        node = stack.pop()
                        _finish(node, stack[-1] if stack else None, rows)
                    at = bisect_left(splitters, own)
                    common = max((shared_turns(own, s) for s in splitters[max(0, at - 1) : at + 1]), default=0)
                    stack += [_Node(own[: d * TURN], d <= common) for d in range(len(stack), len(own) // TURN + 1)]
                    path = own
                stack[-1].join(conv, 1)
                stack[-1].ids.append(conv)
                if len(stack[-1].ids) >= PIECE:
                    stack[-1].hand_on(rows)
                if len(rows) >= ROWS:
                    yield _batch(rows, _NODES)
                    rows = []
        while stack:
            node = stack.pop()
            _finish(node, stack[-1] if stack else None, rows)
        for i in range(0, len(rows), ROWS):
            yield _batch(rows[i : i + ROWS], _NODES)

    return walk


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key over its pieces of ids, which come sorted; only one piece is held at a time."""
    key = digest = None
    done: list[tuple] = []
    for batch in batches:
        for k, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
            if k == key:
                digest.update(f",{ids}".encode())
            else:
                if digest:
                    done.append((key, digest.hexdigest()))
                key, digest = k, sha256(ids.encode())
    if digest:
        done.append((key, digest.hexdigest()))
        yield _batch(done, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the counts of skeleton nodes to their parents'; nodes come in descending order, so children before parents."""
    waiting: dict[int, tuple[int, int, int]] = {}  # by depth: finished nodes whose parent is still to come
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            path, depth = r["key"], len(r["key"]) // TURN
            children, leaves, saved = waiting.pop(depth + 1, (0, 0, 0))
            children, leaves, saved = children + r["n_children"], leaves + r["n_leaves"] or 1, saved + r["saved_tokens"]
            saved += _saved(path, r["n_convs"])
            n, a, b = waiting.get(depth, (0, 0, 0))
            waiting[depth] = (n + 1, a + leaves, b + saved)
            above = path[:-TURN] if path else None
            rows.append((path, above, depth, r["conv_id"], None, r["n_convs"], children, leaves, saved, None, r["ends_sha256"]))
        if rows:
            yield _batch(rows, _NODES)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The trie of ``conversations`` (``conv_id``, ``turns``; see ``gather_turns``), one row per node.

    ``conv_id`` is the node's smallest member, and with ``depth`` (turns) its name; ``parent_conv_id`` is
    null for the root, which has no turns and all members. ``n_convs``, ``n_children`` and ``n_leaves``
    count members, children and the childless nodes below (a childless node itself). ``saved_tokens`` is
    what storing each shared text once saves in the subtree, in characters. ``ends_sha256`` digests the ids
    of members that have no further turn, ascending and joined by commas. Without conversations there are
    no rows. Equal ids count as so many members. Other columns are ignored.
    """
    paths = conversations.where("conv_id is not null").select("conv_id", F.unhex(F.array_join("turns", "")).alias("path"))
    shards = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))
    edges = sorted(tuple(r) for r in shards.mapInArrow(_edges, "first binary, last binary").collect())
    # Of a splitter only the turns that both sides share can lead to a node of several shards.
    splitters = sorted({bytes(b[: shared_turns(a, b) * TURN]) for (_, a), (b, _) in zip(edges, edges[1:])})
    nodes = stored(shards.mapInArrow(_walk(splitters), _NODES_SQL))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    counted = nodes.where("key is not null").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *sums)
    pieces = nodes.where("ids is not null").select("key", "conv_id", "ids").repartition("key").sortWithinPartitions("key", "conv_id")
    skeleton = counted.join(pieces.mapInArrow(_hash_ends, "key binary, ends_sha256 string"), "key", "left")
    rolled = stored(skeleton.repartition(1).sortWithinPartitions(F.desc("key")).mapInArrow(_roll_up, _NODES_SQL))
    parents = small_side(rolled.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    whole = nodes.where("key is null").unionByName(rolled).join(parents, "parent_key", "left")
    return whole.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )

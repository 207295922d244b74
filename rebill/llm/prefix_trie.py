"""Trie of conversations by their turns, built from adaptive radix trees.

Each turn becomes an id of ``WIDTH`` bytes, so a conversation is a string of
bytes, and conversations that start alike share its first bytes.  Spark sorts
the strings by range.  Each task reads its range in runs of up to ``RUN_KEYS``
different conversations and builds a radix tree for each run.  The tree joins
bytes without a branch into one path and keeps children in a layout that grows
with their number.  Only depths at which a whole turn ends become nodes.

Two neighbouring runs share the nodes at the start of one's last and the
other's first conversation, and no others.  Those few are written apart, summed
and corrected for having been counted in each run, so a first turn that a third
of all conversations share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebill.session import materialize

WIDTH = 16  # bytes of a turn id, enough to tell any number of turns apart
RUN_KEYS = 50_000
ROWS_AT_ONCE = 10_000
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Listed:
    """Up to 16 children: their first bytes in a row, to be searched."""

    LIMIT = 16

    def __init__(self) -> None:
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> Node | None:
        at = self.bytes.find(byte)
        return None if at < 0 else self.nodes[at]

    def put(self, byte: int, node: Node) -> None:
        at = self.bytes.find(byte)
        if at < 0:
            self.bytes.append(byte)
            self.nodes.append(node)
        else:
            self.nodes[at] = node


class Indexed:
    """Up to 48 children: a table from each byte to a place in a short list."""

    LIMIT = 48

    def __init__(self) -> None:
        self.places, self.nodes = bytearray(256), []

    def get(self, byte: int) -> Node | None:
        place = self.places[byte]
        return self.nodes[place - 1] if place else None

    def put(self, byte: int, node: Node) -> None:
        place = self.places[byte]
        if place:
            self.nodes[place - 1] = node
        else:
            self.nodes.append(node)
            self.places[byte] = len(self.nodes)


class Direct:
    """Any number of children: one place for each byte."""

    LIMIT = 256

    def __init__(self) -> None:
        self.slots: list[Node | None] = [None] * 256

    @property
    def nodes(self) -> list[Node]:
        return [node for node in self.slots if node]

    def get(self, byte: int) -> Node | None:
        return self.slots[byte]

    def put(self, byte: int, node: Node) -> None:
        self.slots[byte] = node


LARGER = {Listed: Indexed, Indexed: Direct}


class Entry:
    """One distinct conversation: ``n`` copies, the smallest id among them, the
    sizes of its turns and a digest of all ids."""

    __slots__ = ("key", "conv_id", "sizes", "n", "digest")

    def __init__(self, key: bytes, conv_id: int, sizes: list[int]) -> None:
        self.key, self.conv_id, self.sizes = key, conv_id, sizes
        self.n, self.digest = 1, hashlib.sha256(b"%d" % conv_id)

    def add(self, conv_id: int) -> None:
        self.n += 1
        self.digest.update(b",%d" % conv_id)


class Node:
    """A part of a key without a branch, and what follows it."""

    __slots__ = ("path", "entry", "children")

    def __init__(self, path: bytes, entry: Entry | None = None) -> None:
        self.path, self.entry, self.children = path, entry, Listed()

    def put(self, node: Node) -> None:
        if len(self.children.nodes) == self.children.LIMIT and not self.children.get(node.path[0]):
            grown = LARGER[type(self.children)]()
            for child in self.children.nodes:
                grown.put(child.path[0], child)
            self.children = grown
        self.children.put(node.path[0], node)


def _shared(a: bytes, b: bytes) -> int:
    """Number of bytes that ``a`` and ``b`` start with alike."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    return size - ((int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])).bit_length() + 7) // 8


class RadixTree:
    def __init__(self) -> None:
        self.root = Node(b"")

    def insert(self, entry: Entry) -> None:
        """Adds a key that isn't there yet."""
        node, rest = self.root, entry.key
        while rest:
            child = node.children.get(rest[0])
            if child is None:
                node.put(Node(rest, entry))
                return
            same = _shared(child.path, rest)
            if same < len(child.path):  # split the path where the keys part
                upper = Node(child.path[:same])
                child.path = child.path[same:]
                upper.put(child)
                node.put(upper)
                child = upper
            node, rest = child, rest[same:]
        node.entry = entry

    def parents_first(self) -> list[tuple[Node, int, int]]:
        """Every node with the place of its parent in this list and the number
        of bytes before it."""
        found, waiting = [], [(self.root, -1, 0)]
        while waiting:
            node, above, start = waiting.pop()
            waiting += [(child, len(found), start + len(node.path)) for child in node.children.nodes]
            found.append((node, above, start))
        return found


@dataclass
class Part:
    """Sums over conversations that share a path, and the nodes that still wait
    for their parent.  ``edge``: the run's first or last conversation is here."""

    entry: Entry
    conv_id: int
    n: int
    edge: bool
    leaves: int = 0
    saved: int = 0
    heads: list[int] = field(default_factory=list)

    def add(self, other: Part) -> None:
        self.conv_id = min(self.conv_id, other.conv_id)
        self.n += other.n
        self.edge |= other.edge
        self.leaves += other.leaves
        self.saved += other.saved
        self.heads += other.heads


SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = ("conv_id", "depth", *SUMS, "ends_sha256", "prefix", "parent_prefix", "parent_conv_id")
WRITTEN = (
    "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "prefix binary, parent_prefix binary, parent_conv_id long, part long, run long, "
    "first_key binary, last_key binary, last_sizes array<long>"
)
FIXES = "prefix binary, n_convs long, n_children long, n_leaves long, saved_tokens long"


def _prefix(key: bytes, depth: int) -> bytes:
    return hashlib.md5(key[: depth * WIDTH]).digest()


def turn_nodes(tree: RadixTree, edges: tuple[Entry, Entry]) -> pd.DataFrame:
    """The nodes of one run, whose first and last conversation are ``edges``.
    Only nodes on the way to these have a ``prefix``, and only their children a
    ``parent_prefix`` in place of ``parent_conv_id``."""
    order = tree.parents_first()
    parts: list[Part | None] = [None] * len(order)
    rows: list[list] = []
    for place in range(len(order) - 1, -1, -1):
        node, above, start = order[place]
        part, entry, end = parts[place], node.entry, start + len(node.path)
        if entry:
            own = Part(entry, entry.conv_id, entry.n, entry in edges)
            if part:
                own.add(part)
            part = own
        for depth in range(end // WIDTH, start // WIDTH if place else -1, -1):
            part.leaves = part.leaves or 1
            part.saved += (part.n - 1) * int(part.entry.sizes[depth - 1]) if depth else 0
            ends = entry.digest.hexdigest() if entry and depth * WIDTH == end else None
            prefix = _prefix(part.entry.key, depth) if part.edge else None
            for head in part.heads:
                rows[head][-2:] = (prefix, None) if prefix else (None, part.conv_id)
            rows.append([part.conv_id, depth, part.n, len(part.heads), part.leaves, part.saved, ends, prefix, None, None])
            part.heads = [len(rows) - 1]
        if place:
            if parts[above]:
                parts[above].add(part)
            else:
                parts[above] = part
        parts[place] = None
    return pd.DataFrame(rows, columns=list(NODE))


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of each run of sorted conversations, then the run's own row."""
    part, run = TaskContext.get().partitionId(), 0
    tree, first, last, keys = RadixTree(), None, None, 0

    def finished() -> Iterator[pd.DataFrame]:
        tree.insert(last)
        nodes = turn_nodes(tree, (first, last)).assign(first_key=None, last_key=None, last_sizes=None)
        edge = dict.fromkeys(NODE) | {"first_key": first.key, "last_key": last.key, "last_sizes": last.sizes}
        for i in range(0, len(nodes), ROWS_AT_ONCE):
            yield nodes.iloc[i : i + ROWS_AT_ONCE].assign(part=part, run=run)
        yield pd.DataFrame([edge]).assign(part=part, run=run)

    for batch in batches:
        for key, conv_id, sizes in zip(batch["key"], batch["conv_id"].tolist(), batch["sizes"]):
            if last and key == last.key:
                last.add(conv_id)
                continue
            if keys == RUN_KEYS:
                yield from finished()
                tree, first, last, keys, run = RadixTree(), None, None, 0, run + 1
            if last:
                tree.insert(last)
            last = Entry(key, conv_id, sizes)
            first, keys = first or last, keys + 1
    if last:
        yield from finished()


def _corrections(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What neighbouring runs counted twice: the nodes on the turns that one's
    last and the next one's first conversation share."""
    for batch in batches:
        for last, sizes, first in zip(batch["last_key"], batch["last_sizes"], batch["first_key"]):
            rows, saved = [], 0
            shared = _shared(last, first) // WIDTH
            continued = shared * WIDTH == len(last)  # so the last conversation ends at no leaf
            for depth in range(shared, -1, -1):
                saved += int(sizes[depth - 1]) if depth else 0
                rows.append((_prefix(last, depth), 0, -int(depth < shared), -int(continued), saved))
            yield pd.DataFrame(rows, columns=["prefix", *SUMS])


def conversation_keys(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``key`` (ids of all turns in one binary string) and ``sizes``
    (code points of their texts)."""

    def turn_id(turn: Column) -> Column:
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        return F.substring(F.sha2(F.concat_ws(":", F.length(role), role, text), 256), 1, 2 * WIDTH)

    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.unhex(F.array_join(F.transform(turns, turn_id), "")).alias("key"),
        F.transform(turns, lambda turn: F.coalesce(F.length(turn["text"]), F.lit(0)).cast("long")).alias("sizes"),
    )


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Nodes of the trie of ``conversations`` (``conv_id`` and ``turns``, an array
    of structs with ``role`` and ``text``): one for each distinct sequence of
    first turns, with the root for none.

    Columns: ``conv_id`` (the smallest that starts so), ``depth`` (turns),
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (childless nodes from here on), ``saved_tokens`` (code points that
    need not be stored again from here on) and ``ends_sha256`` (digest of the
    ids of conversations that end here, ascending, joined by commas).

    A null role or text counts as empty, and null ``turns`` as none.  Repeated
    rows count each.  Rows without conv_id are left out.  Without conversations
    there are no nodes.
    """
    keys = materialize(conversation_keys(conversations), "conversation-keys")
    sorted_keys = keys.repartitionByRange("key").sortWithinPartitions("key", "conv_id")
    written = materialize(sorted_keys.mapInPandas(_runs, WRITTEN), "trie-runs")

    in_order = Window.orderBy("first_key")  # one row for each run
    runs = written.where("first_key is not null")
    neighbours = runs.select("first_key", *[F.lag(c).over(in_order).alias(c) for c in ("last_key", "last_sizes")])
    fixes = neighbours.where("last_key is not null").mapInPandas(_corrections, FIXES)

    nodes = written.where("depth is not null")
    edge = nodes.where("prefix is not null")
    merged = edge.unionByName(fixes, allowMissingColumns=True).groupBy("prefix").agg(
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent_prefix", "ends_sha256")],
        *[F.sum(c).alias(c) for c in SUMS],
    )
    merged = materialize(merged, "trie-edges")
    smallest = merged.select(F.col("prefix").alias("parent_prefix"), F.col("conv_id").alias("found"))
    # Joined by run as well, so that a node with very many children is no single key.
    in_run = edge.select("part", "run", F.col("prefix").alias("parent_prefix")).join(smallest, "parent_prefix")
    inner = nodes.where("prefix is null")
    below_edge = inner.where("parent_prefix is not null").join(in_run, ["part", "run", "parent_prefix"])

    def result(rows: DataFrame, parent: str) -> DataFrame:
        ends = F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")
        return rows.select("conv_id", "depth", F.col(parent).alias("parent_conv_id"), *SUMS, ends)

    return (
        result(inner.where("parent_prefix is null"), "parent_conv_id")
        .unionAll(result(below_edge, "found"))
        .unionAll(result(merged.join(smallest, "parent_prefix", "left"), "found"))
    )

"""The tree of beginnings that conversations share.

A node is a distinct sequence of first turns.  Training once on each node instead of once
on each conversation saves the repeated turns.

Conversations are sorted by their beginnings, so that every node's members lie side by
side.  Neighbours share some number of first turns.  Each task takes these links deepest
first and joins the neighbours in a union-find: what is joined at a depth is a node where
paths meet.  Only nodes that hold the task's first or last conversation can go on in
another task.  Their parts are contracted to one row each, added up across tasks and put
under each other in a last small step.

A beginning is known by a 128-bit digest of its turns' roles and texts.

Defined cases: turns without a number come first; turns with equal numbers are ordered by
role, then text, and repeated rows stay.  A null role or text is empty.  Rows without a
``conv_id`` are left out.  Without conversations there are no nodes, not even the root.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelserve.llm.storage import stored
from modelserve.operators.joins import join_small

PATHS = "conv_id bigint, path array<binary>, sizes array<bigint>"
# ``path`` and ``above`` are the digests of a node and its parent, ``size`` the length of its
# last text.  For an open node, ``n_children``, ``n_leaves`` and ``saved`` cover only what
# is closed below it in one task, and ``ends`` lists the conversations that end in it.
NODES = (
    "path binary, above binary, depth bigint, size bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved bigint, is_open boolean, ends array<bigint>, ends_sha256 string"
)
ROOT = b""
ROWS = 10_000


def _digest_of_ids(ids: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(rows, ROWS)):
        yield pa.RecordBatch.from_pylist(some, schema=schema)


def paths(turns: DataFrame) -> DataFrame:
    """Per conversation, the digest of each of its beginnings, and each turn's length."""
    schema = to_arrow_schema(StructType.fromDDL(PATHS))

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        own = None
        for batch in batches:
            for conv_id, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if own is None or conv_id != own["conv_id"]:
                    if own is not None:
                        yield own
                    own = {"conv_id": conv_id, "path": [], "sizes": []}
                before = own["path"][-1] if own["path"] else ROOT
                name = role.encode()
                turn = b"%s%d,%s%s" % (before, len(name), name, text.encode())
                own["path"].append(hashlib.blake2b(turn, digest_size=16).digest())
                own["sizes"].append(len(text))
        if own is not None:
            yield own

    ordered = (
        turns.where("conv_id IS NOT NULL")
        .select(
            F.col("conv_id").cast("bigint"), "turn",
            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )
    rows = ordered.select("conv_id", "role", "text")
    return rows.mapInArrow(lambda batches: _batches(conversations(batches), schema), PATHS)


class _Forest:
    """The nodes above sorted conversations, joined from the deepest link up.

    The lists have an entry for each conversation; those at a group's first conversation
    describe the group's topmost node so far.
    """

    def __init__(self, conv_ids: list[int], paths: list[list[bytes]], sizes: list[list[int]]) -> None:
        n = len(conv_ids)
        self.paths, self.sizes = paths, sizes
        self.group = list(range(n))
        self.depth = list(map(len, paths))
        self.least = list(conv_ids)
        self.members = [1] * n
        self.children, self.leaves, self.saved = [0] * n, [0] * n, [0] * n
        self.below: list[list[dict]] = [[] for _ in range(n)]  # rows of its children
        self.ends = [[conv_id] for conv_id in conv_ids]
        self.is_open = [i in (0, n - 1) for i in range(n)]

    def _find(self, i: int) -> int:
        while self.group[i] != i:
            self.group[i] = i = self.group[self.group[i]]
        return i

    def _rise(self, i: int, depth: int) -> Iterator[dict]:
        """Finish the nodes of group ``i`` that lie deeper than ``depth``."""
        while self.depth[i] > depth:
            yield from self._finish(i)

    def _finish(self, i: int) -> Iterator[dict]:
        """Give the rows of the topmost node's children, which wait for their parent's
        least member, and go one turn up."""
        depth, is_open = self.depth[i], self.is_open[i]
        size = self.sizes[i][depth - 1] if depth else 0
        saved = self.saved[i] + (0 if is_open else (self.members[i] - 1) * size)
        leaves = self.leaves[i] if self.children[i] or is_open else 1
        for row in self.below[i]:
            yield row if is_open else row | {"parent_conv_id": self.least[i]}
        own = {
            "path": self.paths[i][depth - 1] if depth else ROOT,
            "above": (self.paths[i][depth - 2] if depth > 1 else ROOT) if depth else None,
            "depth": depth, "size": size, "conv_id": self.least[i], "parent_conv_id": None,
            "n_convs": self.members[i], "n_children": self.children[i], "n_leaves": leaves, "saved": saved,
            "is_open": is_open, "ends": self.ends[i] if is_open else None,
            "ends_sha256": None if is_open else _digest_of_ids(self.ends[i]),
        }
        self.below[i], self.ends[i], self.depth[i] = [own], [], depth - 1
        closed = not is_open
        self.children[i], self.leaves[i], self.saved[i] = int(closed), leaves * closed, saved * closed

    def nodes(self) -> Iterator[dict]:
        shared = []
        for a, b in zip(self.paths, self.paths[1:]):
            low, high = 0, min(len(a), len(b))
            while low < high:  # equal digests mean equal beginnings
                middle = (low + high + 1) // 2
                low, high = (middle, high) if a[middle - 1] == b[middle - 1] else (low, middle - 1)
            shared.append(low)
        for link in sorted(range(len(shared)), key=lambda i: -shared[i]):
            a, b = self._find(link), self._find(link + 1)
            yield from self._rise(a, shared[link])
            yield from self._rise(b, shared[link])
            self.group[b] = a
            self.least[a] = min(self.least[a], self.least[b])
            self.is_open[a] |= self.is_open[b]
            for own in (self.members, self.children, self.leaves, self.saved, self.below, self.ends):
                own[a] += own[b]
        yield from self._rise(0, 0)
        yield from self._finish(0)
        yield from self.below[0]


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversation ids, which come sorted; only the digest's
    state is held, so any number of copies may end in a node."""
    path, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([digest.hexdigest()])], ["path", "ends_sha256"])

    for batch in batches:
        for own, conv_id in zip(batch["path"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if own == path:
                digest.update(b",%d" % conv_id)
                continue
            if digest is not None:
                yield row()
            path, digest = own, hashlib.sha256(b"%d" % conv_id)
    if digest is not None:
        yield row()


def _close(nodes: list[dict]) -> list[dict]:
    """Put the open nodes under each other, the deepest first."""
    by_path = {node["path"]: node | {"open_children": 0} for node in nodes}
    for node in sorted(by_path.values(), key=lambda node: -node["depth"]):
        node["n_children"] += node.pop("open_children")
        node["n_leaves"] = node["n_leaves"] if node["n_children"] else 1
        node["saved"] += (node["n_convs"] - 1) * node["size"]
        parent = by_path.get(node["above"])
        if parent is not None:
            parent["open_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved"] += node["saved"]
            node["parent_conv_id"] = parent["conv_id"]
    return list(by_path.values())


def shared_beginnings(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """A row per node of the tree over ``turns`` (conv_id, turn, role, text).

    ``members`` may name further conversations (conv_id) that have no turns; they end in
    the root.  Returns ``conv_id``, the node's smallest conversation; ``depth``, its turns;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the nodes without
    children at or below it; ``saved_tokens``, the characters saved at or below it by
    keeping each node's last text once; and ``ends_sha256``, a digest of the conversations
    that end in it.
    """
    spark = turns.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(NODES))
    found = stored(paths(turns), "conversation-paths")
    if members is not None:
        others = members.select(F.col("conv_id").cast("bigint")).distinct().join(found, "conv_id", "left_anti")
        empty = [F.array().cast("array<binary>"), F.array().cast("array<bigint>")]
        found = found.union(others.where("conv_id IS NOT NULL").select("conv_id", *empty))

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.Table.from_batches(batches, path_schema)
        if own.num_rows:
            forest = _Forest(*(own[c].to_pylist() for c in ("conv_id", "path", "sizes")))
            yield from _batches(forest.nodes(), schema)

    path_schema = to_arrow_schema(found.schema)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = found.repartitionByRange(partitions, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(ordered.mapInArrow(grow, NODES), "conversation-nodes")

    # Open nodes: at most those of two conversations per task.
    parts = nodes.where("is_open")
    merged = parts.groupBy("path", "above", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("bigint").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")],
    )

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield from _batches(iter(_close(rows)), open_schema)

    open_schema = to_arrow_schema(merged.schema)
    closed_up = merged.repartition(1).mapInArrow(close, merged.schema)
    ends = parts.select("path", F.explode("ends").alias("conv_id")).repartition("path")
    digests = ends.sortWithinPartitions("path", "conv_id").mapInArrow(_digest_ends, "path binary, ends_sha256 string")
    spine = stored(closed_up.join(digests, "path", "left"), "conversation-spine")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    above = spine.select(F.col("path").alias("above"), F.col("conv_id").alias("_parent"))
    inner = join_small(nodes.where("NOT is_open"), above, "above", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_parent")
    )
    spine = spine.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    return inner.select(*columns).union(spine.select(*columns)).withColumnRenamed("saved", "saved_tokens")

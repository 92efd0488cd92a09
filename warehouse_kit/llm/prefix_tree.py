"""The tree of shared beginnings of conversations, built from its leaves to its root.

A node stands for one sequence of turns that some conversation starts with.  Conversations are sorted, so
that equal beginnings lie together.  From its full length on, each one loses its last turn again and again;
what becomes equal to the beginning of the next conversation, or to one that ended there, is merged with it.
So all totals of a subtree are ready when its top is found, in one pass over the conversations.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from warehouse_kit.llm.mixing import word_count
from warehouse_kit.llm.storage import stored
from warehouse_kit.session import ship_package

#: A conversation's path has one step of so many bytes for each turn: what tells the turn, then its words.
STEP_BYTES = 20

_ID_BYTES = 1 << 16  # of joined ids in one row


def _step(role: Column, text: Column) -> Column:
    """Digest of role and text, and the text's number of words."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    return F.concat(digest, F.unhex(F.lpad(F.hex(word_count(text)), 8, "0")))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, path`` of every conversation, turns in order."""
    steps = turns.select(F.col("conv_id").cast("long"), "turn", _step(F.col("role"), F.col("text")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    path = F.expr("listagg(step) WITHIN GROUP (ORDER BY turn NULLS FIRST, step)")
    return steps.groupBy("conv_id").agg(F.coalesce(path, F.lit(b"")).alias("path"))


def _endings(paths: DataFrame) -> DataFrame:
    """``path, conv_id, n_convs, ends_sha256`` of each different whole conversation.

    The digest is of the ids in ascending order, comma-joined.  Tasks sort and join ranges of ids; what is
    left for a path's one task is to digest long strings, one after the other.
    """

    def join_ids(batches):
        path, ids, size = None, [], 0

        def row():
            return pa.RecordBatch.from_pydict({"path": [path], "conv_id": [ids[0]], "n": [len(ids)], "ids": [",".join(map(str, ids))]}, joined)

        for batch in batches:
            for conv_id, its_path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if ids and (its_path != path or size > _ID_BYTES):
                    yield row()
                    ids, size = [], 0
                path = its_path
                ids.append(conv_id)
                size += 12
        if ids:
            yield row()

    def digest(batches):
        path, first, n, state = None, None, 0, None

        def row():
            return pa.RecordBatch.from_pydict({"path": [path], "conv_id": [first], "n_convs": [n], "ends_sha256": [state.hexdigest()]}, digested)

        for batch in batches:
            for its_path, conv_id, more, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or its_path != path:
                    if state is not None:
                        yield row()
                    path, first, n, state = its_path, conv_id, 0, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(ids.encode())
                n += more
        if state is not None:
            yield row()

    joined = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])
    digested = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])
    ranges = paths.select("conv_id", "path").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    strings = ranges.mapInArrow(join_ids, "path binary, conv_id long, n long, ids string")
    return strings.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        digest, "path binary, conv_id long, n_convs long, ends_sha256 string"
    )


class _Node:
    """A node whose subtree is still being read."""

    __slots__ = ("key", "partial", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends")

    def __init__(self, key: bytes, partial: bool):
        self.key, self.partial = key, partial
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved, self.ends = None, 0, 0, 0, 0, None

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved: int, ends: str | None = None) -> None:
        # A partition may know that a node exists without holding a whole conversation below it.
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved
        self.ends = ends or self.ends


def _peel(endings: DataFrame, ranges: bool) -> DataFrame:
    """Nodes found in paths that are sorted within partitions.

    Each path loses its last turns until the next one begins with what is left.  A node that was peeled off
    is complete and adds its totals to the one above it.  With ``ranges``, other partitions may know more of
    the beginnings of a partition's first and last path.  These come out with their ``path`` and with what was
    found of them here, for another pass.
    """

    def key_below(parent: bytes, step: bytes) -> bytes:
        return hashlib.blake2b(parent + step, digest_size=16).digest()

    def scan(batches):
        open_nodes: list[_Node] = [_Node(bytes(16), ranges)]
        path, rows = b"", []

        def peel(partial: bool = False) -> None:
            node, depth = open_nodes.pop(), len(open_nodes)
            found = [node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved]
            if partial or node.partial:
                rows.append((path[:depth * STEP_BYTES], None, None, depth, *found, node.ends))
                return
            words = int.from_bytes(path[depth * STEP_BYTES - 4:depth * STEP_BYTES], "big") if depth else 0
            found[3:] = found[3] or 1, found[4] + (node.n_convs - 1) * words
            rows.append((None, node.key, open_nodes[-1].key if depth else None, depth, *found, node.ends))
            if depth:
                open_nodes[-1].add(found[0], found[1], 1, *found[3:])

        def batch():
            columns = zip(*rows) if rows else [[] for _ in schema]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        first = True
        for found in batches:
            for its_path, *totals in zip(*(c.to_pylist() for c in found.columns)):
                while not its_path.startswith(path[:(len(open_nodes) - 1) * STEP_BYTES]):
                    peel()
                for at in range((len(open_nodes) - 1) * STEP_BYTES, len(its_path), STEP_BYTES):
                    open_nodes.append(_Node(key_below(open_nodes[-1].key, its_path[at:at + STEP_BYTES]), ranges and first))
                path, first = its_path, False
                open_nodes[-1].add(*totals)
                if len(rows) > 10_000:
                    yield batch()
                    rows.clear()
        while open_nodes and not first:
            peel(partial=ranges)
        yield batch()

    schema = pa.schema([
        ("path", pa.binary()), ("key", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
        ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ])
    return endings.mapInArrow(scan, (
        "path binary, key binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string"
    ))


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` is the smallest conversation through the node and ``parent_conv_id`` its parent's (null at
    the root); with ``depth``, the number of turns, they name nodes uniquely.  ``n_convs`` counts the
    conversations through the node, ``n_children`` its children and ``n_leaves`` the childless nodes of its
    subtree.  ``saved_tokens`` are the words that need not be read again if each node of the subtree is read
    once.  ``ends_sha256`` digests the ids of the conversations that end at the node.

    Turns are ordered by ``turn``, null first.  A null role or text is an empty one, a repeated row is a
    turn of its own, and rows without ``conv_id`` are left out.  ``conversations`` may list ids that have
    no turns; these end at the root.  Other columns are ignored.  Without any conversation there is no node.
    """
    ship_package(turns.sparkSession)
    paths = stored(_paths(turns, conversations).where("conv_id is not null"), "tree-paths")
    none = F.lit(0).cast("long")
    ended = _endings(paths).select("path", "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"), "ends_sha256")
    found = stored(_peel(ended.repartitionByRange("path").sortWithinPartitions("path"), ranges=True), "tree-nodes")
    # Two paths of each partition are left, however many conversations it has.
    borders = found.where("path is not null").select(ended.columns).repartition(1).sortWithinPartitions("path")
    nodes = found.where("path is null").union(stored(_peel(borders, ranges=False), "tree-nodes"))
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )

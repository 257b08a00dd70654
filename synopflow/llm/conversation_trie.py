"""The prefix trie of all conversations: which openings they share, and what sharing saves.

Conversations are compared by their paths, fixed-width keys of their turns one after the
other, so sorting paths puts every node's members side by side. Sampled splitters cut the
sorted order into shards. A node whose members lie in several shards is a prefix of the
splitter between them. These nodes form the skeleton, a small trie that every task
receives: tasks finish all other nodes of their shard alone and report partial
aggregates for the skeleton's, which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from synopflow.stored import stored

# A turn in a path: 16 bytes of its hash, then the length of its text as 4 bytes.
TURN_BYTES = 20
# Splitters are chosen from this many sampled paths a shard, and hold at most this many
# turns, which bounds the skeleton. Only a longer opening that a large share of all
# conversations have in common stays within one task.
SAMPLES_PER_SHARD = 20
SPLITTER_TURNS = 1_000
_NO_ENDS = hashlib.sha256().hexdigest()
_ROWS_AT_ONCE = 20_000
_IDS_AT_ONCE = 50_000
_SHAPE = ("skeleton long, part long, ends string, conv_id long, depth long, parent_conv_id long, parent_skeleton long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def turn_paths(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation, from rows of one turn each.

    A path holds ``TURN_BYTES`` bytes for each turn, in order of turn with nulls first.
    Null roles and texts count as empty, and repeated rows are repeated turns. Rows
    without an id belong to no conversation and are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    role = F.hex(F.coalesce(F.col(role_col), F.lit("")).cast("binary"))
    key = F.concat(F.substring(F.sha2(F.concat(role, F.lit(":"), text), 256), 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    turns = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), key.alias("key")))).alias("turns"))
    return turns.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["key"]), "")).alias("path"))


def common_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES:middle * TURN_BYTES] == b[low * TURN_BYTES:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _last_text_bytes(path: bytes, depth: int) -> int:
    return int.from_bytes(path[depth * TURN_BYTES - 4:depth * TURN_BYTES], "big") if depth else 0


class Skeleton:
    """The trie of the splitters' paths. A node's number tells its depth and the first splitter below it."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.firsts: list[list[int]] = []
        for k, (path, _) in enumerate(splitters):
            shared = common_turns(splitters[k - 1][0], path) if k else -1
            own = [k] * (len(path) // TURN_BYTES - shared)
            self.firsts.append(self.firsts[-1][:shared + 1] + own if k else own)

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))

    def nodes_above(self, path: bytes, shard: int) -> list[int]:
        """The numbers of the skeleton nodes that a path in a shard begins with, from the root."""
        beside = [k for k in (shard - 1, shard) if 0 <= k < len(self.splitters)]
        if not beside:
            return [0]
        shared, k = max((common_turns(path, self.splitters[k][0]), k) for k in beside)
        return [(first << 32) + depth for depth, first in enumerate(self.firsts[k][:shared + 1])]

    def parent(self, node: int) -> int | None:
        first, depth = node >> 32, node & 0xFFFFFFFF
        return (self.firsts[first][depth - 1] << 32) + depth - 1 if depth else None

    def last_text_bytes(self, node: int) -> int:
        depth = node & 0xFFFFFFFF
        return _last_text_bytes(self.splitters[node >> 32][0], depth) if depth else 0


class _Node:
    """An open node: what its members so far add up to, and its finished children."""

    __slots__ = ("skeleton", "text_bytes", "convs", "smallest", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, skeleton: int | None, text_bytes: int):
        self.skeleton, self.text_bytes = skeleton, text_bytes
        self.convs = self.children = self.leaves = self.saved = 0
        self.smallest, self.ends, self.waiting = None, None, []

    def add(self, conv_id: int, convs: int) -> None:
        self.convs += convs
        self.smallest = conv_id if self.smallest is None else min(self.smallest, conv_id)


def _shard_nodes(conversations: Iterator[tuple[int, bytes, int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of finished nodes and of partial skeleton nodes, from a shard's sorted conversations."""
    stack: list[_Node] = []
    previous, part = b"", 0

    def end_ids(node: _Node) -> Iterator[tuple]:
        if node.ends:
            yield (node.skeleton, part, ",".join(map(str, node.ends)), *[None] * 9)
            node.ends = []

    def close() -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        if node.skeleton is not None:
            yield from end_ids(node)
            yield (node.skeleton, None, None, node.smallest, depth, None, None, node.convs, node.children, node.leaves, node.saved, None)
            return
        node.saved += (node.convs - 1) * node.text_bytes
        node.leaves = node.leaves or 1
        for row in node.waiting:
            yield (None, None, None, row[0], depth + 1, node.smallest, None, *row[1:])
        outer = stack[-1]
        row = (node.smallest, node.convs, node.children, node.leaves, node.saved, node.ends.hexdigest() if node.ends else _NO_ENDS)
        if outer.skeleton is None:
            outer.waiting.append(row)
        else:
            yield (None, None, None, row[0], depth, None, outer.skeleton, *row[1:])
        outer.add(node.smallest, node.convs)
        outer.children += 1
        outer.leaves += node.leaves
        outer.saved += node.saved

    for conv_id, path, shard in conversations:
        length = len(path) // TURN_BYTES
        if not stack or path != previous:
            shared = common_turns(previous, path)
            while len(stack) > shared + 1:
                yield from close()
            above = skeleton.nodes_above(path, shard)
            for depth in range(len(stack), length + 1):
                stack.append(_Node(above[depth] if depth < len(above) else None, _last_text_bytes(path, depth)))
            previous = path
        node = stack[-1]
        node.add(conv_id, 1)
        if node.skeleton is None:
            text = str(conv_id).encode()
            if node.ends is None:
                node.ends = hashlib.sha256(text)
            else:
                node.ends.update(b"," + text)
        else:
            node.ends = node.ends or []
            node.ends.append(conv_id)
            if len(node.ends) >= _IDS_AT_ONCE:
                yield from end_ids(node)
                part += 1
    while stack:
        yield from close()


def _splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """At most ``shards`` - 1 places that cut the sorted conversations evenly."""
    n = paths.count()
    sample = paths.sample(min(1.0, SAMPLES_PER_SHARD * shards / max(n, 1)), seed=1)
    head = F.substring("path", 1, SPLITTER_TURNS * TURN_BYTES)
    # A shortened path comes before all conversations that go on from it.
    place = F.when(F.length("path") == F.length(head), F.col("conv_id")).otherwise(F.lit(-(1 << 63)))
    found = sorted((bytes(r.head), r.place) for r in sample.select(head.alias("head"), place.alias("place")).collect())
    return sorted({found[len(found) * k // shards] for k in range(1, shards)}) if found else []


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """SHA-256 of each skeleton node's ids, joined in order, read as a stream."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["skeleton"] == node:
                    digest.update(b"," + row["ends"].encode())
                    continue
                if node is not None:
                    yield pa.RecordBatch.from_pylist([{"skeleton": node, "ends_sha256": digest.hexdigest()}])
                node, digest = row["skeleton"], hashlib.sha256(row["ends"].encode())
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"skeleton": node, "ends_sha256": digest.hexdigest()}])

    # Equal paths are sorted by id across the shards, so their parts are too.
    ordered = ends.repartition("skeleton").sortWithinPartitions("skeleton", "shard", "part").select("skeleton", "ends")
    return ordered.mapInArrow(hashed, "skeleton long, ends_sha256 string")


def _finished_skeleton(skeleton: Skeleton, parts: DataFrame, hashes: DataFrame) -> list[tuple]:
    """The skeleton's nodes with their parts added up, from the leaves to the root."""
    totals = parts.groupBy("skeleton").agg(
        F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens")).collect()
    ends = dict(map(tuple, hashes.collect()))
    nodes = {row[0]: list(row)[1:] for row in totals}
    for number in sorted(nodes, key=lambda n: -(n & 0xFFFFFFFF)):
        node, parent = nodes[number], skeleton.parent(number)
        node[3] = node[3] or 1
        node[4] += (node[1] - 1) * skeleton.last_text_bytes(number)
        if parent is not None:
            above = nodes[parent]
            above[0] = min(node[0], above[0] if above[0] is not None else node[0])
            above[1:] = [above[1] + node[1], above[2] + 1, above[3] + node[3], above[4] + node[4]]
    return [(number, node[0], number & 0xFFFFFFFF, nodes[skeleton.parent(number)][0] if number & 0xFFFFFFFF else None,
             *node[1:], ends.get(number, _NO_ENDS)) for number, node in nodes.items()]


def conversation_trie(paths: DataFrame) -> DataFrame:
    """One row for every distinct opening of the conversations whose ``turn_paths`` are given.

    A node is the sequence of the first ``depth`` turns that its members share, from the
    root, which all conversations share. Returns ``conv_id``, the smallest member;
    ``depth``; ``parent_conv_id``, that of the opening one turn shorter (null for the root);
    ``n_convs``, ``n_children`` and ``n_leaves`` of its subtree; ``saved_tokens``, the bytes
    of text that its subtree stores once instead of once a conversation; and ``ends_sha256``
    of the comma-joined ids of the conversations that end here. Conversations without turns
    end at the root; equal conversations share all their nodes. No conversations give no rows.
    """
    spark = paths.sparkSession
    paths = stored(paths.select("conv_id", "path"), "conversation_paths")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = Skeleton(_splitters(paths, shards))
    handed_out = spark.sparkContext.broadcast(skeleton)

    @F.pandas_udf("int")
    def shard(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series(map(handed_out.value.shard, path, conv_id), dtype="int32")

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*(field.split()[0] for field in _SHAPE.split(", ")), "shard"]
        types = [pa.string() if name in ("ends", "ends_sha256") else pa.int64() for name in names]
        at = [0]

        def conversations() -> Iterator[tuple[int, bytes, int]]:
            for batch in batches:
                for row in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "path", "shard"))):
                    at[0] = row[2]
                    yield row

        rows = []

        def packed() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            return pa.RecordBatch.from_arrays([*columns, pa.array([at[0]] * len(rows), pa.int64())], names)

        for row in _shard_nodes(conversations(), handed_out.value):
            rows.append(row)
            if len(rows) == _ROWS_AT_ONCE:
                yield packed()
                rows = []
        if rows:
            yield packed()

    sharded = paths.withColumn("shard", shard("path", "conv_id")).repartitionById(shards, F.col("shard"))
    found = stored(sharded.sortWithinPartitions("path", "conv_id").mapInArrow(nodes, f"{_SHAPE}, shard long"), "trie_nodes")
    hashes = _ends_hashes(found.where("ends IS NOT NULL").select("skeleton", "shard", "part", "ends"))
    finished = _finished_skeleton(skeleton, found.where("skeleton IS NOT NULL AND ends IS NULL"), hashes)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    kinds = ", ".join(f"{name} {'string' if name == 'ends_sha256' else 'long'}" for name in columns)
    top = spark.createDataFrame(finished, f"skeleton long, {kinds}")
    names = top.select(F.col("skeleton").alias("parent_skeleton"), F.col("conv_id").alias("skeleton_conv_id"))
    others = found.where("skeleton IS NULL").join(F.broadcast(names), "parent_skeleton", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "skeleton_conv_id"))
    return others.select(*columns).union(top.select(*columns))

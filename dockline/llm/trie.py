"""Which turns conversations share from their start, as one trie over the whole table.

Every turn gets a fixed-width id (16 bytes of a digest of its role and text), and a conversation is
the byte string of its turns' ids. Equal conversations become one row. The strings are sorted into
ranges across the cluster and each range builds an adaptive radix tree: nodes grow through layouts for
4, 16, 48 and 256 children, and a run of bytes without a branch is stored once. Only depths at
which a turn ends are nodes of the trie.

Neighbouring ranges share the nodes on the way to the strings at their border. These few are
reported in part by each range and added up; every range counts only what the one before lacks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.storage import saved

WIDTH = 16
#: Conversation ids hashed together for one row of the ordered hash over a node's ids.
_IDS = 1 << 16
_NODES = ("part int, edge binary, parent_edge binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_NO_ENDS = hashlib.sha256().hexdigest()


class RadixNode:
    """A node with its compressed path; ``row`` is the number of the string that ends here, or -1."""

    __slots__ = ("path", "row", "layout", "keys", "kids")

    def __init__(self, path: bytes, row: int = -1):
        self.path, self.row, self.layout, self.keys, self.kids = path, row, 4, bytearray(), []

    def child(self, byte: int) -> RadixNode | None:
        if self.layout == 256:
            return self.kids[byte]
        if self.layout == 48:
            at = self.keys[byte]
            return self.kids[at - 1] if at else None
        at = self.keys.find(byte)
        return self.kids[at] if at >= 0 else None

    def put(self, byte: int, node: RadixNode) -> None:
        """Add or replace a child, moving to the next layout when this one is full."""
        if self.layout == 256:
            self.kids[byte] = node
            return
        if self.layout == 48:
            if self.keys[byte]:
                self.kids[self.keys[byte] - 1] = node
            elif len(self.kids) < 48:
                self.kids.append(node)
                self.keys[byte] = len(self.kids)
            else:
                self.kids, self.keys, self.layout = [self.kids[k - 1] if k else None for k in self.keys], bytearray(), 256
                self.kids[byte] = node
            return
        at = self.keys.find(byte)
        if at >= 0:
            self.kids[at] = node
            return
        if len(self.kids) == 16:
            places = bytearray(256)
            for i, key in enumerate(self.keys, 1):
                places[key] = i
            self.keys, self.layout = places, 48
            self.put(byte, node)
            return
        self.keys.append(byte)
        self.kids.append(node)
        self.layout = 4 if len(self.kids) <= 4 else 16

    def children(self) -> list[RadixNode]:
        return [kid for kid in self.kids if kid is not None]


def insert(root: RadixNode, string: bytes, row: int) -> None:
    """Add a string that is not in the tree yet."""
    node, at = root, 0
    while at < len(string):
        below = node.child(string[at])
        if below is None:
            node.put(string[at], RadixNode(string[at:], row))
            return
        path, rest = below.path, string[at:at + len(below.path)]
        if path != rest:
            same = next((i for i, (a, b) in enumerate(zip(path, rest)) if a != b), len(rest))
            middle = RadixNode(path[:same])
            below.path = path[same:]
            middle.put(below.path[0], below)
            node.put(string[at], middle)
            below = middle
        node, at = below, at + len(below.path)
    node.row = row


def _turns_shared(a: bytes | None, b: bytes | None) -> int:
    """Turns that two strings have in common from their start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // WIDTH
    x, y = (np.frombuffer(s, np.uint8, n * WIDTH).reshape(n, WIDTH) for s in (a, b))
    return int(np.argmin(np.r_[(x == y).all(1), False]))


def _names(string: bytes, turns: int) -> list[bytes]:
    """A digest for each start of ``string``, from no turn to ``turns`` turns, each made from the one before."""
    out = [b""]
    for d in range(turns):
        out.append(hashlib.sha256(out[-1] + string[d * WIDTH:(d + 1) * WIDTH]).digest()[:WIDTH])
    return out


def _range_nodes(part: int, rows: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """The trie nodes of one range; ``before`` and ``after`` are the strings next to it in order."""
    strings, first, members = (rows[c].to_pylist() for c in ("path", "conv_id", "n"))
    sizes = [np.frombuffer(x, ">i4") for x in rows["sizes"].to_pylist()]
    ends = rows["ends"].to_pylist()
    low, high = min(strings), max(strings)
    seen, to_come = _turns_shared(before, low), _turns_shared(high, after)
    names = {0: _names(low, max(seen, 0)), 1: _names(high, max(to_come, 0))}
    follows = to_come * WIDTH == len(high)  # the next range goes on from this range's last string
    root = RadixNode(b"")
    for i, s in enumerate(strings):
        insert(root, s, i)
    # Every radix node after its parent: (node, bytes above it, parent's place, on the way to the lowest / highest string)
    order: list[tuple[RadixNode, int, int, bool, bool]] = [(root, 0, -1, True, True)]
    for at, (node, above, _, is_low, is_high) in enumerate(order):
        depth = above + len(node.path)
        for kid in node.children():
            end = depth + len(kid.path)
            order.append((kid, depth, at, is_low and low[depth:end] == kid.path, is_high and high[depth:end] == kid.path))
    out: list[tuple] = []
    # For each radix node, from its children: members, smallest member, childless nodes, saved tokens, children, a row below it
    sums = [[0, 1 << 62, 0, 0, 0, -1] for _ in order]
    # Trie nodes directly below each radix node, whose parent is found when the next turn end above them is reached
    orphans: list[list[int]] = [[] for _ in order]
    for at in range(len(order) - 1, -1, -1):
        node, above, parent, is_low, is_high = order[at]
        n, least, leaves, saved_, kids, below = sums[at]
        waiting = orphans[at]
        depth = above + len(node.path)
        ends_here = _NO_ENDS
        if node.row >= 0:
            n, least, below = n + members[node.row], min(least, first[node.row]), node.row
            ends_here = ends[node.row]
            if not node.kids and not (follows and is_high):
                leaves = 1
        for turn in range(depth // WIDTH, (above // WIDTH if parent >= 0 else -1), -1):
            shared_low, shared_high = is_low and turn <= seen, is_high and turn <= to_come
            new = not shared_low
            size = int(sizes[below][turn - 1]) if turn else 0
            saved_ += (n - new) * size
            edge = names[0][turn] if shared_low else names[1][turn] if shared_high else None
            for k in waiting:
                out[k][2 if edge is not None else 5] = edge if edge is not None else least
            out.append([part, edge, None, least, turn, None, n, kids, leaves, saved_, ends_here])
            waiting, kids, ends_here = [len(out) - 1], int(new), _NO_ENDS
        if parent >= 0:
            up = sums[parent]
            up[0], up[1], up[2], up[3], up[4], up[5] = up[0] + n, min(up[1], least), up[2] + leaves, up[3] + saved_, up[4] + kids, below
            orphans[parent].extend(waiting)
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*out), _NODE_FIELDS, strict=True)], pa.schema(_NODE_FIELDS))


_NODE_FIELDS = [pa.field(name, {"int": pa.int32(), "binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[kind])
                for name, kind in (column.split() for column in _NODES.split(", "))]


def _joined_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per string from its rows in order; a string's ids are hashed as they pass by."""
    held: list | None = None
    digest = hashlib.sha256()

    def done() -> pa.RecordBatch:
        path, sizes, conv_id, n = held
        return pa.RecordBatch.from_arrays(
            [pa.array([path], pa.binary()), pa.array([sizes], pa.binary()), pa.array([conv_id], pa.int64()),
             pa.array([n], pa.int64()), pa.array([digest.hexdigest()])], ["path", "sizes", "conv_id", "n", "ends"])

    finished: list[pa.RecordBatch] = []
    for batch in batches:
        for path, sizes, conv_id, n, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held is not None and held[0] == path:
                held[2], held[3] = min(held[2], conv_id), held[3] + n
                digest.update(b",")
            else:
                if held is not None:
                    finished.append(done())
                held, digest = [path, sizes, conv_id, n], hashlib.sha256()
            digest.update(ids.encode())
        if finished:
            yield from pa.Table.from_batches(finished).combine_chunks().to_batches()
            finished = []
    if held is not None:
        yield done()


def conversation_strings(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, sizes): each conversation's turn ids and the code points of its texts, joined in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), role.alias("role"),
        F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256).alias("id"),
        F.lpad(F.hex(F.length(text)), 8, "0").alias("size"))
    strings = (said.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "id", "size"))).alias("said"))
               .select("conv_id", F.unhex(F.array_join(F.transform("said", lambda t: F.left(t["id"], F.lit(2 * WIDTH))), "")).alias("path"),
                       F.unhex(F.array_join(F.transform("said", lambda t: t["size"]), "")).alias("sizes")))
    if ids is None:
        return strings
    nothing = F.lit(b"")
    return (ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
            .join(strings, "conv_id", "full").select("conv_id", F.coalesce("path", nothing).alias("path"), F.coalesce("sizes", nothing).alias("sizes")))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None, range_rows: int = 20_000) -> DataFrame:
    """One row per distinct start of conversations ``turns`` (conv_id, turn, role, text).

    Columns: ``conv_id``, the smallest member, which starts so; ``depth`` in turns, 0 for the root;
    ``parent_conv_id``; ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes from here down;
    ``saved_tokens``, the characters that need no second reading if each shared turn is read once, from
    here down; ``ends_sha256`` of the members without a further turn, ascending, joined by commas.

    Turns are ordered by ``turn`` (null first), then role; null roles and texts are empty. Repeated rows are
    turns of their own. Rows without ``conv_id`` are left out. ``ids`` (conv_id) may name conversations
    without turns, which belong to the root alone. Without conversations there is no root.
    """
    block = F.floor(F.col("conv_id") / _IDS)
    pieces = (conversation_strings(turns, ids).groupBy("path", "sizes", block.alias("block"))
              .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ",")))
    strings = saved(pieces.repartition("path").sortWithinPartitions("path", "block").select("path", "sizes", "conv_id", "n", "ids")
                    .mapInArrow(_joined_ends, "path binary, sizes binary, conv_id long, n long, ends string"))
    ranges = max(1, -(-strings.count() // range_rows))
    ranged = saved(strings.repartitionByRange(ranges, "path").withColumn("part", F.spark_partition_id()))
    order = Window.orderBy("part")  # one row for each range
    borders = ranged.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "part", F.lag("high").over(order).alias("before"), F.lead("low").over(order).alias("after"))

    def build(rows: pa.Table, border: pa.Table) -> pa.Table:
        return _range_nodes(rows["part"][0].as_py(), rows, border["before"][0].as_py(), border["after"][0].as_py())

    nodes = saved(ranged.groupBy("part").cogroup(borders.groupBy("part")).applyInArrow(build, _NODES))
    shared = nodes.where("edge IS NOT NULL")
    merged = saved(shared.groupBy("edge").agg(
        F.first("parent_edge").alias("parent_edge"), F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))), F.lit(_NO_ENDS)).alias("ends_sha256")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    least = merged.select(F.col("edge").alias("parent_edge"), F.col("conv_id").alias("above"))
    # Joined by range, so that the children of a node with very many are not gathered.
    here = shared.select("part", F.col("edge").alias("parent_edge")).join(least, "parent_edge")
    inner = (nodes.where("edge IS NULL").join(here, ["part", "parent_edge"], "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return inner.select(columns).unionByName(
        merged.join(least, "parent_edge", "left").withColumnRenamed("above", "parent_conv_id").select(columns))

"""The prefix trie of conversations, built in sorted shards around a shared skeleton.

Conversations that begin with the same turns share a path from the root, and a model
needs to read that path only once. Each conversation becomes a path of fixed-size turn keys,
and the paths are sorted over many shards. All conversations below a node are
neighbours in that order, so a node lies within one shard unless the first path
of a later shard runs through it. Those first paths, the splitters, form the skeleton:
a small trie that every task knows. Each shard finishes all other nodes by itself
and adds up what it holds of the skeleton's; the parts are then summed.

Neither a common first turn nor a conversation with many copies lands in one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickermood.llm.common import text_or_empty
from tickermood.workspace import job_dir

#: Bytes of a turn's key: a digest of role and text, then the text's length.
KEY = 20
#: Bytes of paths in a shard.
SHARD = 8_000_000
#: Conversation ids in a row while they wait for their digest.
IDS = 500
NO_IDS = hashlib.sha256(b"").hexdigest()


def sequences(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``(conv_id, path)``: one row per conversation, ``path`` an array with a key for each turn.

    Turns are in the order of ``turn``, null first, then of their keys. A null role or
    text counts as empty, and rows without a conversation are left out.
    """
    named, said = text_or_empty(role), text_or_empty(text)
    digest = F.unhex(F.md5(F.concat(F.length(named).cast("string"), F.lit(":"), named, said)))
    key = F.concat(digest, F.unhex(F.lpad(F.hex(F.length(said)), 8, "0")))
    rows = turns.where(F.col(conversation).isNotNull()).select(F.col(conversation).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("turn"), key.alias("key")).alias("turn"))
    return rows.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["key"]).alias("path"))


def shared(a: bytes, b: bytes) -> int:
    """Turns that two paths have in common."""
    most = min(len(a), len(b)) // KEY
    if a[: most * KEY] == b[: most * KEY]:
        return most
    return bisect_left(range(1, most + 1), True, key=lambda turns: a[: turns * KEY] != b[: turns * KEY])


class Skeleton:
    """The trie of the splitters. A node is named by its depth and the first splitter
    that runs through it."""

    def __init__(self, splitters: list[bytes]):
        self.splitters = sorted(splitters)

    def depth(self, path: bytes) -> int:
        """How many turns of ``path`` are in the skeleton; the root always is."""
        at = bisect_left(self.splitters, path)
        return max((shared(path, s) for s in self.splitters[max(at - 1, 0) : at + 1]), default=0)

    def number(self, path: bytes, depth: int) -> int:
        return bisect_left(self.splitters, path[: depth * KEY])


class Node:
    """What is known of a node while the conversations below it are read."""

    def __init__(self, path: bytes, depth: int):
        self.length = int.from_bytes(path[depth * KEY - 4 : depth * KEY], "big") if depth else 0
        self.least = None
        self.convs = self.children = self.leaves = self.saved = 0
        self.digest, self.ends, self.rows = None, [], []

    def take(self, least: int, convs: int) -> None:
        self.least = least if self.least is None else min(self.least, least)
        self.convs += convs

    def adopt(self, child: Node) -> None:
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved

    def finish(self) -> None:
        """Count the node itself, once all of its children are in."""
        self.leaves += not self.children
        self.saved += (self.convs - 1) * self.length


NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
FOUND = T.StructType([T.StructField(n, T.LongType()) for n in NODE] + [
    T.StructField("ends", T.StringType()), T.StructField("splitter", T.LongType()), T.StructField("kind", T.StringType())])
ARROW = pa.schema([(n, pa.int64()) for n in NODE] + [("ends", pa.string()), ("splitter", pa.int64()), ("kind", pa.string())])


def read_shard(paths: Iterable[tuple[bytes, int]], skeleton: Skeleton) -> Iterator[tuple]:
    """Rows of ``FOUND`` from sorted ``(path, conversation)`` pairs.

    ``node`` rows are finished, but where ``splitter`` is set their parent is that node
    of the skeleton, one turn up. ``part`` rows hold what a shard has of a skeleton
    node, and ``ends`` rows some of the conversations that end there.
    """
    path, stack, fixed = b"", [Node(b"", 0)], 0

    def close() -> Iterator[tuple]:
        depth, node = len(stack) - 1, stack.pop()
        if stack:
            stack[-1].take(node.least, node.convs)
        if depth <= fixed:
            if node.ends:
                yield ids(node, depth)
            if node.convs:
                yield node.least, depth, None, node.convs, node.children, node.leaves, node.saved, None, skeleton.number(path, depth), "part"
            return
        node.finish()
        stack[-1].adopt(node)
        for row in node.rows:
            yield *row[:2], node.least, *row[3:]
        at_skeleton = depth - 1 <= fixed
        row = (node.least, depth, None, node.convs, node.children, node.leaves, node.saved, node.digest and node.digest.hexdigest(),
               skeleton.number(path, depth - 1) if at_skeleton else None, "node")
        if at_skeleton:
            yield row
        else:
            stack[-1].rows.append(row)

    def ids(node: Node, depth: int) -> tuple:
        some, node.ends = node.ends, []
        return some[0], depth, None, len(some), 0, 0, 0, ",".join(map(str, some)), skeleton.number(path, depth), "ends"

    for new, conv in paths:
        if new != path:
            keep = shared(path, new)
            while len(stack) - 1 > keep:
                yield from close()
            path, fixed = new, skeleton.depth(new)
            stack.extend(Node(new, depth) for depth in range(len(stack), len(new) // KEY + 1))
        last = stack[-1]
        last.take(conv, 1)
        if len(stack) - 1 <= fixed:
            last.ends.append(conv)
            if len(last.ends) == IDS:
                yield ids(last, len(stack) - 1)
        elif last.digest:
            last.digest.update(b",%d" % conv)
        else:
            last.digest = hashlib.sha256(b"%d" % conv)
    while stack:
        yield from close()


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each run of ``ends`` rows with the same node."""
    at, digest = None, None
    for batch in batches:
        for depth, splitter, ends in zip(*(batch.column(n).to_pylist() for n in ("depth", "splitter", "ends")), strict=True):
            if (depth, splitter) == at:
                digest.update(b"," + ends.encode())
                continue
            if at:
                yield pa.RecordBatch.from_pydict({"depth": [at[0]], "splitter": [at[1]], "ends": [digest.hexdigest()]})
            at, digest = (depth, splitter), hashlib.sha256(ends.encode())
    if at:
        yield pa.RecordBatch.from_pydict({"depth": [at[0]], "splitter": [at[1]], "ends": [digest.hexdigest()]})


def finish_skeleton(parts: list, skeleton: Skeleton) -> list[tuple]:
    """The skeleton's nodes, deepest first, from their summed parts."""
    nodes = {}
    for r in parts:
        nodes[r["depth"], r["splitter"]] = node = Node(skeleton.splitters[r["splitter"]] if r["depth"] else b"", r["depth"])
        node.take(r["conv_id"], r["n_convs"])
        node.children, node.leaves, node.saved, node.digest = r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends"]
    rows = []
    for (depth, splitter), node in sorted(nodes.items(), reverse=True):
        node.finish()
        parent = nodes[depth - 1, skeleton.number(skeleton.splitters[splitter], depth - 1)] if depth else None
        if parent:
            parent.adopt(node)
        rows.append((node.least, depth, parent and parent.least, node.convs, node.children, node.leaves, node.saved, node.digest, splitter, "skeleton"))
    return rows


def trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``conversations(conv_id, path)``, as ``sequences`` gives them.

    ``conv_id`` is the smallest conversation below the node, so its first ``depth``
    turns are the node's; ``parent_conv_id`` is the parent's. ``n_convs`` counts the
    conversations below, ``n_children`` the next turns, ``n_leaves`` the nodes below
    without any, itself included. ``saved_tokens`` is how much text needn't be read again:
    the length of each node's last turn, in code points, times its conversations but one,
    summed over the subtree. ``ends_sha256`` is a digest of the ids that end at the node, in
    order and joined by commas. The root has depth 0 and every conversation; without conversations there is
    no root. Repeated conversation ids count as often as they occur. A conversation's keys
    must fit into a task's memory, 20 bytes for each turn; the driver holds one path for each shard.
    """
    spark = conversations.sparkSession
    paths = conversations.select(F.array_join(F.transform("path", F.hex), "").alias("path"), "conv_id").select(F.unhex("path").alias("path"), "conv_id").checkpoint()
    size = paths.agg(F.sum(F.length("path") + 100)).first()[0] or 0
    shards = paths.repartitionByRange(size // SHARD + 1, "path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    first = shards.groupBy(F.spark_partition_id()).agg(F.min("path").alias("path")).collect()
    skeleton = Skeleton(sorted(bytes(r["path"]) for r in first)[1:])
    known = spark.sparkContext.broadcast(skeleton)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for b in batches for pair in zip(b.column("path").to_pylist(), b.column("conv_id").to_pylist(), strict=True))
        for rows in batched(read_shard(pairs, known.value), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(column, f.type) for column, f in zip(zip(*rows), ARROW, strict=True)], schema=ARROW)

    folder = job_dir(spark, "prefix_trie")
    shards.mapInArrow(read, FOUND).write.parquet(folder)
    found = spark.read.schema(FOUND).parquet(folder)
    ends = found.where("kind = 'ends'").repartition("depth", "splitter").sortWithinPartitions("depth", "splitter", "conv_id")
    ends = ends.select("depth", "splitter", "ends").mapInArrow(digests, "depth long, splitter long, ends string")
    parts = found.where("kind = 'part'").groupBy("depth", "splitter").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(n).alias(n) for n in NODE[3:]]).join(ends, ["depth", "splitter"], "left").collect()
    top = spark.createDataFrame(finish_skeleton(parts, skeleton), FOUND)
    above = top.select((F.col("depth") + 1).alias("depth"), "splitter", F.col("conv_id").alias("above"))
    nodes = found.where("kind = 'node'").join(F.broadcast(above), ["depth", "splitter"], "left")
    nodes = nodes.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(FOUND.names).union(top)
    return nodes.select(*NODE, F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256"))

"""The prefix trie of conversations: which share their first turns, and how many tokens shared prefixes save."""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permsearch.llm.common import stored, text_or_empty

WIDTH = 16  # bytes that stand for a turn
#: Turns that a shard holds about, and paths sampled per shard to place its ends.
SHARD_TURNS, SAMPLED = 1_000_000, 40
#: Conversations whose ids go into one row while the ids at a skeleton node are put in line.
IDS_PER_ROW = 50_000

NODES = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
         "node int, parent int, shard int, chars long, ids string")


def turn_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order, as ``steps`` of a 16-byte digest and the text's code points.

    Only digests are moved, no texts.  Turns without a number come first; equal
    numbers follow role and the text's beginning.  Null roles and texts are
    empty; repeated rows are turns of their own.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    step = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), role.alias("role"),
                    F.substring(text, 1, 32).alias("begins"), digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    return turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(step)).alias("steps")).select(
        "conv_id", F.transform("steps", lambda s: F.struct(s["digest"].alias("digest"), s["chars"].alias("chars"))).alias("steps"))


def with_shared_openings(paths: DataFrame) -> DataFrame:
    """Open each conversation like the first of its hundred: the first 0 to 5 turns, by a hash of its id, are that one's."""
    opening = F.crc32(F.col("conv_id").cast("string")) % 6
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(100))
    openings = paths.where(F.pmod("conv_id", F.lit(100)) == 0).select(F.col("conv_id").alias("first"), F.slice("steps", 1, 5).alias("opening"))
    own = F.filter("steps", lambda s, k: k >= F.col("h"))
    shared = F.filter(F.coalesce("opening", F.slice("steps", 1, 0)), lambda s, k: k < F.col("h"))
    return (paths.withColumns({"h": opening, "first": first}).join(openings, "first", "left")
            .select("conv_id", F.concat(shared, own).alias("steps")))


class Skeleton:
    """The trie of the paths at which sorted conversations are cut into shards.

    Whatever node has conversations on both sides of a cut starts the path of
    that cut, so every other node lies in one shard.  ``children`` numbers the
    nodes by parent and turn; the textless root is 0.
    """

    def __init__(self, cuts: list[tuple[bytes, int]]):
        self.cuts, self.children, self.parents = cuts, {}, [-1]
        for path, _ in cuts:
            at = 0
            for first in range(0, len(path), WIDTH):
                key = (at, path[first:first + WIDTH])
                if key not in self.children:
                    self.children[key] = len(self.parents)
                    self.parents.append(at)
                at = self.children[key]


class Node:
    """A node whose conversations are being read."""

    __slots__ = ("number", "chars", "n", "least", "children", "leaves", "saved", "ends", "ids", "waiting")

    def __init__(self, number: int | None, chars: int):
        self.number, self.chars = number, chars
        self.n = self.children = self.leaves = self.saved = 0
        self.least, self.ends, self.ids, self.waiting = None, None, [], []


def shard_nodes(rows: Iterator[tuple], skeleton: Skeleton, shard: int) -> Iterator[tuple]:
    """The nodes of one shard's conversations, given as (path, chars, conv_id) in order.

    Nodes that lie in this shard alone come out whole.  Of a skeleton node
    comes what this shard adds to it, and its children name it by number.
    """
    stack, before = [Node(0, 0)], b""

    def close() -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        parent = stack[-1] if stack else None
        if parent:
            parent.n += node.n
            parent.least = node.least if parent.least is None else min(parent.least, node.least)
        if node.number is not None:
            yield (node.least, depth, None, node.n, node.children, node.leaves, node.saved, None, node.number, None, shard, node.chars, ",".join(node.ids))
            return
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.chars
        for row in node.waiting:
            yield (*row[:2], node.least, *row[3:])
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved
        ends = (node.ends or hashlib.sha256()).hexdigest()
        row = (node.least, depth, None, node.n, node.children, leaves, saved, ends, None, parent.number, shard, node.chars, None)
        if parent.number is None:
            parent.waiting.append(row)
        else:
            yield row

    for path, chars, conv_id in rows:
        if path != before:
            shared, most = 0, min(len(path), len(before))
            while shared < most and path[shared:shared + WIDTH] == before[shared:shared + WIDTH]:
                shared += WIDTH
            while len(stack) > shared // WIDTH + 1:
                yield from close()
            for k in range(shared // WIDTH, len(path) // WIDTH):
                above = stack[-1].number
                number = None if above is None else skeleton.children.get((above, path[k * WIDTH:(k + 1) * WIDTH]))
                stack.append(Node(number, int(chars[k])))
            before = path
        node = stack[-1]
        node.n += 1
        node.least = conv_id if node.least is None else min(node.least, conv_id)
        if node.number is None:
            if node.ends is None:
                node.ends = hashlib.sha256(str(conv_id).encode())
            else:
                node.ends.update(f",{conv_id}".encode())
        else:
            node.ids.append(str(conv_id))
            if len(node.ids) == IDS_PER_ROW:
                yield (None, len(stack) - 1, None, 0, 0, 0, 0, None, node.number, None, shard, node.chars, ",".join(node.ids))
                node.ids = []
    while stack:
        yield from close()


def prefix_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Every distinct sequence of first turns of ``paths`` (conv_id, steps), with the conversations that start with it.

    Conversations are sorted by their turns and cut into shards of about
    ``shard_turns`` turns.  The trie of the cuts' paths, the skeleton, goes to
    all tasks: each finishes the nodes that lie in its shard alone, and what
    shards add to skeleton nodes is summed.  Many equal conversations or
    openings spread over shards like any others.

    Returns per node: conv_id (the smallest of its conversations), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves,
    saved_tokens (code points of repeated turns below and at the node) and
    ends_sha256, a digest of the ids of the conversations that end there.
    Without conversations there are no nodes.
    """
    spark = paths.sparkSession
    sorted_by = F.unhex(F.array_join(F.transform("steps", lambda s: F.hex(s["digest"])), ""))
    lines = stored(paths.select("conv_id", sorted_by.alias("path"), F.col("steps.chars").alias("chars")), "conversation_paths")
    convs, turns = lines.agg(F.count("*"), F.sum(F.size("chars"))).first()
    if not convs:
        return spark.createDataFrame([], NODES).select(*[c.split()[0] for c in NODES.split(", ")[:8]])
    shards = -(-(turns + convs) // shard_turns)
    cuts = []
    if shards > 1:
        one_in = max(1, convs // (SAMPLED * shards))
        sample = sorted((bytes(p), c) for p, c in lines.where(F.pmod(F.xxhash64("conv_id"), F.lit(one_in)) == 0).select("path", "conv_id").collect())
        cuts = sorted({sample[len(sample) * k // shards] for k in range(1, shards)}) if sample else []
    skeleton = Skeleton(cuts)
    known = spark.sparkContext.broadcast(skeleton)  # as many paths as there are shards

    def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(shard=[bisect_right(known.value.cuts, (p, c)) for p, c in zip(frame["path"], frame["conv_id"])])

    def finished(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, found, rest = [c.split()[0] for c in NODES.split(", ")], [], None

        def rows(first: tuple) -> Iterator[tuple]:
            nonlocal rest
            rest = None
            yield first[1:]
            for row in line:
                if row[0] != first[0]:
                    rest = row
                    return
                yield row[1:]

        line = (row for frame in frames for row in zip(frame["shard"], frame["path"], frame["chars"], frame["conv_id"].tolist()))
        rest = next(line, None)
        while rest is not None:
            for node in shard_nodes(rows(rest), known.value, int(rest[0])):
                found.append(node)
                if len(found) == 20_000:
                    yield pd.DataFrame(found, columns=names).astype(NULLABLE)
                    found = []
        yield pd.DataFrame(found, columns=names).astype(NULLABLE)

    nodes = stored(lines.mapInPandas(dealt, "conv_id long, path binary, chars array<long>, shard int")
                   .repartition("shard").sortWithinPartitions("shard", "path", "conv_id").mapInPandas(finished, NODES), "trie_nodes")
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = skeleton_nodes(nodes.where("node is not null"), skeleton)
    below = nodes.where("node is null and parent is not null").drop("parent_conv_id").join(
        F.broadcast(whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))), "parent")
    return (nodes.where("node is null and parent is null").select(result)
            .union(below.select(result)).union(whole.join(ends_of(nodes), "node", "left").select(
                *result[:-1], F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))))


NULLABLE = {c: "Int64" for c in ("conv_id", "parent_conv_id", "node", "parent")}


def skeleton_nodes(parts: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Sum what the shards add to each skeleton node, and then every node into the one above it."""
    sums = {row.node: row.asDict() for row in parts.groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        *[F.min(c).alias(c) for c in ("conv_id", "depth", "chars")]).collect()}  # no more than the cuts' turns
    for number in sorted(sums, reverse=True):  # children have greater numbers
        node = sums[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["chars"]
        if number:
            above = sums[skeleton.parents[number]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    rows = [(n["node"], n["conv_id"], n["depth"], sums[skeleton.parents[n["node"]]]["conv_id"] if n["node"] else None,
             n["n_convs"], n["n_children"], n["n_leaves"], n["saved_tokens"]) for n in sums.values()]
    return parts.sparkSession.createDataFrame(rows, "node int, conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")


def ends_of(nodes: DataFrame) -> DataFrame:
    """The digest of all ids at each skeleton node, from the shards' lists in order; one list at a time is in memory."""
    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, digest = None, None
        for node, ids in (row for frame in frames for row in zip(frame["node"], frame["ids"])):
            if node != at:
                if digest:
                    yield pd.DataFrame({"node": [at], "ends_sha256": [digest.hexdigest()]})
                at, digest = node, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
        if digest:
            yield pd.DataFrame({"node": [at], "ends_sha256": [digest.hexdigest()]})

    lists = nodes.where("node is not null and ids <> ''").select("node", "shard", F.expr("cast(split_part(ids, ',', 1) as long)").alias("first"), "ids")
    return (lists.repartition("node").sortWithinPartitions("node", "shard", "first").select("node", "ids")
            .mapInPandas(digests, "node int, ends_sha256 string"))


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prefix trie of all conversations, after each has taken over the opening of its hundred."""
    turns = spark.read.parquet(f"{tables_dir}/conversations.parquet")
    return prefix_trie(with_shared_openings(turn_paths(turns)))

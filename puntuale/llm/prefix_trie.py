"""Trie of the turns that conversations begin with, to find openings that many of them share.

Conversations are range-partitioned by their sequences of turn digests, so that
equal beginnings lie side by side. Each partition is read in blocks of bounded
size. A block gives its turns small numbers and inserts its conversations into
ternary search trees, the middle one first so that the trees stay shallow. A
pass from the last node to the first adds up members, leaves and savings.

Only nodes on a block's first and last conversation can go on in another block.
Their figures are added up over the blocks afterwards. What two neighbouring
blocks both counted is taken off again: it lies on the one path they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from puntuale.llm.conversation_repair import ORDER, WHITE, in_turn_order
from puntuale.session import run_folder

DIGEST_CHARS = 32
BLOCK_NODES = ("block long, depth long, key string, parent_key string, conv_id long, parent_conv_id long, words long, "
               "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends string, "
               "on_first boolean, on_last boolean, is_tip boolean")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, path, words`` per conversation: its turns' digests one after another, and their numbers of words."""
    ordered = in_turn_order(turns).withColumn("words", F.regexp_count("text", F.lit(f"[^{WHITE}]+")).cast("long"))
    paths = ordered.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*ORDER, "words"))).alias("_turns")).select(
        "conv_id", F.array_join("_turns.digest", "").alias("path"), F.col("_turns.words").alias("words"))
    if conversations is None:
        return paths
    return conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(
        paths, "conv_id", "left").select("conv_id", F.coalesce("path", F.lit("")).alias("path"),
                                         F.coalesce("words", F.array().cast("array<bigint>")).alias("words"))


class Block:
    """Ternary search trees over the turns of conversations that are given in the order of their paths.

    Node 0 is the root of the trie. ``down`` leads to the search tree over a
    node's children, ``low`` and ``high`` to smaller and larger turn numbers in it.
    """

    def __init__(self, conversations: list[tuple[int, str, list[int]]]):
        paths = [[path[k:k + DIGEST_CHARS] for k in range(0, len(path), DIGEST_CHARS)] for _, path, _ in conversations]
        numbers = {digest: n for n, digest in enumerate(sorted({d for path in paths for d in path}))}
        self.turn, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [0], [0], [0]
        self.members, self.least, self.ends = [0], [conversations[0][0]], [[]]
        self.first = self.last = []
        for at in middle_first(len(paths)):
            conv_id, _, words = conversations[at]
            way = self.insert(conv_id, [numbers[d] for d in paths[at]], words)
            if at == 0:
                self.first = way
            if at == len(paths) - 1:
                self.last = way
        self.children, self.leaves = [0] * len(self.turn), [0] * len(self.turn)
        self.saved = [(m - 1) * w for m, w in zip(self.members, self.words)]
        for node in range(len(self.turn) - 1, -1, -1):
            self.leaves[node] = self.leaves[node] or 1
            if node:
                above = self.parent[node]
                self.children[above] += 1
                self.leaves[above] += self.leaves[node]
                self.saved[above] += self.saved[node]

    def insert(self, conv_id: int, turns: list[int], words: list[int]) -> list[int]:
        """Add a conversation, and return the nodes it goes through."""
        node, way = 0, [0]
        self.count(0, conv_id)
        for turn, size in zip(turns, words):
            node = self.child(node, turn, size)
            self.count(node, conv_id)
            way.append(node)
        self.ends[node].append(conv_id)
        return way

    def count(self, node: int, conv_id: int) -> None:
        self.members[node] += 1
        self.least[node] = min(self.least[node], conv_id)

    def child(self, parent: int, turn: int, words: int) -> int:
        """The node of a turn below ``parent``, made where it is missing."""
        links, at = self.down, parent
        while links[at]:
            at = links[at]
            if self.turn[at] == turn:
                return at
            links = self.low if turn < self.turn[at] else self.high
        node = links[at] = len(self.turn)
        for column, value in ((self.turn, turn), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.words, words), (self.members, 0),
                              (self.least, 2**63 - 1), (self.ends, [])):
            column.append(value)
        return node


def middle_first(size: int) -> Iterator[int]:
    """All positions below ``size``: the middle one, then those of each half in the same way."""
    spans = [(0, size)]
    for start, end in spans:
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


def comma_joined(ids: list[int]) -> str:
    return ",".join(map(str, sorted(ids)))


def block_rows(block: int, conversations: list[tuple[int, str, list[int]]]) -> list[tuple]:
    """The nodes of one block, as rows of BLOCK_NODES; only those on its first and last conversation have a key."""
    found = Block(conversations)
    keys: dict[int, str] = {}
    for way, (_, path, _) in ((found.first, conversations[0]), (found.last, conversations[-1])):
        digest = hashlib.md5()
        for step, node in enumerate(way):
            digest.update(path[(step - 1) * DIGEST_CHARS:step * DIGEST_CHARS].encode() if step else b"")
            keys[node] = digest.hexdigest()
    first, last, rows = set(found.first), set(found.last), []
    for node in range(len(found.turn)):
        above, key, ends = found.parent[node], keys.get(node), comma_joined(found.ends[node])
        rows.append((block, found.depth[node], key, keys.get(above) if node else None, found.least[node],
                     found.least[above] if node else None, found.words[node], found.members[node], found.children[node],
                     found.leaves[node], found.saved[node], None if key else hashlib.sha256(ends.encode()).hexdigest(),
                     ends if key else None, node in first, node in last, node == found.last[-1]))
    return rows


def block_nodes(paths: DataFrame, block_turns: int) -> DataFrame:
    """The nodes of every block; a block ends when its conversations have ``block_turns`` turns or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [part.split() for part in BLOCK_NODES.split(", ")]
        types = {"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}
        number = TaskContext.get().partitionId() << 32

        def nodes(part: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, types[kind]) for column, (_, kind)
                                               in zip(zip(*block_rows(number, part)), fields)], [n for n, _ in fields])

        part, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "path", "words"))):
                part.append(row)
                size += len(row[2]) + 1
                if size >= block_turns:
                    yield nodes(part)
                    part, size, number = [], 0, number + 1
        if part:
            yield nodes(part)

    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.mapInArrow(run, BLOCK_NODES)


def counted_twice(edges: DataFrame) -> DataFrame:
    """Per key, what neighbouring blocks both counted: ``children``, ``leaves`` and the ``words`` taken off savings.

    The order of the blocks is found in one task, from one row per block.
    """
    following = edges.where("depth = 0").select("block", F.lead("block").over(Window.orderBy("block")).alias("next_block"))
    last = edges.where("on_last").join(following.where("next_block is not null"), "block")
    first = edges.where("on_first").select(F.col("block").alias("next_block"), "key")
    shared = last.join(first, ["next_block", "key"])
    whole, below = Window.partitionBy("block"), Window.partitionBy("block").orderBy(F.desc("depth"))
    return shared.select("key", (F.col("depth") < F.max("depth").over(whole)).cast("long").alias("children"),
                         F.max("is_tip").over(whole).cast("long").alias("leaves"),
                         F.sum("words").over(below).alias("words")).groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("children", "leaves", "words")))


def joined_ends(edges: DataFrame) -> DataFrame:
    """``key, ends_sha256``: digest of the ids that end at a node, over all blocks in order, piece by piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, done = None, hashlib.sha256(), []
        for batch in batches:
            for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if key == current:
                    digest.update(b",")
                elif current is not None:
                    done.append((current, digest.hexdigest()))
                    digest = hashlib.sha256()
                current = key
                digest.update(ends.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["key", "ends_sha256"])
                done = []
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    pieces = edges.where("ends <> ''").select("key", "block", "ends")
    return pieces.repartition("key").sortWithinPartitions("key", "block").mapInArrow(run, "key string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 1 << 16) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    A node stands for the first ``depth`` turns of its ``n_convs`` members;
    ``conv_id`` is the smallest member and ``parent_conv_id`` that of the node one
    turn shorter. ``n_leaves`` counts the nodes without children at or below it.
    ``saved_tokens`` are the words that need not be processed again at or below it
    when each beginning is processed once. ``ends_sha256`` is the digest of the ids,
    ascending and joined by commas, of the members that end there.
    ``conversations`` names conversations that may have no turns; they end at the
    root. Null roles and texts count as empty; no conversations give no rows.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "prefix-trie")
    block_nodes(conversation_paths(turns, conversations), block_turns).write.parquet(folder)
    nodes = spark.read.parquet(folder)
    edges, inner = nodes.where("key is not null"), nodes.where("key is null")

    twice = counted_twice(edges)
    totals = edges.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    zero = F.lit(0).cast("long")
    merged = totals.join(twice, "key", "left").join(joined_ends(edges), "key", "left").select(
        "key", "parent_key", "conv_id", "depth", "n_convs",
        (F.col("n_children") - F.coalesce("children", zero)).alias("n_children"),
        (F.col("n_leaves") - F.coalesce("leaves", zero)).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("words", zero)).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    merged_path = f"{folder}-merged"
    merged.write.parquet(merged_path)
    merged = spark.read.parquet(merged_path)

    least = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    per_block = edges.select("block", F.col("key").alias("parent_key")).join(least, "parent_key")
    attached = inner.where("parent_key is not null").drop("parent_conv_id").join(per_block, ["block", "parent_key"])
    return (inner.where("parent_key is null").select(*NODE_COLUMNS)
            .unionByName(attached.select(*NODE_COLUMNS))
            .unionByName(merged.join(least, "parent_key", "left").select(*NODE_COLUMNS)))

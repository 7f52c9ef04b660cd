"""Prefix trie of conversations: which openings they share, and how many characters that saves.

Conversations are grouped by digests of blocks of BLOCK turns first. Where all that go on from
one place have the same next block, its turns need no comparison: each is a node with the same
members. Only where siblings diverge inside a block are its turns told apart one by one. Equal
conversations are one row with a count from the first grouping on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.words import frugal
from quarry.session import saved

# Turns whose digests are compared at once.
BLOCK = 4
# Ids of conversations that end at one node are joined to texts of at most this many, then hashed one after another.
IDS_A_ROW = 10_000

# A node is known by its depth and a 128-bit digest of all turns up to it.
_NODE = "struct<depth: int, a: long, b: long>"
_ROOT = "named_struct('depth', 0, 'a', 0L, 'b', 0L)"


def _paths(turns: DataFrame) -> DataFrame:
    """Each turn as the node that it leads to (`node`), the node before it, and its characters."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "x", "y")
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.char_length(text).cast("long").alias("size"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"))
    rows = rows.withColumn("depth", F.row_number().over(order))
    up_to, before = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(Window.unboundedPreceding, -1)

    def node(span: Window, depth: F.Column) -> F.Column:
        digests = [F.coalesce(F.bit_xor(F.xxhash64("depth", c)).over(span), F.lit(0).cast("long")).alias(n) for c, n in (("x", "a"), ("y", "b"))]
        return F.struct(depth.alias("depth"), *digests)

    return rows.select("conv_id", "size", node(up_to, F.col("depth")).alias("node"), node(before, F.col("depth") - 1).alias("parent"),
                       F.lead("depth").over(order).isNull().alias("last"))


def _nodes(paths: DataFrame) -> DataFrame:
    """Every node below the root: node, parent, size, n_convs and conv_id, its smallest member."""
    turn = F.struct("node", "parent", "size")
    blocks = (paths.groupBy("conv_id", F.expr("(node.depth - 1) div {}".format(BLOCK)).alias("block"))
              .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
              .groupBy("turns").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
              .withColumn("start", F.col("turns")[0]["parent"]))
    blocks = saved(blocks, "conversation-blocks")
    forks = blocks.groupBy("start").count().filter("count > 1").select("start")
    members = [F.explode("turns").alias("turn"), "n_convs", "conv_id"]
    alone = blocks.join(forks, "start", "left_anti").select(*members)
    parted = (blocks.join(forks, "start", "left_semi").select(*members)
              .groupBy("turn").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    return alone.union(parted).select("turn.*", "n_convs", "conv_id")


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of all ids of each node, whose rows follow one another; no more than a batch is held."""
    node, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["node"] != node:
                if digest:
                    done.append({"node": node, "ends_sha256": digest.hexdigest()})
                node, digest = row["node"], hashlib.sha256(row["ids"].encode())
            else:
                digest.update(("," + row["ids"]).encode())
        yield pa.RecordBatch.from_pylist(done, _HASHED)
    if digest:
        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": digest.hexdigest()}], _HASHED)


_HASHED = pa.schema([("node", pa.struct([("depth", pa.int32()), ("a", pa.int64()), ("b", pa.int64())])), ("ends_sha256", pa.string())])


def _endings(paths: DataFrame, everyone: DataFrame) -> DataFrame:
    """For each node at which conversations end, the hash of their ids in ascending order, joined by commas."""
    ends = everyone.join(paths.filter("last").select("conv_id", "node"), "conv_id", "left").select("conv_id", F.coalesce("node", F.expr(_ROOT)).alias("node"))
    part = F.floor(F.col("conv_id") / IDS_A_ROW).alias("part")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    return (ends.groupBy("node", part).agg(ids).repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(frugal(_hashed), f"node {_NODE}, ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of `turns` (conv_id, turn, role, text), one row per node.

    A node of depth d is a distinct sequence of d first turns (role and text), its members are the
    conversations that begin with it; the root has them all. `conversations` (conv_id) may name
    further ones, without turns. Turns are ordered by their number, null first, then by role and a
    digest of their text; a null role or text counts as empty, a repeated row as another turn, and
    rows without conv_id are left out. Without conversations there are no nodes.

    Returns conv_id, the smallest member; depth; parent_conv_id, that of the parent; n_convs,
    members; n_children; n_leaves, nodes without children in the subtree; saved_chars, characters
    that the subtree's members need not repeat; ends_sha256, see `_endings`.
    """
    paths = saved(_paths(turns), "conversation-paths")
    everyone = paths.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").filter("conv_id is not null"))
    everyone = saved(everyone.distinct(), "conversation-ids")
    root = everyone.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).filter("n_convs > 0").select(
        F.expr(_ROOT).alias("node"), F.lit(None).cast(_NODE).alias("parent"), F.lit(0).cast("long").alias("size"), "n_convs", "conv_id")
    nodes = saved(_nodes(paths).union(root), "conversation-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, "n_children")

    # The smallest member of a node stays that of one child, down to its own last turn. So the nodes of
    # one conv_id are a chain, whose sums below any of its nodes are running sums; what a whole chain
    # adds to the nodes above it is added along the path of its conversation.
    below = Window.partitionBy("conv_id").orderBy(F.desc("node.depth"))
    leaf, saves = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("size")
    nodes = saved(nodes.withColumns({"leaves": F.sum(leaf).over(below), "saves": F.sum(saves).over(below)}), "conversation-chains")
    chains = nodes.groupBy("conv_id").agg(F.min("node.depth").alias("top"), F.max("leaves").alias("leaves"), F.max("saves").alias("saves"))
    above = paths.select("conv_id", F.col("parent").alias("node")).join(chains, "conv_id").filter("node.depth < top")
    added = above.groupBy("node").agg(F.sum("leaves").alias("more_leaves"), F.sum("saves").alias("more_saves"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(added, "node", "left").join(_endings(paths, everyone), "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("node.depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("saves") + F.coalesce("more_saves", F.lit(0))).alias("saved_chars"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

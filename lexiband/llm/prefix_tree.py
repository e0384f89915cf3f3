"""A tree of the beginnings that conversations share, as a z-fast trie.

Conversations that begin with the same turns need those only once in a prompt cache or a training
sequence. The tree has a node for every distinct beginning. Where nothing branches off and nothing
ends, nodes are held as one compacted node, whose edge lists them.

Every beginning has a key, made of the hashes of its turns. A compacted node is found through the key
of one beginning on its edge, its handle: the one whose length is the number with the most trailing
zero bits. So a conversation finds the node where it leaves the tree by a binary search over its own
length, with a join for each step. All conversations are inserted in batches: all search at once,
edges are cut where conversations leave them, and of those that go on with the same turn one becomes
the new edge. The others start again and get at least one turn further.

Sums over subtrees are taken on compacted nodes, over distances that double with every step. Only then
are edges expanded. Nothing here holds more than one conversation's keys in a row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiband.llm.storage import stored


class PrefixTree(NamedTuple):
    """``nodes`` of the tree, and ``ends``: the node at which each conversation ends (conv_id, node)."""

    nodes: DataFrame
    ends: DataFrame


def step(key: Column, total: Column) -> Column:
    """A beginning of a conversation: its key and the bytes of its texts."""
    return F.struct(key.alias("key"), total.cast("long").alias("total"))


def key_of(first: Column, second: Column) -> Column:
    """A key of 128 bits."""
    return F.struct(first.cast("long").alias("a"), second.cast("long").alias("b"))


def root_step() -> Column:
    """The empty beginning, at which every path starts."""
    return step(key_of(F.lit(0), F.lit(0)), F.lit(0))


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The beginnings of every conversation by length, from the empty one on: conv_id, path."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    hashes = [F.xxhash64(F.lit(i), role, text).alias(f"hash_{i}") for i in range(2)]
    hashed = turns.filter("conv_id is not null").select("conv_id", "turn", *hashes, F.octet_length(text).cast("long").alias("size"))
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "hash_0", "hash_1")
    numbered = hashed.withColumn("depth", F.row_number().over(ordered))
    # The hashes hold the turn's place, so the order of turns counts.
    placed = [F.bit_xor(F.xxhash64("depth", f"hash_{i}")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) for i in range(2)]
    total = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    steps = numbered.select("conv_id", "depth", step(key_of(*placed), total).alias("step"))
    whole = steps.groupBy("conv_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("depth", "step"))), lambda x: x.step).alias("path"))
    start = F.array(root_step())
    every = conversations.select("conv_id").filter("conv_id is not null").distinct()
    return whole.join(every, "conv_id", "full").select("conv_id", F.when(F.col("path").isNull(), start).otherwise(F.concat(start, "path")).alias("path"))


def two_fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    bits = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return high - high % F.call_function("shiftleft", F.lit(1), bits)


def key_at(path: Column, depth: Column) -> Column:
    """The key of the beginning with ``depth`` turns, null beyond the conversation's end."""
    return F.get(path, depth).key


def exits(pending: DataFrame, nodes: DataFrame, longest: int) -> DataFrame:
    """Where each path leaves the tree: end, path, node, bottom (the node's depth) and depth.

    The path agrees with the tree for ``depth`` turns; the last of them lies on the edge of ``node``.
    """
    below = nodes.filter("bottom > 0")
    handle = F.get("edge", two_fattest(F.col("top"), F.col("bottom")) - F.col("top") - 1).key
    handles = below.select(handle.alias("probe"), F.col("key").alias("hit"), F.col("bottom").alias("hit_bottom"))
    found = pending.select("end", "path", root_step().key.alias("node"), F.lit(0).alias("low"), (F.size("path") - 1).alias("high"))
    for _ in range(longest.bit_length()):
        middle = F.when(F.col("low") < F.col("high"), two_fattest(F.col("low"), F.col("high")))
        probed = found.withColumn("middle", middle).withColumn("probe", key_at(F.col("path"), F.col("middle"))).join(handles, "probe", "left")
        found = probed.select(
            "end", "path", F.coalesce("hit", "node").alias("node"), F.coalesce("hit_bottom", "low").alias("low"),
            F.when(F.col("hit").isNull() & F.col("middle").isNotNull(), F.col("middle") - 1).otherwise(F.col("high")).alias("high"),
        )
    # A path that passes the whole edge may go on with a child of which it doesn't reach the handle.
    passes = key_at(F.col("path"), F.col("low")) == F.col("node")
    children = below.select(F.get("edge", F.lit(0)).key.alias("next"), F.col("key").alias("child"))
    reached = found.withColumn("next", F.when(passes, key_at(F.col("path"), F.col("low") + 1))).join(children, "next", "left")
    edges = nodes.select(F.col("key").alias("node"), "top", "bottom", "edge")
    left = reached.select("end", "path", F.coalesce("child", "node").alias("node")).join(edges, "node")
    same = F.filter("edge", lambda x, i: x.key == key_at(F.col("path"), F.col("top") + 1 + i))
    return left.select("end", "path", "node", "bottom", (F.col("top") + F.size(same)).alias("depth"))


def cut_edges(nodes: DataFrame, left: DataFrame) -> DataFrame:
    """Cut the edges of nodes at the depths where paths leave them or end."""
    cuts = left.filter("depth < bottom").groupBy(F.col("node").alias("key")).agg(F.array_sort(F.collect_set("depth")).alias("cuts"))
    lows, highs = F.concat(F.array("top"), "cuts"), F.concat("cuts", F.array("bottom"))
    pieces = nodes.join(cuts, "key", "left").withColumn("cuts", F.coalesce("cuts", F.array().cast("array<int>"))).withColumn("piece", F.explode(F.arrays_zip(lows.alias("low"), highs.alias("high"))))
    low, high = F.col("piece.low"), F.col("piece.high")
    at = lambda depth: F.get("edge", depth - F.col("top") - 1).key
    return pieces.select(
        at(high).alias("key"), F.when(low == F.col("top"), F.col("parent")).otherwise(at(low)).alias("parent"),
        low.alias("top"), high.alias("bottom"), F.slice("edge", low - F.col("top") + 1, high - low).alias("edge"), F.when(low == F.col("top"), F.col("before")).otherwise(F.get("edge", low - F.col("top") - 1).total).alias("before"),
    )


def compacted(ended: DataFrame) -> DataFrame:
    """The compacted nodes of the tree of all paths (end, path).

    Columns: key, parent (its key), top and bottom (the depths of the parent and of the node), edge (the
    beginnings between them, the node's own last) and before (the bytes up to the parent).
    """
    longest = ended.agg(F.max(F.size("path") - 1)).first()[0] or 0
    start = F.array(root_step())
    nodes = ended.sparkSession.range(1).select(root_step().key.alias("key"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), F.lit(-1).alias("top"), F.lit(0).alias("bottom"), start.alias("edge"), F.lit(0).cast("long").alias("before"))
    pending = ended.select("end", "path").filter(F.size("path") > 1)
    while not pending.isEmpty():
        left = stored(exits(pending, nodes, longest), "exits")
        on = left.filter(F.col("depth") < F.size("path") - 1)
        chosen = on.groupBy(key_at(F.col("path"), F.col("depth") + 1).alias("next")).agg(F.min(F.struct("end", "depth", "path")).alias("one")).select("one.*")
        depth, size = F.col("depth"), F.size("path") - 1
        leaves = chosen.select(F.col("end").alias("key"), key_at(F.col("path"), depth).alias("parent"), depth.alias("top"), size.alias("bottom"), F.slice("path", depth + 2, size - depth).alias("edge"), F.get("path", depth).total.alias("before"))
        nodes = stored(cut_edges(nodes, left).union(leaves), "nodes")
        pending = on.select("end", "path").join(nodes.select(F.col("key").alias("end")), "end", "left_anti")
    return nodes


def subtree_sums(nodes: DataFrame, sums: list[str], least: str) -> DataFrame:
    """Sum the columns ``sums``, and take the smallest of ``least``, over each node and all below it.

    Every node holds the sums over less than some distance and knows its ancestor at that distance,
    to which it gives them. So the distance doubles each time.
    """
    held = stored(nodes.select("key", F.col("parent").alias("up"), *sums, least), "sums")
    while not held.filter("up is not null").isEmpty():
        given = held.filter("up is not null").groupBy(F.col("up").alias("key")).agg(*[F.sum(name).alias(f"{name}_given") for name in sums], F.min(least).alias("least_given"))
        ancestors = held.filter("up is not null").select(F.col("key").alias("up"), F.col("up").alias("further"))
        joined = held.join(given, "key", "left").join(ancestors, "up", "left")
        held = stored(joined.select("key", F.col("further").alias("up"), *[(F.col(name) + F.coalesce(f"{name}_given", F.lit(0))).alias(name) for name in sums], F.least(least, "least_given").alias(least)), "sums")
    return held.drop("up")


def build_tree(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTree:
    """The tree of all beginnings of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; the order of turns with one number is fixed by their
    content. A null role or text is empty. Rows without a conv_id take no part. ``conversations`` may
    name further conversations (conv_id), which have no turns and end at the root.

    Nodes have: node (key), depth, conv_id (the smallest that begins so), parent_conv_id (that of the
    node above, null for the root), n_convs, n_children, n_leaves (nodes without children in the
    subtree, itself included) and saved_bytes (for the subtree, text bytes that need not be repeated).
    Without any conversation there are no nodes.
    """
    every = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    whole = stored(paths(turns, every).withColumn("end", F.element_at("path", -1).key), "paths")
    ended = stored(whole.groupBy("end").agg(F.first("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "ended")
    nodes = compacted(ended)
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("n_children"))
    total = F.element_at("edge", -1).total
    known = stored(nodes.join(ended.select(F.col("end").alias("key"), "n", "conv_id"), "key", "left").join(children, "key", "left").fillna(0, ["n", "n_children"]), "known")
    own = known.select("key", "parent", F.col("n").alias("n_convs"), F.when(F.col("n_children") == 0, 1).otherwise(0).alias("n_leaves"), (F.col("n") * total).alias("told"), (total - F.col("before")).alias("kept"), "conv_id")
    summed = subtree_sums(own, ["n_convs", "n_leaves", "told", "kept"], "conv_id").filter("n_convs > 0")
    above = summed.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    full = known.drop("n", "conv_id").join(summed, "key").join(above, "parent", "left")
    expanded = full.select("*", F.posexplode("edge").alias("at", "beginning"))
    # Bytes before this node; all its conversations tell what follows, the tree keeps it once.
    before = F.when(F.col("at") == 0, F.col("before")).otherwise(F.get("edge", F.col("at") - 1).total)
    saved = F.col("told") - F.col("n_convs") * before - (F.col("kept") - (before - F.col("before")))
    found = expanded.select(
        F.col("beginning.key").alias("node"), (F.col("top") + 1 + F.col("at")).cast("long").alias("depth"), "conv_id", F.when(F.col("at") == 0, F.col("above")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(F.col("at") == F.size("edge") - 1, F.col("n_children")).otherwise(1).alias("n_children"), F.col("n_leaves").cast("long").alias("n_leaves"), saved.alias("saved_bytes"),
    )
    return PrefixTree(found, whole.select("conv_id", F.col("end").alias("node")))

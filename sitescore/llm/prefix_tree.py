"""The tree of shared beginnings of conversations, with totals of every subtree.

Conversations that begin with the same turns share the nodes of these turns. A prefix is known by
a 128-bit value made of its turns' hashes, so a node is one group of an aggregation, however many
conversations share it, and no task needs a whole conversation. After that a node is named by
its smallest conversation and its depth.

Subtree totals come from a centroid decomposition of the parent edges. A component is split at its
centroid, the deepest node that still has more than half of the component's weight below it. What
hangs from the centroid is added up once, and the sum is added to the nodes from the centroid to the
component's top. The parts left over are split in turn. As each has half the weight at most, every
node takes part in few splits, however deep or wide the tree is. Components too large for one task are
split by joins over the whole table, and the others by one task each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitescore.llm.stored import stored
from sitescore.plans.joins import broadcast_if_small

#: Turns of all conversations in a component that one task splits.
LOCAL_TURNS = 50_000
#: Turns of one conversation in a window.
WINDOW_TURNS = 10_000


def numbered_turns(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn with its place in its conversation: conv, depth (from 1), a and b (hashes of role and text) and chars.

    Turns are ordered by turn, null first; those with the same number by role and a hash of the text. A null role
    or text counts as empty. Rows without a conversation are left out. Repeated rows are turns of their own.
    """
    role_, text_ = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    rows = conversations.select(
        F.col(conv_id).cast("long").alias("conv"), F.col(turn).alias("turn"), role_.alias("role"), F.length(text_).cast("long").alias("chars"),
        F.xxhash64(F.lit(1), role_, text_).alias("a"), F.xxhash64(F.lit(2), text_, role_).alias("b"), F.monotonically_increasing_id().alias("row"),
    ).filter("conv IS NOT NULL")
    # ranges of one order, so that a conversation of any length is spread over tasks
    order = [F.asc("conv"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("a"), F.asc("row")]
    ranged = stored(rows, "turns").repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()).drop("turn", "role", "row"), "ordered-turns").withColumn("range", F.expr("at div 8589934592"))
    earlier = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("conv", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    starts = starts.select("conv", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return ranged.join(starts, ["conv", "range"]).select("conv", (F.col("at") + F.col("shift")).alias("depth"), "a", "b", "chars")


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """Turns with the value of the prefix that each ends (p, q). It combines the hashes of the prefix's turns at their depths."""
    part = F.expr(f"(depth - 1) div {WINDOW_TURNS}").alias("part")
    salted = turns.select("conv", "depth", "chars", part, F.xxhash64("depth", "a", "b").alias("x"), F.xxhash64("b", "depth", "a").alias("y"))
    earlier = Window.partitionBy("conv").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = salted.groupBy("conv", "part").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    before = sums.select("conv", "part", F.bit_xor("x").over(earlier).alias("x0"), F.bit_xor("y").over(earlier).alias("y0")).filter("part > 0")
    inside = Window.partitionBy("conv", "part").orderBy("depth")
    value = lambda x: F.col(x).bitwiseXOR(F.coalesce(F.col(f"{x}0"), F.lit(0)))
    whole = salted.withColumn("x", F.bit_xor("x").over(inside)).withColumn("y", F.bit_xor("y").over(inside)).join(before, ["conv", "part"], "left")
    return whole.select("conv", "depth", "chars", value("x").alias("p"), value("y").alias("q"))


# --- totals of subtrees ---------------------------------------------------------------

def split_here(parents: list[int], weights: list[int], values: list[tuple[int, int]]) -> list[list[int]]:
    """The sums of values over every node's subtree in one component, by splitting it at centroids.

    Node 0 is the top, and its parent is -1. A node's weight is at least the number of nodes in its subtree.
    """
    weights, sums, left = list(weights), [[0, 0] for _ in parents], [True] * len(parents)
    children: list[list[int]] = [[] for _ in parents]
    for node, parent in enumerate(parents):
        if parent >= 0:
            children[parent].append(node)
    tops = [0]
    while tops:
        top = tops.pop()
        path, half = [top], weights[top] / 2
        while heavy := [c for c in children[path[-1]] if left[c] and weights[c] > half]:
            path.append(heavy[0])
        centroid = path[-1]
        below, first, second = [centroid], 0, 0
        for node in below:
            first += values[node][0]
            second += values[node][1]
            below += [c for c in children[node] if left[c]]
        for node in path:
            sums[node][0] += first
            sums[node][1] += second
            weights[node] -= weights[centroid] if node != centroid else 0
        left[centroid] = False
        tops += [c for c in children[centroid] if left[c]]
        if centroid != top:
            tops.append(top)
    return sums


COMPONENT = ["top", "top_depth"]


def _split_large(nodes: DataFrame, places: DataFrame) -> DataFrame:
    """Splits components until each has LOCAL_TURNS at most. Centroids are left without a component, with their totals complete."""
    done, nodes = [], stored(nodes, "components")
    while True:
        tops = stored(nodes.filter(f"conv = top AND depth = top_depth AND weight > {LOCAL_TURNS}").select(*COMPONENT, F.col("weight").alias("whole")), "large-components")
        if tops.isEmpty():
            done.append(nodes)
            break
        tops = broadcast_if_small(tops)
        done.append(nodes.join(tops, COMPONENT, "left_anti"))
        large = nodes.join(tops, COMPONENT).withColumn("heavy", F.expr("2 * weight > whole"))
        cuts = large.filter("heavy").groupBy(*COMPONENT).agg(F.max(F.struct("depth", "conv", "weight")).alias("cut"))
        # the node's own ancestor just below the centroid's depth tells where it belongs
        steps = places.select("conv", (F.col("depth") - 1).alias("cut_depth"), "owner", "parent")
        large = large.join(broadcast_if_small(stored(cuts, "centroids")), COMPONENT).withColumn("cut_depth", F.col("cut.depth")).join(steps, ["conv", "cut_depth"], "left")
        is_cut = F.expr("depth = cut.depth AND conv = cut.conv")
        below = F.expr("depth > cut.depth AND parent_at_cut = cut.conv")
        large = stored(large.withColumnRenamed("parent", "parent_at_cut").withColumn("is_cut", is_cut).withColumn("below", F.coalesce(below, F.lit(False))), "split")
        totals = stored(large.filter("is_cut OR below").groupBy(*COMPONENT).agg(F.sum("leaf").alias("leaves"), F.sum("saving").alias("savings")), "component-totals")
        nodes = stored(large.join(broadcast_if_small(totals), COMPONENT).select(
            "conv", "depth", "above", "n_convs", "n_children", "leaf", "saving",
            F.expr("IF(heavy AND NOT is_cut, weight - cut.weight, weight)").alias("weight"),
            F.expr("n_leaves + IF(heavy, leaves, 0)").alias("n_leaves"), F.expr("saved + IF(heavy, savings, 0)").alias("saved"),
            F.expr("CASE WHEN is_cut THEN NULL WHEN below THEN owner ELSE top END").alias("top"),
            F.expr("CASE WHEN is_cut THEN NULL WHEN below THEN cut.depth + 1 ELSE top_depth END").alias("top_depth")), "components")
    whole = done[0]
    for some in done[1:]:
        whole = whole.unionByName(some)
    return whole


def _groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[dict[str, list]]:
    """The columns of each run of rows with equal keys, also across batches."""
    held: dict[str, list] | None = None
    for batch in batches:
        columns = batch.to_pydict()
        values, start = list(zip(*(columns[k] for k in keys))), 0
        for end in range(1, len(values) + 1):
            if end < len(values) and values[end] == values[start]:
                continue
            part = {c: v[start:end] for c, v in columns.items()}
            if held is not None and tuple(held[k][0] for k in keys) == values[start]:
                part = {c: held[c] + v for c, v in part.items()}
            elif held is not None:
                yield held
            held, start = part, end
    if held is not None:
        yield held


def _split_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the totals within each component to its nodes. They come component by component, the top first."""
    made: dict[str, list] = {}
    for group in _groups(batches, COMPONENT):
        if group["top"][0] is not None:
            at = {node: i for i, node in enumerate(zip(group["conv"], group["depth"]))}
            parents = [-1, *(at[above, depth - 1] for above, depth in list(zip(group["above"], group["depth"]))[1:])]
            sums = split_here(parents, group["weight"], list(zip(group["leaf"], group["saving"])))
            group["n_leaves"] = [a + b for a, (b, _) in zip(group["n_leaves"], sums)]
            group["saved"] = [a + b for a, (_, b) in zip(group["saved"], sums)]
        for name in NODE:
            made.setdefault(name, []).extend(group[name])
        if len(made["conv"]) >= 10_000:
            yield pa.RecordBatch.from_pydict(made, NODE_SCHEMA)
            made = {}
    if made:
        yield pa.RecordBatch.from_pydict(made, NODE_SCHEMA)


NODE = ["conv", "depth", "above", "n_convs", "n_children", "n_leaves", "saved"]
NODE_SCHEMA = pa.schema([(n, pa.int64()) for n in NODE])


# --- the tree ---------------------------------------------------------------------------

def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    turns are as :func:`numbered_turns` returns them, with depths from 1 without gaps. conversations (conv) may
    name more, without any turns; these end at the root, which stands for no turns at all.

    Nodes have conv_id (the smallest conversation that begins with the node's turns), depth, parent_conv_id, n_convs
    (conversations that begin so), n_children, and over the subtree n_leaves and saved_chars: the characters not stored
    again if every node keeps its last text once. Ends have conv_id, node_conv_id and depth. No conversation at all gives no node.
    """
    turns = stored(turns, "turns")
    lengths = turns.groupBy("conv").agg(F.max("depth").alias("n_turns"))
    everyone = lengths if conversations is None else conversations.select("conv").dropna().distinct().join(lengths, "conv", "full")
    everyone = stored(everyone.select("conv", F.coalesce("n_turns", F.lit(0)).alias("n_turns")), "conversations")
    prefixes = stored(_with_prefixes(turns).join(everyone, "conv"), "prefixes")
    nodes = stored(prefixes.groupBy("p", "q", "depth").agg(
        F.min("conv").alias("owner"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"), F.sum(F.expr("n_turns - depth + 1")).alias("weight")), "nodes")
    owners = stored(prefixes.select("conv", "depth", "p", "q").join(nodes.select("p", "q", "depth", "owner"), ["p", "q", "depth"]).select("conv", "depth", "owner"), "owners")
    smallest, n_all = everyone.agg(F.min("conv"), F.count("*")).first()
    above = owners.select("conv", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("parent"))
    places = stored(owners.join(above, ["conv", "depth"], "left").fillna({"parent": smallest or 0}), "places")

    parents = places.select(F.col("conv").alias("owner"), "depth", F.col("parent").alias("above"))
    nodes = nodes.join(parents, ["owner", "depth"]).withColumnRenamed("owner", "conv").drop("p", "q")
    children = nodes.groupBy(F.col("above").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    firsts = places.filter("depth = 1").select("conv", F.col("owner").alias("top"), F.lit(1).cast("long").alias("top_depth"))
    forest = nodes.join(children, ["conv", "depth"], "left").join(firsts, "conv").select(
        "conv", "depth", "above", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.expr("IF(n_children IS NULL, 1L, 0L)").alias("leaf"),
        F.expr("(n_convs - 1) * chars").alias("saving"), "weight", F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved"), *COMPONENT)

    pieces = _split_large(forest, places).repartition(*COMPONENT).sortWithinPartitions(*COMPONENT, "depth")
    summed = stored(pieces.mapInArrow(_split_small, ", ".join(f"{n} long" for n in NODE)), "tree")
    root = summed.filter("depth = 1").agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")).filter(F.lit(n_all > 0)).select(
        F.lit(smallest).cast("long").alias("conv"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast("long").alias("above"), F.lit(n_all).cast("long").alias("n_convs"),
        "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved", F.lit(0)).alias("saved"))
    tree = summed.unionByName(root).toDF("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    last = everyone.withColumnRenamed("n_turns", "depth").join(owners, ["conv", "depth"], "left")
    return tree, last.select(F.col("conv").alias("conv_id"), F.coalesce("owner", F.lit(smallest)).cast("long").alias("node_conv_id"), "depth")


def end_digests(ends: DataFrame, most: int = 500) -> DataFrame:
    """For each node at which conversations end, ends_sha256: the hash of their ids in ascending order, joined by commas.

    The ids are joined in parallel, ``most`` at a time. One task then feeds a node's parts to the hash one by one, as the hash demands, and keeps none.
    """
    keys = ["node_conv_id", "depth"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for group in _groups([batch], keys):
                ids = group["conv_id"]
                made += [(group[keys[0]][0], group[keys[1]][0], ids[i], ",".join(map(str, ids[i : i + most]))) for i in range(0, len(ids), most)]
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=[*keys, "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed, made = None, hashlib.sha256(), []
        for batch in batches:
            for a, b, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    hashed.update(b",")
                else:
                    made += [(*node, hashed.hexdigest())] if node else []
                    node, hashed = (a, b), hashlib.sha256()
                hashed.update(ids.encode())
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=[*keys, "ends_sha256"])
                made = []
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, hashed.hexdigest())], names=[*keys, "ends_sha256"])

    parts = ends.repartitionByRange(*keys, "conv_id").sortWithinPartitions(*keys, "conv_id").mapInArrow(join, "node_conv_id long, depth long, first long, ids string")
    return parts.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(digest, "node_conv_id long, depth long, ends_sha256 string")

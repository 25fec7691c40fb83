"""The trie of conversations that begin alike, with totals for every branch.

A node is a sequence of turns that at least one conversation begins with. It
is known by the smallest conversation that does and by its depth, the number
of turns. Training on a trie instead of on its conversations reads shared
openings once.

Totals of whole branches come from centroid decomposition. A component of the
forest is split at its centroid, below which lies about half of it: what lies
there is added to all nodes from the centroid up to the component's top, and
the parts that remain are split in turn. Every node gets at most one addition
for each halving, however deep the trie is. Components that are too large for
a task are split by joins, the others within tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.running import numbered_turns, with_running
from cartlens.llm.storage import settle

# A component of up to so many turns, counted for each conversation, is split within a task.
TASK_TURNS = 100_000
# Turns of one conversation that are looked at together.
PART_TURNS = 10_000
# Conversation ids that are joined to one text.
IDS_A_PIECE = 10_000

NODE = ["conv_id", "depth"]


def prefixes(conversations: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """All beginnings of all conversations: conv_id, depth, a, b, parent_a, parent_b, chars, turns_left.

    (a, b) identify the sequence of turns, 128 bits in all; `chars` are the
    code points of its last text, `turns_left` the turns that follow in this
    conversation. Depth 0 is the beginning without turns.
    """
    turns = numbered_turns(conversations)
    # Each turn is hashed with its place, so the sum of all hashes up to a turn tells the whole sequence.
    both = F.struct(F.xxhash64("place", "role", "text").alias("a"), F.xxhash64("text", "role", "place").alias("b"))
    turns = turns.select("conv_id", F.col("place").alias("depth"), F.length("text").cast("long").alias("chars"), both.alias("own"))
    turns = turns.select("*", "own.a", "own.b", F.floor(F.col("depth") / PART_TURNS).alias("part"))
    turns = settle(turns, "hashed-turns")
    summed = with_running(turns, "conv_id", "part", ["depth"], ["a", "b"], "bit_xor")
    lengths = settle(turns.groupBy("conv_id").agg(F.max("depth").alias("turns")), "conversation-lengths")
    parent = [F.col(x).bitwiseXOR(F.col(f"own.{x}")).alias(f"parent_{x}") for x in ("a", "b")]
    summed = summed.join(lengths, "conv_id").select(*NODE, "a", "b", *parent, "chars", (F.col("turns") - F.col("depth")).alias("turns_left"))
    if turnless is not None:
        lengths = lengths.unionByName(turnless.select("conv_id", F.lit(0).cast("long").alias("turns")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = lengths.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("parent_a"), none.alias("parent_b"), zero.alias("chars"), F.col("turns").alias("turns_left"))
    return settle(summed.unionByName(roots), "beginnings")


def ends_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node: a, b, ends_sha256.

    Ids are in ascending order, in decimal, with commas between. The digest of
    a node can only be computed in order, so ids are joined to longer texts first.
    """
    ends = members.where("turns_left = 0").select("a", "b", "conv_id", F.floor(F.col("conv_id") / IDS_A_PIECE).alias("piece"))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy("a", "b", "piece").agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if node != (a, b):
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (a, b), sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=["a", "b", "ends_sha256"])

    in_order = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids")
    return in_order.mapInPandas(digest, "a long, b long, ends_sha256 string")


def split_within_task(parent: list[int], weight: list[int], values: np.ndarray) -> np.ndarray:
    """Totals of `values` (one row for each node) over each node and all below it.

    `parent` is -1 at the top of a component. `weight` is positive and adds up
    from below: that of a node is more than that of its children together.
    """
    children: list[list[int]] = [[] for _ in parent]
    for node, above in enumerate(parent):
        if above >= 0:
            children[above].append(node)
    totals, weight = np.zeros_like(values), list(weight)
    tops, is_split = [node for node, above in enumerate(parent) if above < 0], bytearray(len(parent))
    while tops:
        top = tops.pop()
        path, heavy = [], top
        while heavy is not None:
            path.append(heavy)
            heavy = next((c for c in children[heavy] if not is_split[c] and 2 * weight[c] >= weight[top]), None)
        centroid = path.pop()
        below = [centroid]
        for node in below:
            below += [c for c in children[node] if not is_split[c]]
        totals[[*path, centroid]] += values[below].sum(axis=0)
        for node in path:
            weight[node] -= weight[centroid]
        is_split[centroid] = True
        tops += [c for c in children[centroid] if not is_split[c]]
        if path:
            tops.append(top)
    return totals


def _split_large(forest: DataFrame, values: list[str], owners: DataFrame, limit: int) -> tuple[DataFrame, DataFrame | None]:
    """Split each component of more than `limit` turns at its centroid: components that need no more splits, and the others."""
    component = ["top_conv_id", "top_depth"]
    sizes = settle(forest.groupBy(*component).agg(F.max("weight").alias("size")), "component-sizes")
    small = forest.join(sizes.where(F.col("size") <= limit), component, "left_semi")
    if not sizes.where(F.col("size") > limit).take(1):
        return small, None
    large = settle(forest.join(sizes.where(F.col("size") > limit), component), "large-components")
    # All nodes with at least half of the weight lie on one way down; the lightest is the last of them.
    lowest = F.min_by(F.struct("conv_id", "depth", "weight"), "weight").alias("centroid")
    centroids = settle(large.where(2 * F.col("weight") >= F.col("size")).groupBy(*component).agg(lowest), "centroids")

    beginning = owners.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), "owner", "parent")
    on_way = (F.col("of") == F.col("centroid.conv_id")) & (F.col("at") < F.col("centroid.depth")) & (F.col("at") >= F.col("top_depth"))
    above = centroids.join(beginning, on_way).select(*component, F.col("owner").alias("conv_id"), F.col("at").alias("depth"), F.lit(True).alias("above"))
    placed = large.join(centroids, component).join(above, [*component, *NODE], "left")
    # The beginning that is one turn longer than the centroid tells which part a node below it belongs to.
    next_turn = (F.col("of") == F.col("conv_id")) & (F.col("at") == F.col("centroid.depth") + 1) & (F.col("depth") >= F.col("at"))
    placed = placed.join(beginning, next_turn, "left")
    is_centroid = F.struct("conv_id", "depth") == F.struct("centroid.conv_id", "centroid.depth")
    below = F.coalesce(F.col("parent") == F.col("centroid.conv_id"), F.lit(False))
    placed = settle(placed.withColumns({"is_centroid": is_centroid, "below": below}), "placed-nodes")

    under = placed.where("below OR is_centroid").groupBy(*component).agg(*[F.sum(v).alias(f"{v} under") for v in values])
    placed = placed.join(settle(under, "component-totals"), component)
    gains = F.col("is_centroid") | F.col("above").isNotNull()
    is_top = F.col("below") & (F.col("owner") == F.col("conv_id")) & (F.col("at") == F.col("depth"))
    changed = {f"{v} total": F.col(f"{v} total") + F.when(gains, F.col(f"{v} under")).otherwise(0) for v in values}
    changed |= {v: F.when(F.col("is_centroid"), 0).otherwise(F.col(v)) for v in values}
    changed |= {
        "weight": F.when(F.col("above"), F.col("weight") - F.col("centroid.weight")).when(F.col("is_centroid"), 1).otherwise(F.col("weight")),
        "parent_conv_id": F.when(~is_top & ~F.col("is_centroid"), F.col("parent_conv_id")),
        # A centroid is a component of its own from now on.
        "top_conv_id": F.when(F.col("below"), F.col("owner")).when(F.col("is_centroid"), F.col("conv_id")).otherwise(F.col("top_conv_id")),
        "top_depth": F.when(F.col("below"), F.col("at")).when(F.col("is_centroid"), F.col("depth")).otherwise(F.col("top_depth")),
    }
    return small, settle(placed.withColumns(changed).select(*forest.columns), "split-components")


def branch_totals(nodes: DataFrame, values: list[str], owners: DataFrame, limit: int) -> DataFrame:
    """Totals of `values` over each node's whole branch: conv_id, depth and `values`.

    `nodes` has conv_id, depth, parent_conv_id, weight and `values`; `weight`
    counts the turns of all conversations in the branch, and the node itself
    for each. `limit` is the weight up to which a component fits a task.
    `owners` (conv_id, depth, owner, parent) tells which node each
    beginning of a conversation is, and that node's parent. It is read only if
    the trie is too large for one task.
    """
    zero = F.lit(0).cast("long")
    start = {f"{v} total": zero for v in values} | {"top_conv_id": zero, "top_depth": zero}
    forest = settle(nodes.select(*NODE, "parent_conv_id", "weight", *values).withColumns(start), "trie")
    size = forest.agg(F.max("weight")).first()[0] or 0
    if size > limit:
        owners = settle(owners, "owners")
    parts, rest = [], forest
    while rest is not None:
        small, rest = _split_large(rest, values, owners, limit)
        parts.append(small)
    for part in parts[1:]:
        parts[0] = parts[0].unionByName(part)

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        nodes = list(zip(rows["conv_id"], rows["depth"]))
        places = {node: place for place, node in enumerate(nodes)}
        parent = [-1 if pd.isna(p) else places[int(p), d - 1] for p, (_, d) in zip(rows["parent_conv_id"], nodes)]
        found = split_within_task(parent, rows["weight"].tolist(), rows[values].to_numpy(np.int64))
        return rows[NODE].assign(**{v: found[:, n] + rows[f"{v} total"] for n, v in enumerate(values)})

    # Small components share tasks.
    bucket = F.pmod(F.xxhash64("top_conv_id", "top_depth"), F.lit(ceil(size / limit) or 1))
    return parts[0].groupBy(bucket).applyInPandas(add_up, f"conv_id long, depth long, {', '.join(f'{v} long' for v in values)}")


def conversation_trie(conversations: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie of `conversations` (conv_id, turn, role, text).

    Turns are ordered by turn (null first), role and text; null roles and
    texts are empty. Repeated rows are turns of their own, and rows without
    conv_id are left out. `turnless` may list further conversations (conv_id)
    without turns. Without conversations there are no nodes.

    Returns for each node: conv_id, the smallest conversation that begins with
    it; depth; parent_conv_id, that of its parent, null at the root; n_convs,
    how many conversations begin with it; n_children; n_leaves, the nodes
    without children in its branch; saved_tokens, the code points that its
    branch spares, as each node's last text is read once instead of n_convs
    times; ends_sha256, a digest of the ids of conversations that end here.
    """
    members = prefixes(conversations, turnless)
    own = ["depth", "chars", "parent_a", "parent_b"]
    nodes = members.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.sum(F.col("turns_left") + 1).alias("weight"),
        *[F.first(c).alias(c) for c in own],
    )
    nodes = settle(nodes, "trie-nodes")
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = settle(nodes.join(parents, ["parent_a", "parent_b"], "left"), "linked-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, "n_children")
    nodes = nodes.withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
    nodes = settle(nodes.withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars")), "counted-nodes")

    owners = members.select("conv_id", "depth", "a", "b").join(
        nodes.select("a", "b", F.col("conv_id").alias("owner"), F.col("parent_conv_id").alias("parent")), ["a", "b"]
    )
    totals = branch_totals(nodes, ["n_leaves", "saved_tokens"], owners.drop("a", "b"), TASK_TURNS)
    out = nodes.drop("n_leaves", "saved_tokens").join(totals, NODE).join(ends_digests(members), ["a", "b"], "left")
    nobody = F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")
    return out.select(*NODE, "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", nobody)

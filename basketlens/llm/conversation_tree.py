"""The tree of shared beginnings of conversations: who starts alike, for how long, and what sharing it saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.sequences import joined_sha256, numbered
from basketlens.llm.storage import stored
from basketlens.llm.tree_totals import subtree_totals

#: Turns of one conversation, or ids of one list, that are gathered at once.
BLOCK = 4096
#: Parents with over this share of all nodes as children are few enough to broadcast.
WIDE_SHARE = 1e-4

KEY = ["depth", "key_1", "key_2"]
EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def _beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included, with a 128-bit key of its turns.

    A key is the XOR of hashes of each turn with its place, so it can be summed up in blocks, and a step back is one more XOR.
    """
    placed = numbered(turns, "conv_id", ["turn"], ["role", "text"]).select(
        "conv_id", "position", F.xxhash64("position", "role", "text").alias("hash_1"), F.xxhash64("text", "role", "position").alias("hash_2"),
        F.char_length("text").cast("long").alias("chars"), F.floor(F.col("position") / BLOCK).alias("block"),
    )
    upto = Window.partitionBy("conv_id", "block").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Only conversations of several blocks have a row here that matters.
    several = placed.where(F.col("position") >= BLOCK).select("conv_id").distinct()
    sums = placed.join(several, "conv_id", "left_semi").groupBy("conv_id", "block").agg(*(F.bit_xor(f"hash_{i}").alias(f"sum_{i}") for i in (1, 2)))
    before = sums.select("conv_id", "block", *(F.bit_xor(f"sum_{i}").over(earlier).alias(f"before_{i}") for i in (1, 2))).where("block > 0")
    keys = [F.bit_xor(f"hash_{i}").over(upto).bitwiseXOR(F.coalesce(f"before_{i}", F.lit(0))).alias(f"key_{i}") for i in (1, 2)]
    longer = placed.join(before, ["conv_id", "block"], "left").select("conv_id", (F.col("position") + 1).alias("depth"), *keys, "hash_1", "hash_2", "chars")
    zero = F.lit(0).cast("long")
    return longer.union(ids.select("conv_id", *(zero.alias(c) for c in longer.columns[1:])))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations, as the node of a tree.

    ``turns`` needs ``conv_id`` and ``turn`` (long), ``role`` and ``text``; other columns are ignored. A conversation's turns are taken
    by turn, nulls first, then by role and text; a null role or text counts as empty. ``conversations`` (``conv_id``) adds
    conversations without turns. Rows without ``conv_id`` take no part. Two beginnings are one node if their roles and texts are equal in turn,
    so the root, at depth 0, is every conversation's.

    Returns ``conv_id`` (the least among the node's members), ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (characters saved in its subtree if each
    node's last text were stored once instead of for each member) and ``ends_sha256`` (SHA-256 of the ids of the members that end here,
    ascending, joined by commas). No conversations: no rows.
    """
    empty = F.lit("")
    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")
    )
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL"))
    all_ = stored(_beginnings(turns, ids.distinct()), "beginnings")

    nodes = stored(all_.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("hash_1", "hash_2", "chars"))), "nodes")
    above = [(F.col("depth") - 1).alias("depth"), *(F.col(f"key_{i}").bitwiseXOR(F.col(f"hash_{i}")).alias(f"key_{i}") for i in (1, 2))]
    below = nodes.where("depth > 0").select(F.struct(*above).alias("up"), F.struct("conv_id", "depth").alias("id"))
    children = below.groupBy("up").agg(F.count("*").alias("n_children")).select("up.*", "n_children")
    nodes = stored(nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "nodes")

    parents = nodes.select(F.struct(*KEY).alias("up"), F.struct("conv_id", "depth").alias("parent"), "n_children").where("n_children > 0")
    wide = F.col("n_children") > WIDE_SHARE * nodes.count()
    few = F.broadcast(parents.where(wide).drop("n_children"))  # at most 1 / WIDE_SHARE rows, as no node has two parents
    linked = below.join(few, "up").union(below.join(few, "up", "left_anti").join(parents.where(~wide).drop("n_children"), "up")).select("id", "parent")
    tree = nodes.select(F.struct("conv_id", "depth").alias("id"), "depth", "n_convs", "n_children", "key_1", "key_2", "chars").join(linked, "id", "left")
    tree = stored(tree.select("*", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "tree")
    totals = subtree_totals(tree.select("id", "parent", "depth", "n_leaves", "saved_tokens"), ["n_leaves", "saved_tokens"])

    ends = all_.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    lists = ends.groupBy(*KEY, F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("piece"))
    sums = joined_sha256(lists, KEY, ["block"], ",")
    return tree.drop("n_leaves", "saved_tokens").join(totals, "id").join(sums, KEY, "left").select(
        "id.conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256"),
    )

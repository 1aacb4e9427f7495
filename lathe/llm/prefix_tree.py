"""The tree of shared conversation beginnings, with sums over its subtrees by the Euler tour technique.

A node is a distinct sequence of first turns.  Its subtree's leaves and savings are not summed level by level, since a
conversation may be very long, but along a tour: every node has an arc that enters it and one that leaves it, and each
arc knows the next.  Ranking that list gives each arc the sums of what follows it; a subtree's sum is the difference
between its two arcs.

The list is ranked by doubling: in each pass an arc takes over what its next arc has gathered.  About one arc in
``RULER_EVERY`` is a ruler, where the others stop; only the short list of rulers is followed to the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lathe.llm.storage import stored
from lathe.llm.streams import joined_in_order
from lathe.llm.turns import with_positions

RULER_EVERY = 32
#: Children of one node are chained in this many buckets, so that a node with very many is no hot spot.
BUCKETS = 256
#: Ids of conversations that end in one node are joined in pieces of this range.
ID_RANGE = 1 << 16

NODE = ["conv_id", "depth"]


def _hashes(*columns: str) -> list[Column]:
    """Two independent 64-bit hashes of ``columns``."""
    return [F.xxhash64(F.lit(salt), *columns) for salt in (1, 2)]


def _passes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, here, above, n_chars``: the nodes that each conversation passes below the root.

    ``here`` names the first ``depth`` turns: the exclusive or of their hashes, which include the position.
    Stretches of a long conversation are combined in the same way.
    """
    one, two = _hashes("position", "role", "text")
    rows = with_positions(turns).select(
        "conv_id", F.col("position").alias("depth"), F.floor(F.col("position") / 1024).alias("stretch"),
        one.alias("one"), two.alias("two"), F.length("text").cast("long").alias("n_chars"))
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("conv_id", "stretch").agg(F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
              .select("conv_id", "stretch", F.bit_xor("one").over(before).alias("one_before"),
                      F.bit_xor("two").over(before).alias("two_before")).where("one_before is not null"))
    running = (rows.withColumn("one_here", F.bit_xor("one").over(so_far)).withColumn("two_here", F.bit_xor("two").over(so_far))
               .join(starts, ["conv_id", "stretch"], "left"))
    here = [F.col(f"{c}_here").bitwiseXOR(F.coalesce(f"{c}_before", F.lit(0))) for c in ("one", "two")]
    return running.select("conv_id", "depth", F.struct(*here).alias("here"),
                          F.struct(here[0].bitwiseXOR(F.col("one")), here[1].bitwiseXOR(F.col("two"))).alias("above"), "n_chars")


def _nodes(passes: DataFrame) -> DataFrame:
    """``conv_id, depth, parent_conv_id, n_convs, n_chars, here`` of every node.

    The smallest conversation of a node and its depth name it: nodes of one depth share no conversation.
    """
    found = stored(passes.groupBy("depth", "here").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("above").alias("above"),
        F.first("n_chars").alias("n_chars")), "nodes")
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("here").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return found.join(parents, ["depth", "above"], "left").drop("above")


def _tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number of children of each parent, and the arcs of the tour.

    An arc is ``conv_id, step``: step ``2 * depth`` enters the node, ``2 * depth + 1`` leaves it.  ``next_conv_id`` and
    ``next_step`` name the arc after it, null at the end; ``leaves`` and ``saved`` count where a node is entered.
    """
    child = nodes.where("depth > 0").select("conv_id", "depth", "parent_conv_id", F.pmod(F.xxhash64("conv_id"), F.lit(BUCKETS)).alias("bucket"))
    sibling = F.lead("conv_id").over(Window.partitionBy("parent_conv_id", "depth", "bucket").orderBy("conv_id"))
    buckets = stored(child.groupBy("parent_conv_id", "depth", "bucket").agg(F.min("conv_id").alias("first"), F.count("*").alias("n")), "buckets")
    following = buckets.select("parent_conv_id", "depth", "bucket", F.lead("first").over(
        Window.partitionBy("parent_conv_id", "depth").orderBy("bucket")).alias("next_first"))
    children = (buckets.groupBy("parent_conv_id", "depth").agg(F.sum("n").alias("n_children"), F.min_by("first", "bucket").alias("first"))
                .select(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"), "n_children", "first"))
    enter = nodes.join(children, NODE, "left").select(
        "conv_id", (2 * F.col("depth")).alias("step"), F.coalesce("first", "conv_id").alias("next_conv_id"),
        F.when(F.col("first").isNull(), 2 * F.col("depth") + 1).otherwise(2 * F.col("depth") + 2).alias("next_step"),
        F.col("first").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"))
    after = F.coalesce("sibling", "next_first")
    zero = F.lit(0).cast("long")
    leave = child.withColumn("sibling", sibling).join(following, ["parent_conv_id", "depth", "bucket"]).select(
        "conv_id", (2 * F.col("depth") + 1).alias("step"), F.coalesce(after, "parent_conv_id").alias("next_conv_id"),
        F.when(after.isNull(), 2 * F.col("depth") - 1).otherwise(2 * F.col("depth")).alias("next_step"), zero.alias("leaves"), zero.alias("saved"))
    end = nodes.where("depth = 0").select("conv_id", F.lit(1).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("long"), zero, zero)
    return children.drop("first"), enter.union(leave).union(end)


def _jump(arcs: DataFrame, open_arcs: Column) -> DataFrame:
    """``arcs`` after those that are open take over the sums and the next arc of their next arc."""
    ahead = arcs.select(F.col("conv_id").alias("next_conv_id"), F.col("step").alias("next_step"),
                        F.col("next_conv_id").alias("far_conv_id"), F.col("next_step").alias("far_step"),
                        F.col("leaves").alias("far_leaves"), F.col("saved").alias("far_saved"))
    moved = arcs.where(open_arcs).join(ahead, ["next_conv_id", "next_step"]).select(
        "conv_id", "step", F.col("far_conv_id").alias("next_conv_id"), F.col("far_step").alias("next_step"),
        (F.col("leaves") + F.col("far_leaves")).alias("leaves"), (F.col("saved") + F.col("far_saved")).alias("saved"))
    return stored(arcs.where(~open_arcs).union(moved), "arcs")


def ranked(arcs: DataFrame) -> DataFrame:
    """``conv_id, step, leaves, saved`` of every arc: sums over it and all arcs after it."""

    def is_ruler(*arc: str) -> Column:
        return F.pmod(F.xxhash64(*arc), F.lit(RULER_EVERY)) == 0

    waiting = F.col("next_step").isNotNull() & ~is_ruler("next_conv_id", "next_step")
    arcs = stored(arcs, "arcs")
    while not arcs.where(waiting).isEmpty():
        arcs = _jump(arcs, waiting)
    going = F.col("next_step").isNotNull()
    rulers = arcs.where(is_ruler("conv_id", "step"))
    while not rulers.where(going).isEmpty():
        rulers = _jump(rulers, going)
    ahead = rulers.select(F.col("conv_id").alias("next_conv_id"), F.col("step").alias("next_step"),
                          F.col("leaves").alias("far_leaves"), F.col("saved").alias("far_saved"))
    return arcs.join(ahead, ["next_conv_id", "next_step"], "left").select(
        "conv_id", "step", *((F.col(c) + F.coalesce(f"far_{c}", F.lit(0))).alias(c) for c in ("leaves", "saved")))


def _ends(passes: DataFrame, nodes: DataFrame) -> DataFrame:
    """``conv_id, depth, sha256``: digest of the ids of the conversations that end in a node."""
    ends = passes.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.max_by("here", "depth").alias("here"))
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    parts = (ends.groupBy("depth", "here", F.floor(F.col("conv_id") / ID_RANGE).alias("place"))
             .agg(F.concat_ws(",", ids).alias("ids")).join(nodes.select(*NODE, "here"), ["depth", "here"]))
    return joined_in_order(parts, NODE, ["place"], "ids", ",")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    ``conv_id`` (smallest member) and ``depth`` (its number of turns) name a node; ``parent_conv_id`` with ``depth - 1``
    its parent.  ``n_convs`` counts the members, the conversations that begin so, ``n_children`` and ``n_leaves`` the nodes
    below; ``saved_tokens`` is what storing each node's last text once saves in its subtree, in characters;
    ``ends_sha256`` digests the ids of the members that end here, ascending and joined by commas.

    ``conversations`` (``conv_id``) names conversations that may have no turns; they belong to the root.  Turns are taken
    by ``turn`` (nulls first), ``role`` and ``text``; null roles and texts are empty, repeated rows are turns of their own,
    and rows with a null ``conv_id`` are left out.  Without conversations there are no nodes.
    """
    turns = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    zero = F.lit(0).cast("long")
    empty = named.where("conv_id is not null").distinct().select(
        "conv_id", zero.alias("depth"), F.struct(zero, zero).alias("here"), F.lit(None).alias("above"), zero.alias("n_chars"))
    passes = stored(_passes(turns).union(empty), "passes")
    nodes = stored(_nodes(passes), "tree")
    children, arcs = _tour(nodes)
    enters = F.col("step") % 2 == 0
    sums = ranked(arcs).groupBy("conv_id", F.floor(F.col("step") / 2).alias("depth")).agg(
        *(F.sum(F.when(enters, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("leaves", "saved")))
    return (nodes.join(sums, NODE).join(children, NODE, "left").join(_ends(passes, nodes), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))

"""Reply-forest operators: chain resolution, reply cycles and subtree totals.

Comments form a forest through ``reply_to_comment_id``.  Threads can be
hundreds of replies deep, so following parents one level per join would take
hundreds of shuffles.  These operators use pointer doubling instead: every
round each unresolved comment jumps to its pointer's pointer, so a chain of
depth ``d`` resolves in about ``log2(d)`` rounds.  Each round is one equi-join
of the shrinking unresolved set against the state; only the rows a round
touches are written (checkpointed), so the plan stays short, a lost executor
recomputes from the last round, and the work per round shrinks with the
unresolved set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialspark.session import cut_lineage

PURGED = "purged"
ROOT = "root"
NO_PARENT = "no_parent"
MISSING_PARENT = "missing_parent"
CYCLE = "cycle"


def resolve_reply_chains(comments: DataFrame, blacklist: DataFrame | None = None) -> DataFrame:
    """Follow every comment's parents to the first terminal on its chain.

    ``comments`` has one row per ``comment_id`` with ``reply_to_post_id`` and
    ``reply_to_comment_id``; ``blacklist`` has ``comment_id``.  Terminals, in
    order of precedence on a node:

    * ``purged``: the comment is blacklisted, or its parent id is blacklisted
      even though that id is absent from ``comments``;
    * ``root``: a top-level comment (``reply_to_post_id`` set);
    * ``no_parent``: both parent columns are null;
    * ``missing_parent``: the parent id is no comment's id;
    * ``cycle``: the chain never reaches a terminal.

    Returns ``comment_id, status, anchor_id, post_id, depth`` for every input
    comment: the status of the first terminal above it (itself included),
    that terminal's id, the root post for ``root`` chains, and the number of
    parent steps to the terminal (the distance to the nearest blacklisted
    ancestor for ``purged``, the reply depth for ``root``).
    """
    nodes = comments.select("comment_id", "reply_to_post_id", "reply_to_comment_id")
    if blacklist is not None:
        banned = blacklist.select(F.col("comment_id").alias("banned_id")).dropDuplicates(["banned_id"])
        nodes = nodes.join(banned, nodes.comment_id == banned.banned_id, "left")
        is_banned = F.col("banned_id").isNotNull()
    else:
        is_banned = F.lit(False)

    status = (F.when(is_banned, F.lit(PURGED))
              .when(F.col("reply_to_post_id").isNotNull(), F.lit(ROOT))
              .when(F.col("reply_to_comment_id").isNull(), F.lit(NO_PARENT)))
    state = (nodes
             .withColumn("status", status)
             .select(
                 F.col("comment_id").alias("id"),
                 "status",
                 F.when(F.col("status").isNull(), F.col("reply_to_comment_id")).alias("ptr"),
                 F.when(F.col("status").isNotNull(), F.col("comment_id")).alias("anchor_id"),
                 F.when(F.col("status") == ROOT, F.col("reply_to_post_id")).alias("post_id"),
                 F.when(F.col("status").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("depth"),
                 F.lit(True).alias("real")))
    if blacklist is not None:
        # Blacklisted ids that are absent still purge their replies: they take
        # part as lookup targets only.
        absent = banned.join(comments.select("comment_id"),
                             banned.banned_id == comments.comment_id, "left_anti")
        state = state.unionByName(absent.select(
            F.col("banned_id").alias("id"), F.lit(PURGED).alias("status"),
            F.lit(None).cast("long").alias("ptr"), F.col("banned_id").alias("anchor_id"),
            F.lit(None).cast("long").alias("post_id"), F.lit(0).alias("depth"),
            F.lit(False).alias("real")))

    # Resolved rows never change again, so each round writes only the rows it
    # touched: the pending set shrinks and resolved rows accumulate as chunks.
    state = cut_lineage(state)
    resolved = [state.where(F.col("status").isNotNull())]
    pending = state.where(F.col("status").isNull())
    pending_count = pending.count()
    while pending_count:
        known = resolved[0]
        for chunk in resolved[1:]:
            known = known.unionByName(chunk)
        # Only the rows the pending ones point at are looked up.  Once few are
        # pending (deep chains only), adaptive execution broadcasts their
        # pointers and scans the state instead of shuffling it again.
        pointed = pending.select(F.col("ptr").alias("id")).distinct()
        lookup = known.unionByName(pending).join(pointed, "id", "left_semi").select(
            F.col("id").alias("l_id"), F.col("status").alias("l_status"),
            F.col("ptr").alias("l_ptr"), F.col("anchor_id").alias("l_anchor"),
            F.col("post_id").alias("l_post"), F.col("depth").alias("l_depth"))
        found = F.col("l_id").isNotNull()
        stepped = cut_lineage(pending.join(lookup, pending.ptr == lookup.l_id, "left").select(
            "id",
            F.when(~found, F.lit(MISSING_PARENT)).otherwise(F.col("l_status")).alias("status"),
            F.when(found & F.col("l_status").isNull(), F.col("l_ptr")).alias("ptr"),
            F.when(~found, F.col("ptr")).otherwise(F.col("l_anchor")).alias("anchor_id"),
            F.col("l_post").alias("post_id"),
            (F.col("depth") + F.coalesce(F.col("l_depth"), F.lit(0))).alias("depth"),
            "real"))
        pending = stepped.where(F.col("status").isNull())
        remaining = pending.count()
        resolved.append(stepped.where(F.col("status").isNotNull()))
        # Tree depths are contiguous, so a round that resolves nothing means
        # every chain left is caught in a cycle.
        if remaining == pending_count:
            break
        pending_count = remaining

    final = resolved[0]
    for chunk in resolved[1:]:
        final = final.unionByName(chunk)
    final = final.unionByName(pending)
    return final.where("real").select(
        F.col("id").alias("comment_id"),
        F.coalesce(F.col("status"), F.lit(CYCLE)).alias("status"),
        "anchor_id", "post_id", F.col("depth").cast("int").alias("depth"))


def cycle_members(edges: DataFrame) -> DataFrame:
    """Nodes that lie on a cycle of a functional graph.

    ``edges`` is ``(id, parent)`` where every parent is itself an ``id`` (the
    unresolved remainder of ``resolve_reply_chains``).  Returns ``comment_id,
    cycle_id, cycle_length``: the smallest id on the cycle and its size.
    Nodes that only lead into a cycle are not returned.
    """
    # The image of f^(2^k) shrinks until it is exactly the set of cycle nodes.
    jump = cut_lineage(edges.select("id", F.col("parent").alias("jump")))
    size = jump.select("jump").distinct().count()
    while True:
        nxt = jump.alias("a").join(jump.alias("b"), F.col("a.jump") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.jump").alias("jump"))
        nxt = cut_lineage(nxt)
        new_size = nxt.select("jump").distinct().count()
        jump = nxt
        if new_size == size:
            break
        size = new_size
    on_cycle = jump.select(F.col("jump").alias("id")).distinct()
    ring = edges.join(on_cycle, "id", "left_semi")

    # Minimum over the orbit by doubling windows of 2^k nodes.
    state = cut_lineage(ring.select("id", F.col("parent").alias("jump"), F.col("id").alias("mn")))
    while True:
        nxt = state.alias("a").join(state.alias("b"), F.col("a.jump") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.col("b.jump").alias("jump"),
            F.least(F.col("a.mn"), F.col("b.mn")).alias("mn"),
            (F.col("a.mn") != F.least(F.col("a.mn"), F.col("b.mn"))).alias("changed"))
        nxt = cut_lineage(nxt)
        changed = nxt.where("changed").count()
        state = nxt.drop("changed")
        if changed == 0:
            break
    lengths = state.groupBy("mn").agg(F.count(F.lit(1)).alias("cycle_length"))
    return state.join(lengths, "mn").select(
        F.col("id").alias("comment_id"), F.col("mn").alias("cycle_id"),
        F.col("cycle_length").cast("int"))


def subtree_totals(edges: DataFrame) -> DataFrame:
    """How many nodes lie below each node of a forest, and how deep.

    ``edges`` is ``(id, parent)``, one row per ``id``, without cycles; a parent
    need not be an ``id`` itself.  Returns ``id, below, height`` for every node
    with a child.

    In round j a node knows its subtree down to less than 2^j steps and offers
    it to the ancestor 2^j steps up.  Each round holds at most one row per
    node, so a single long chain costs no more than a flat thread.
    """
    state = cut_lineage(edges.select("id", F.col("parent").alias("ptr"), F.lit(1).cast("long").alias("size"),
                                     F.lit(0).alias("height")))
    offers = []
    while not offers or not state.isEmpty():
        offer = cut_lineage(state.groupBy(F.col("ptr").alias("id")).agg(
            F.sum("size").alias("below"), (F.max("height") + (1 << len(offers))).alias("far")))
        offers.append(offer)
        # Nodes without an ancestor at the next distance have nothing more to offer.
        further = state.select(F.col("id").alias("ptr"), F.col("ptr").alias("next"))
        state = cut_lineage(state.join(further, "ptr").join(offer, "id", "left").select(
            "id", F.col("next").alias("ptr"), (F.col("size") + F.coalesce("below", F.lit(0))).alias("size"),
            F.greatest("height", "far").alias("height")))
    every = offers[0]
    for offer in offers[1:]:
        every = every.unionByName(offer)
    return every.groupBy("id").agg(F.sum("below").alias("below"), F.max("far").alias("height"))


def thread_totals(edges: DataFrame) -> DataFrame:
    """As ``subtree_totals`` for edges that may run in cycles.

    Everything that leads to a cycle lies below each of its nodes, the other
    nodes of the cycle included; a node does not lie below itself.
    """
    chains = resolve_reply_chains(edges.select(
        F.col("id").alias("comment_id"), F.lit(None).cast("long").alias("reply_to_post_id"),
        F.col("parent").alias("reply_to_comment_id")))
    looping = cut_lineage(edges.join(chains.where(F.col("status") == CYCLE).select(F.col("comment_id").alias("id")),
                                     "id", "left_semi"))
    if looping.isEmpty():
        return subtree_totals(edges)
    ring = cut_lineage(cycle_members(looping).withColumnRenamed("comment_id", "id"))
    hanging = cut_lineage(subtree_totals(edges.join(ring, "id", "left_anti")))
    # A node's place is its number of steps to the smallest id of its cycle.
    places = resolve_reply_chains(looping.join(ring, "id").select(
        F.col("id").alias("comment_id"), F.when(F.col("id") == F.col("cycle_id"), F.lit(0).cast("long"))
        .alias("reply_to_post_id"), F.col("parent").alias("reply_to_comment_id"))).select(
        F.col("comment_id").alias("id"), F.col("depth").alias("place"))
    sizes = ring.join(places, "id").join(hanging, "id", "left").select(
        "id", "cycle_id", "cycle_length", "place", (F.coalesce("below", F.lit(0)) + 1).alias("size"),
        (F.coalesce("height", F.lit(0)) + F.col("place")).alias("reach"))
    totals = sizes.groupBy("cycle_id").agg(F.sum("size").alias("total"))
    cycle = Window.partitionBy("cycle_id")
    behind = F.max("reach").over(cycle.orderBy(F.desc("place")))
    ahead = F.max("reach").over(cycle.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    on_ring = sizes.join(totals, "cycle_id").select(
        "id", (F.col("total") - 1).alias("below"),
        (F.greatest(behind, ahead + F.col("cycle_length")) - F.col("place")).alias("height"))
    return hanging.join(ring, "id", "left_anti").unionByName(on_ring)

"""Trees stored as adjacency lists: depth and ancestor chain by pointer jumping.

Every node keeps the furthest ancestor it knows, the distance to it and the
labels on the way.  Each round joins the unfinished nodes with the state of
that ancestor and jumps to the ancestor's ancestor, so the known distance
doubles: any depth is resolved in about log2(N) rounds, each one join over
the nodes, with the state checkpointed (to the shared checkpoint folder)
between rounds.

A node whose chain meets a missing parent or a cycle never reaches a root and
is dropped.  These nodes are found first, by jumping over ids alone, so no
text is ever built around a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import materialize


def reaching_root(nodes: DataFrame) -> DataFrame:
    """(_id) of the nodes (_id, _parent) whose chain of parents ends at a root (NULL parent)."""
    return _jump_to_roots(nodes)[0]


def _jump_to_roots(nodes: DataFrame) -> tuple[DataFrame, int]:
    """The nodes that reach a root, and the jumps that the deepest of them took.

    Every jump brings nodes to the root as long as any can still get there.  Once
    none arrives, what is left goes round a cycle.
    """
    state, jumps, before = materialize(nodes.select("_id", F.col("_parent").alias("_up")).distinct()), 0, 0
    while True:
        todo = state.where(F.col("_up").isNotNull())
        left, arrived = state.agg(F.count("_up"), F.count_if(F.col("_up").isNull())).first()
        if not left or arrived == before:
            break
        jumps, before = jumps + 1, arrived
        up = state.select(F.col("_id").alias("_up"), F.col("_up").alias("_up2"))
        jumped = todo.join(up, "_up").select("_id", F.col("_up2").alias("_up")).distinct()
        state = materialize(state.where(F.col("_up").isNull()).unionByName(jumped))
    return state.where(F.col("_up").isNull()).select("_id"), jumps


def hierarchy_paths(df: DataFrame, id_col: str, parent_col: str, label_col: str, sep: str = " < ") -> DataFrame:
    """(id, depth, chain) for every node reachable from a root (NULL parent).

    Roots have depth 1 and chain ''.  A child of a node with depth d and
    chain c gets depth d + 1 and chain ``label`` of its parent, then ``sep``
    and c when c is not empty: the chain lists ancestors nearest first.
    """
    every = materialize(df.select(F.col(id_col).alias("_id"), F.col(parent_col).alias("_parent"),
                                  F.col(label_col).alias("_label")))
    rooted, jumps = _jump_to_roots(every)
    nodes = materialize(every.join(rooted.distinct(), "_id", "left_semi"))
    labels = nodes.select(F.col("_id").alias("_parent"), F.col("_label").alias("_plabel"))
    # State per node: _up = furthest known ancestor (NULL once the root is reached),
    # _d = distance to it, _chain = labels from the parent up to it.
    roots = nodes.where(F.col("_parent").isNull()).select(
        "_id", F.lit(None).cast(nodes.schema["_id"].dataType).alias("_up"), F.lit(0).cast("long").alias("_d"),
        F.lit("").alias("_chain"))
    children = nodes.where(F.col("_parent").isNotNull()).join(labels, "_parent").select(
        "_id", F.col("_parent").alias("_up"), F.lit(1).cast("long").alias("_d"), F.col("_plabel").alias("_chain"))
    state = materialize(roots.unionByName(children))
    for _ in range(jumps):
        todo = state.where(F.col("_up").isNotNull())
        done = state.where(F.col("_up").isNull())
        up = state.select(F.col("_id").alias("_up"), F.col("_up").alias("_up2"), F.col("_d").alias("_d2"),
                          F.col("_chain").alias("_chain2"))
        stepped = todo.join(up, "_up").select(
            "_id",
            F.col("_up2").alias("_up"),
            (F.col("_d") + F.col("_d2")).alias("_d"),
            # Only a root has an empty chain; any other ancestor adds its own path upward.
            F.when(F.col("_chain2") == "", F.col("_chain"))
            .otherwise(F.concat(F.col("_chain"), F.lit(sep), F.col("_chain2"))).alias("_chain"),
        )
        state = materialize(done.unionByName(stepped))
    finished = state.where(F.col("_up").isNull())
    return finished.select(F.col("_id").alias(id_col), (F.col("_d") + 1).cast("int").alias("depth"),
                           F.col("_chain").alias("chain"))

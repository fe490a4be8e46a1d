"""Resolve chains of linked nodes to any depth using pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.workspace import materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each node to the terminal value of its chain.

    ``links`` has one row per ``node``, with either a ``successor``, which must be a node too, or an
    ``ending``, any non-null value. The result gives each ``node`` the ``ending`` of its chain and
    the number of ``hops`` to reach it. Both are null if the chain contains a cycle.

    Each iteration replaces a pointer with its target's pointer, so a chain of length n takes log2(n)
    iterations, and only unresolved nodes are rewritten. Both sides of the join are plain scans, which
    lets adaptive query execution handle the skew when many chains pass through the same node.
    """
    has_successor = F.col("successor").isNotNull()

    def materialize_and_split(nodes: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        df = materialize(nodes)
        return (
            df.filter(~has_successor),
            df.filter(has_successor),
            df.filter(has_successor).count(),
        )

    initial_hops = has_successor.cast("long").alias("hops")
    resolved, unresolved, remaining = materialize_and_split(
        links.select("node", "successor", "ending", initial_hops)
    )
    previous_remaining = None
    # Each iteration resolves at least one node as long as an unresolved acyclic chain remains.
    while remaining not in (0, previous_remaining):
        sources = unresolved.alias("here")
        targets = resolved.union(unresolved).alias("there")
        hops = (F.col("here.hops") + F.col("there.hops")).alias("hops")
        joined = sources.join(targets, F.col("here.successor") == F.col("there.node"))
        previous_remaining = remaining
        newly_resolved, unresolved, remaining = materialize_and_split(
            joined.select("here.node", "there.successor", "there.ending", hops)
        )
        resolved = resolved.union(newly_resolved)
    cyclic = unresolved.withColumn("hops", F.lit(None))
    return resolved.union(cyclic).select("node", "ending", "hops")

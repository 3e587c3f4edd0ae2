"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.plans.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Assign every node of ``links(a, b)`` (bigint, undirected) a node that
    represents its component: rows ``(node, root)``.

    Each round points every node at the neighbour that comes first in a
    pseudo-random order of that round (or at itself) and replaces nodes by
    what they point at.  Links inside a merged group vanish, so the table
    shrinks by a constant factor a round, also for long chains.  Neighbours
    are combined by partial aggregation, never gathered.  Self-links and links
    with a null end are ignored; repeated links count once."""
    links = saved(links.where("a != b").select("a", "b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        salt = F.lit(len(rounds))
        both = links.union(links.select("b", "a"))
        order = lambda node: F.struct(F.xxhash64(node, salt).alias("o"), F.col(node).alias("n"))
        first = both.groupBy("a").agg(F.min(order("b")).alias("other"))
        step = saved(first.select(F.col("a").alias("node"),
                                  F.least(order("a"), "other")["n"].alias("root")), "roots")
        rounds.append(step)
        left = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        right = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        links = saved(links.join(left, "a").join(right, "b").where("ra != rb")
                      .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                      .distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = rounds.pop()
    while rounds:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = (rounds.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return roots

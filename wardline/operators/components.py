"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.sources.store import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round every node joins the neighbour (or itself) that comes first in
    an order drawn anew for the round, and links are redrawn between the nodes
    so joined.  The graph shrinks by a constant factor a round whatever its
    shape, long chains included.  A node with very many links is reduced by
    partial aggregation; the joins that redraw links are ordinary ones, which
    adaptive execution splits where a node is hot.  Links with null ends and
    loops are ignored; no links give an empty table.
    """
    links = stored(
        links.select("a", "b").filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "links",
    )
    joined: list[DataFrame] = []
    while not links.isEmpty():
        turn = F.lit(len(joined))
        order = lambda c: F.struct(F.xxhash64(F.col(c), turn), F.col(c).alias("node"))
        ends = links.select(F.col("a").alias("node"), order("b").alias("to")).union(
            links.select(F.col("b").alias("node"), order("a").alias("to"))
        )
        chosen = ends.groupBy("node").agg(F.min("to").alias("to"))
        chosen = chosen.select("node", F.least(F.col("to"), order("node"))["node"].alias("to"))
        chosen = stored(chosen, "joined")
        joined.append(chosen)
        left = chosen.select(F.col("node").alias("a"), F.col("to").alias("_a"))
        right = chosen.select(F.col("node").alias("b"), F.col("to").alias("_b"))
        moved = links.join(left, "a").join(right, "b").filter("_a <> _b")
        links = stored(
            moved.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links"
        )
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined.pop()
    while joined:
        above = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = (
            joined.pop()
            .join(above, "to", "left")
            .select("node", F.coalesce("root", "to").alias("to"))
        )
    roots = stored(roots, "roots")
    smallest = roots.groupBy("to").agg(F.min(F.least("node", "to")).alias("component"))
    return roots.join(smallest, "to").select("node", "component")

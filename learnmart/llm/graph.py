"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round replaces every node by the neighbour, or itself, that comes first in a random order,
    so at least a constant share of the nodes goes, chains included. Links between the same two
    nodes count once; the loop ends when no link is left.
    """
    links = cut_lineage(links.select("a", "b").distinct(), "links")
    names = cut_lineage(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                        .select("node", F.col("node").alias("now")), "names")
    turn = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        order = lambda node, turn=turn: F.struct(F.xxhash64(node, F.lit(turn)), F.col(node).alias("node"))
        step = cut_lineage(both.groupBy("a").agg(F.least(order("a"), F.min(order("b")))["node"].alias("next")), "step")
        names = cut_lineage(names.join(step, names.now == step.a, "left")
                            .select("node", F.coalesce("next", "now").alias("now")), "names")
        ends = step.select(F.col("a").alias("b"), F.col("next").alias("last"))
        links = cut_lineage(links.join(step, "a").join(ends, "b")
                            .select(F.least("next", "last").alias("a"), F.greatest("next", "last").alias("b"))
                            .where("a <> b").distinct(), "links")
        turn += 1
    return names.join(names.groupBy("now").agg(F.min("node").alias("component")), "now").select("node", "component")

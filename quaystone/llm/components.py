"""Connected components of a link table, computed with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest_neighbour(edges: DataFrame, upwards: bool) -> DataFrame:
    """Hangs neighbours of each node on the smallest node next to it.

    ``upwards`` moves the larger neighbours of each node; otherwise the node
    itself and its smaller neighbours move.
    """
    around = edges if not upwards else edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = around.join(least, "a")
    if upwards:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = least.select("a", F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(own).where("a <> b").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of the links, ``component`` being the smallest node it reaches.

    Alternates the two star steps of Kiveris et al. (2014), whose number of
    rounds grows with the logarithm of the graph.  Every round is written to
    the session's checkpoint folder, so a lost executor costs one round.
    Links with a NULL end and links of a node with itself are ignored.
    """
    edges = (edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a <> b").distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _to_smallest_neighbour(_to_smallest_neighbour(edges, upwards=True), upwards=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())

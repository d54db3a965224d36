"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its least node.

    Large-star and small-star steps alternate until nothing changes: nodes hang their larger
    neighbours, then their smaller ones, on the least neighbour they know.  This takes about
    log(n) rounds even for long chains.  No neighbour list is gathered in one place, and each
    round is stored, so a lost executor repeats one round at most.  Links with a NULL end and
    links of a node with itself give no node.
    """
    edges = stored(links.toDF("a", "b").where(F.col("a") != F.col("b")).distinct(), "components")
    while True:
        large = _hung(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))), larger=True)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = stored(_hung(down, larger=False).distinct(), "components")
        state = [e.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() for e in (edges, small)]
        edges = small
        if state[0] == state[1]:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _hung(edges: DataFrame, larger: bool) -> DataFrame:
    """Replace each link (a, b) by one from b to the least node that a knows, itself included.

    With ``larger`` only neighbours larger than a move; otherwise all of them do, and a too.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("_m")).withColumn("_m", F.least("a", "_m"))
    known = edges.join(least, "a")
    if larger:
        known = known.where(F.col("b") > F.col("a"))
    moved = known.select(F.col("b").alias("a"), F.col("_m").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("_m").alias("b")))
    return moved.where(F.col("a") != F.col("b"))

"""Connected components and distances in a graph that is given as a table of links.

A node may have links to a large part of all others.  Values of a node therefore meet its links by `join_groups`, which
spreads the links of such nodes over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.joins import join_groups
from paddock.storage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as (node, component), for links (a, b) between 64-bit ids.

    In turns, every node's larger and then all its neighbours are linked to the smallest node in reach, until each
    component is a star around its smallest node.  The number of turns grows with the logarithm of the longest path.
    """
    links = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = cut_lineage(_to_smallest(both, "b > a").distinct())
        links = cut_lineage(_to_smallest(links, "true").distinct())
        before, state = state, _state(links)
        if before == state:
            break
    hubs = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)


def _to_smallest(links: DataFrame, moved: str) -> DataFrame:
    """Links the neighbours b of each node a for which `moved` holds, and a itself, to the smallest of them all."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"), F.count("*").alias("n"))
    far = join_groups(links, least, "a", "n").where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return far.unionByName(least.select("a", F.col("least").alias("b"))).where("a <> b")


def _state(links: DataFrame) -> tuple:
    """Number of links and a sum over them, which stand still once every component is a star."""
    mixed = F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), mixed).first())


def steps_from(start: int, links: DataFrame) -> DataFrame:
    """(node, steps) for every node that links lead to from `start`, by the smallest number of steps.

    `links` holds every link in both directions once and should be written or checkpointed.  Each round follows the links
    of the nodes reached last, so there are as many rounds as steps to the farthest node.
    """
    degrees = cut_lineage(links.groupBy("a").agg(F.count("*").alias("n")))
    reached = degrees.sparkSession.createDataFrame([(start, 0)], "node long, steps int")
    last = reached
    while not last.isEmpty():
        hubs = degrees.join(last.select(F.col("node").alias("a"), "steps"), "a")
        found = join_groups(links, hubs, "a", "n").select(F.col("b").alias("node"), F.col("steps") + 1).distinct()
        found = cut_lineage(found.toDF("node", "steps").join(reached, "node", "left_anti"))
        reached, last = reached.unionByName(found), found
    return reached

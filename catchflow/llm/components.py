"""Connected components of a graph held in a DataFrame.

Alternates two rewrites of the edge list until it no longer changes: *large
star* links every larger neighbour of a node to the smallest node it knows,
*small star* does the same for the smaller neighbours.  Both keep components
intact and end with every node linked to the smallest of its component, in a
number of rounds that grows with the logarithm of the graph.  The neighbours
of a node are spread over ``SPREAD`` keys whose minima are combined, so one with
very many neighbours is no hot spot, and each round is written to the shared
checkpoint folder, so a lost executor costs no more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchflow.session import shared_folder

# Keys that the neighbours of one node are dealt to.
SPREAD = 64


def _with_least(directed: DataFrame) -> DataFrame:
    """(node, other, least): every edge with the smallest among its ``node`` and all neighbours of that."""
    spread = directed.withColumn("part", F.pmod(F.xxhash64("other"), F.lit(SPREAD)))
    parts = spread.groupBy("node", "part").agg(F.min("other").alias("least"))
    least = parts.groupBy("node").agg(F.least("node", F.min("least")).alias("least"), F.collect_list("part").alias("parts"))
    return spread.join(least.select("node", "least", F.explode("parts").alias("part")), ["node", "part"])


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_least(edges.union(edges.select("other", "node"))).where("other > node").select(
        F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    return _with_least(edges).select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")).where(
        "node != other").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (two integer columns), labelled by its smallest node.

    Null ends and links of a node to itself are ignored; repeated links and
    both directions of a link count once.  A node without links to others is
    not listed.
    """
    shared_folder(links.sparkSession)
    first, second = links.columns[:2]
    edges = links.select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other"))
    edges = edges.where("node != other").distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        last, state = state, _state(edges)
        if state == last:
            break
    return edges.select("node", F.col("other").alias("component")).union(
        edges.select("other", "other").distinct())

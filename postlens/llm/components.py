"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.operators.ranking import materialise


PARTS = 64  # parts that a node's links are dealt into, so that no task gets all those of a large group


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    Links are undirected pairs of non-null, orderable values; repeated links and
    links of a node to itself add nothing.  No links give no rows.  Stars are
    joined in turns: every node hands its larger neighbours to its smallest one,
    then its smaller ones, until nothing changes, which takes about as many turns
    as the logarithm of the longest chain.  Each turn's links are written to the
    shared folder, so a lost executor costs at most one turn.
    """
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    links, state = _written(links)
    while True:
        both = links.union(links.select("b", "a"))
        larger = _towards_smallest(both).where("a > b").distinct()
        links, new_state = _written(_towards_smallest(larger, own=True).where("a > b").distinct())
        if new_state == state:
            break
        state = new_state
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))


def _towards_smallest(links: DataFrame, own: bool = False) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    With ``own`` the links lead from a node to smaller ones only, and the node
    itself is linked too; else only neighbours above the node are.
    """
    links = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    smallest = links.groupBy("a").agg(F.min("b").alias("low"), F.collect_set("part").alias("parts"))
    smallest = smallest.select("a", F.least("a", "low").alias("low"), "parts")
    pairs = links.join(smallest.select("a", "low", F.explode("parts").alias("part")), ["a", "part"])
    if own:
        return pairs.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", "low"))
    return pairs.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a written table, and what tells two such tables apart."""
    links = materialise(links, "links")
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

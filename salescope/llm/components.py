"""Connected components of a graph of any size, with nothing collected on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Alternates two steps until nothing changes: each node first links its larger neighbours,
    then its smaller ones, to the smallest node it knows.  Both use a grouped minimum, which
    is combined before the shuffle, and an equi-join, whose hot keys adaptive execution
    splits; a node with a third of all links is no obstacle.  No side of a join is broadcast, as
    the driver would hold the tables of several rounds at once.  Each round is checkpointed to
    the shared folder, so that a lost executor costs at most one round.

    Returns ``(node, component)`` for every node with a link to another one.  Loops, repeated
    links and links with a null end are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    seen = _digest(links)
    while True:
        links = _to_smallest(_larger_to_smallest(links)).checkpoint()
        now = _digest(links)
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = now


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first())


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest member of its neighbourhood."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    smallest = smallest.select("hub", F.least("hub", "low").alias("low"))
    # links run from the larger node (a) to the smaller one (b): b is the hub of its larger neighbours
    return links.join(smallest.hint("merge"), links["b"] == smallest["hub"]).select("a", F.col("low").alias("b")).distinct()


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    moved = links.join(smallest.hint("merge"), links["a"] == smallest["hub"]).where("b <> low").select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("hub", "low")).distinct()

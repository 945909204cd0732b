"""Connected components of a graph of bigint ids, as repeated joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scriptscope.operators.reuse import materialize


def _towards_smallest(edges: DataFrame, only_smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them (or the node, if smaller).

    With ``only_smaller``, a node moves its smaller neighbours and itself; otherwise its larger
    ones. The smallest neighbour comes from an aggregate that combines before the shuffle, so a
    node with very many neighbours never has to be gathered in one task.
    """
    if only_smaller:
        near = edges
    else:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = near.groupBy("a").agg(F.min("b").alias("least"))
    smallest = smallest.select("a", F.least("a", "least").alias("least"))
    moved = near.join(smallest, "a")
    if only_smaller:
        linked = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            smallest.select("a", F.col("least").alias("b"))
        )
    else:
        linked = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("a > b").distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every component of the distinct ``edges`` (``a > b``) is a star around its smallest id."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("upper")).unionByName(
        edges.select(F.col("b").alias("id"), F.lit(0).alias("upper"))
    )
    counted = ends.groupBy("id").agg(F.sum("upper").alias("upper"), F.count(F.lit(1)).alias("n"))
    return counted.where("upper > 0 and n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (``a, b``), the component's smallest id.

    Each round ties nodes to smaller ones until every component is a star around its smallest
    id; the number of rounds grows with the logarithm of the longest path. Each round's edges are
    stored, so a lost executor never repeats earlier rounds. Edges that are stars already take none:
    each round is several shuffles, whose threads and plans cost the driver memory.
    """
    current = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b")
        .distinct(),
        "component_edges",
    )
    while not _all_stars(current):
        larger = _towards_smallest(current, only_smaller=False)
        current = materialize(_towards_smallest(larger, only_smaller=True), "component_edges")
    roots = current.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return current.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)

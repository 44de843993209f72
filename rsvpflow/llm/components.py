"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rsvpflow.session import new_work_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared folder and read them back, so that nothing behind them runs again."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _towards_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node (or just the smaller ones, with itself) to the least of them all."""
    if larger_only:
        near = edges.union(edges.select("b", "a"))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = near.join(least, "a")
    if larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of each node that edges (a, b) link: node, component, the least node in it.

    Both kinds of step alternate until every node hangs on the least one of its component, which
    takes a number of turns that grows with the logarithm of the graph.  Nodes without an edge are absent.
    """
    edges, before = stored(edges.select("a", "b").where("a <> b").distinct(), "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = stored(_towards_least(_towards_least(edges, True), False), "links")

"""Connected components of a graph of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_folder


def _stored(edges: DataFrame) -> DataFrame:
    """Write edges to the shared folder, so that later steps don't repeat earlier ones."""
    at = fresh_folder(edges.sparkSession, "components")
    edges.write.parquet(at)
    return edges.sparkSession.read.schema("a long, b long").parquet(at)


def _to_least(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least")).where("a != b").distinct()


def _larger_to_least(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the least of the node and its neighbours."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the least node that links lead to; ``links`` has the columns a and b.

    Links are turned into stars by alternating two steps until nothing
    changes; the number of rounds grows with the logarithm of the longest path.
    """
    edges = _stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        edges = _stored(_to_least(_larger_to_least(edges)))

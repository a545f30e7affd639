"""Connected components of an edge list, by Spark jobs whose rows stay proportional to the edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import ensure_checkpoint_dir


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Links every neighbour of a node, and the node itself, to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(least, "a").select("a", "b", "m")


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps each node of ``edges`` (``a``, ``b``, of one orderable type) to its component's smallest node.

    Returns ``node`` and ``root``. Alternates linking each node's larger neighbours, then its smaller ones, to the
    smallest node nearby, until the links are stars. Only minima are grouped, so a node with very many edges never
    has them gathered, and each step is cut from its lineage by a reliable checkpoint. Loops and repeated edges are
    ignored; an empty list gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        near = _to_smallest(large)
        small = near.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(near.select("a", F.col("m").alias("b")))
        links = small.where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())

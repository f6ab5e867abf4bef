"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from headway.sources.store import shared_work_root


def checkpointed(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder, computing it once, and cut its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_work_root(df.sparkSession))
    held = df.persist()
    out = held.checkpoint()
    held.unpersist()
    return out


def _digest(edges: DataFrame) -> Row:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over links (a, b), for every node but lone ones.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then
    its smaller ones, to its smallest neighbour. Neighbourhoods are only ever aggregated and
    joined, so that a node with very many links does not gather in one task. Links of a node
    with itself and links with null are ignored.
    """
    edges = checkpointed(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while (state := _digest(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = checkpointed(small.where("a <> b").distinct())
    return edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )

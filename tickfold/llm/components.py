"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickfold.session import require_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); component is the smallest node.

    Nodes hand their neighbours over to the smallest one in turns: first the larger
    neighbours, then the smaller ones.  Each turn keeps the components and makes
    them shallower, until each is one star around its smallest node.  Turns grow
    with the logarithm of the longest chain.
    """
    require_checkpoint_dir(links.sparkSession)
    stars = (
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .filter("node != to")
        .distinct()
    )
    mark = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = stars.agg(
            F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
        ).first()
        if now == mark:
            break
        mark = now
    roots = stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return stars.select("node", F.col("to").alias("component")).unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
    return (
        both.join(least, "node")
        .filter("to > node")
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = (
        edges.join(least, "node")
        .filter("to != least")
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
    )
    return moved.unionByName(least.withColumnRenamed("least", "to")).distinct()

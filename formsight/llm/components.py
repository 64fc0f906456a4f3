"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsight.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a``, ``b``), named by the smallest id reachable.

    Each round links the larger neighbours of an id, and then the smaller ones,
    to the smallest of them, until every id hangs on its component's smallest.
    The number of rounds grows with the logarithm of the longest path.  Only
    minima are gathered per id, so an id may have any number of links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("id", "near")
        least = both.groupBy("id").agg(F.least(F.min("near"), F.first("id")).alias("root"))
        edges = both.where("near > id").join(least, "id").select(F.col("near").alias("high"), F.col("root").alias("low")).distinct()
        root = edges.groupBy("high").agg(F.min("low").alias("root"))
        edges = (
            edges.join(root, "high").where("low <> root").select(F.col("low").alias("high"), F.col("root").alias("low"))
            .union(root.select("high", F.col("root").alias("low"))).distinct().checkpoint()
        )
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
            )
        before = after

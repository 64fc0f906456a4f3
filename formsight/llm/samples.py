"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, label: str, per_label: int) -> DataFrame:
    """``text, label``: up to ``per_label`` documents of each value of ``label``, chosen by a hash of their id.

    A label's rows are first thinned by the hash to about twice that number, so
    ranking them never meets a whole label.  The chosen ids are few enough to
    broadcast, and so are the counts of the labels.
    """
    known = docs.where(F.col(label).isNotNull())
    sizes = known.groupBy(label).agg(F.count(F.lit(1)).alias("_size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    thin = (
        known.select("doc_id", label).join(F.broadcast(sizes), label)
        .where(place * F.col("_size") < 2 * per_label + 100)
    )
    ids = thin.withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy(place, "doc_id")))
    chosen = ids.where(F.col("_rank") <= per_label).select("doc_id").distinct()
    return known.join(F.broadcast(chosen), "doc_id", "left_semi").select("text", F.col(label).alias("label"))

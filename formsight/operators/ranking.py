"""Rankings: whole sorted results, top-k reports and top-k per group.

Sorting is global (a range exchange followed by a sort), so the whole ranking
scales with the cluster; ``k`` turns it into a top-k that Spark plans as a
per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsight.session import work_dir
from formsight.sources.tables import save_table


def score_order(score: str, descending: bool) -> Column:
    """Highest first with NULL last, or lowest first with NULL first."""
    return F.desc_nulls_last(score) if descending else F.asc_nulls_first(score)


def rank_by(
    df: DataFrame,
    label: str,
    score: str,
    descending: bool = True,
    where: Column | None = None,
    k: int | None = None,
    label_alias: str | None = None,
    score_alias: str | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` (optionally filtered) ranked by ``score``.

    Ties are broken by ``label`` ascending in binary order with NULL first, so
    a top-k is repeatable.  Every row is kept (repeats included); ``k`` limits
    the result to the first ``k`` rows of the ranking.
    """
    rows = df if where is None else df.where(where)
    label_out = label_alias or label
    score_out = score_alias or score
    cols = [F.col(label).alias(label_out), *[F.col(c) for c in extra], F.col(score).alias(score_out)]
    ranked = rows.select(*cols).orderBy(score_order(score_out, descending), F.asc_nulls_first(label_out))
    return ranked.limit(k) if k is not None else ranked


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    position: str = "position",
) -> DataFrame:
    """The first ``k`` distinct rows of each group under ``order``.

    Rows that are equal in the ordering share a position (dense rank) and are
    reported once, so ``order`` should decide between any two distinct
    candidates.  Spark applies the rank limit inside each partition before the
    exchange, so a large group is cut to ``k`` candidates per task before it is
    shuffled; only the survivors meet in one task.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(position, F.dense_rank().over(window)).where(F.col(position) <= k)
    return ranked.dropDuplicates()


def running_total(df: DataFrame, order: Sequence[str], value: str | int = 1, alias: str = "position") -> DataFrame:
    """``df`` with the sum of ``value`` over every row up to and including its own, in ascending ``order``.

    Without a ``value`` this numbers the rows from 1.  ``order`` should tell any
    two rows apart.  The rows are stored in ranges, each range is summed by its
    own task, and only one total per range meets the others, so the whole table
    is never in one window.
    """
    spark = df.sparkSession
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    stored = save_table(ranges, work_dir(spark, "ranges"))
    amount = F.lit(value) if isinstance(value, int) else F.col(value)
    earlier = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task.
    starts = stored.groupBy("_range").agg(F.sum(amount).alias("_sum")).select("_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return stored.join(F.broadcast(starts), "_range").withColumn(alias, F.col("_start") + F.sum(amount).over(within)).drop("_range", "_start")

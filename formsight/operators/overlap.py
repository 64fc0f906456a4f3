"""How many owners share an item with each owner, without comparing owners in pairs.

The owners that hold any of a set's items are counted by inclusion and
exclusion: those with its first item, plus those with its second, less those
with both, and so on.  That takes one count per *subset* of items, and all
owners with the same items are one set, so an item that most owners have costs
no more than any other.  Subsets double with each item, so the few owners with
many items are compared directly instead, with sets rather than with owners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formsight.operators.joins import DEFAULT_HOT_KEY_ROWS, join_unique
from formsight.session import work_dir
from formsight.sources.tables import save_table

# Owners with more items than this are compared directly.
MAX_SUBSET_ITEMS = 10


def sharing_owners(holdings: DataFrame, max_subset_items: int = MAX_SUBSET_ITEMS,
                   hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """``owner, sharing``: with how many other owners each one shares an item; those with none are absent.

    ``holdings`` has ``owner`` and ``item``.  Repeated rows and rows with a NULL
    change nothing.
    """
    spark = holdings.sparkSession
    pairs = holdings.where("owner is not null and item is not null").select("owner", "item").distinct()
    sized = save_table(pairs.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("owner"))), work_dir(spark, "holdings"))
    few = sized.where(F.col("size") <= max_subset_items).groupBy("owner").agg(F.sort_array(F.collect_list("item")).alias("items"))
    many = sized.where(F.col("size") > max_subset_items).select("owner", "item")
    sets = save_table(few.groupBy("items").agg(F.count(F.lit(1)).alias("n")), work_dir(spark, "item-sets"))

    empty = F.array(F.array().cast("array<string>"))
    subsets = F.aggregate("items", empty, lambda done, x: F.concat(done, F.transform(done, lambda s: F.concat(s, F.array(x)))))
    expanded = sets.select("items", "n", F.explode(subsets).alias("subset")).where(F.size("subset") > 0)
    holders = expanded.groupBy("subset").agg(F.sum("n").alias("holders"))
    signed = F.when(F.size("subset") % 2 == 1, F.col("holders")).otherwise(-F.col("holders"))
    among_few = join_unique(expanded, holders, ["subset"], "inner", hot_key_rows).groupBy("items").agg(F.sum(signed).alias("sharing"))

    meetings = many.join(sets.select("items", "n", F.explode("items").alias("item")), "item").select("owner", "items", "n").distinct()
    with_many = meetings.groupBy("items").agg(F.count(F.lit(1)).alias("many"))
    # Each set counts its own owner once.
    per_set = among_few.join(with_many, "items", "left").select("items", (F.col("sharing") + F.coalesce("many", F.lit(0)) - 1).alias("sharing"))
    others = many.withColumnRenamed("owner", "other")
    among_many = many.join(others, "item").where("owner <> other").select("owner", "other").distinct().select("owner", F.lit(1).alias("n"))
    direct = meetings.select("owner", "n").unionByName(among_many).groupBy("owner").agg(F.sum("n").alias("sharing"))
    return join_unique(few, per_set, ["items"], "inner", hot_key_rows).select("owner", "sharing").unionByName(direct).where("sharing > 0")

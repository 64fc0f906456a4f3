"""Joins against a table that holds one row per key, safe for hot keys.

The account and login jobs join a large, possibly skewed table (attempts,
accounts) with a pre-aggregated table that has one row per key.  A plain
shuffle join sends every row of one key to one task, so a key holding a third
of the rows would make one task do a third of the work.  :func:`join_unique`
first counts rows per key (a partial aggregate, cheap to shuffle), takes the
keys above a row threshold -- a bounded set, at most ``max_hot_keys`` -- and
joins their rows through a broadcast of just those keys' partner rows, which
spreads them over every task.  All other keys take the ordinary shuffle join,
which adaptive execution may still turn into a broadcast when that side
proves small at run time.  Rows whose key holds a NULL match nothing and are
spread over all tasks.  No row is dropped on any path.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with at least this many rows on the large side gets its own broadcast
# path.  Several million rows is where one key starts to dominate a task.
DEFAULT_HOT_KEY_ROWS = 2_000_000
# Upper bound on the hot keys broadcast at once (their partner rows are at most
# this many, because the other side has one row per key).
DEFAULT_MAX_HOT_KEYS = 1_000
# Hot keys are found on a sample sized so that a key at the threshold is
# expected to show this many sampled rows (then a miss is vanishingly rare).
SAMPLED_ROWS_PER_HOT_KEY = 10_000


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int, max_keys: int) -> DataFrame:
    """The (at most ``max_keys``) non-NULL keys of ``df`` with about ``min_rows`` or more rows.

    Counting runs on a Bernoulli sample of the rows when ``min_rows`` is large,
    so the shuffle of partial counts stays small; the sample only decides
    which keys take the broadcast path, never which rows are joined.
    """
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / max(min_rows, 1))
    rows = df.select(*keys)
    if fraction < 1.0:
        rows = rows.sample(fraction=fraction, seed=17)
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    threshold = min_rows * fraction
    counts = rows.where(not_null).groupBy(*keys).count().where(F.col("count") >= threshold)
    return counts.orderBy(F.desc("count")).limit(max_keys).drop("count")


def spread_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str) -> DataFrame:
    """``left.join(right, on, how)`` that deals rows with a NULL key over all tasks.

    Such rows never match but stay in a left or anti join.  Hashing their other
    columns along with the key keeps them from meeting in one task.
    """
    if how in ("inner", "left_semi"):
        return left.join(right, on, how)

    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on])
    place = F.when(whole, F.xxhash64(*on)).otherwise(F.xxhash64(*left.columns))
    placed = right.withColumn("_place", F.xxhash64(*on))
    return left.withColumn("_place", place).join(placed, [*on, "_place"], how).drop("_place")


def join_unique(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    detect_on: DataFrame | None = None,
) -> DataFrame:
    """``left.join(right, on, how)`` where ``right`` has at most one row per key.

    ``how`` is one of ``left``, ``inner``, ``left_semi`` or ``left_anti``: the
    joins whose rows depend only on each left row's own partner, so the hot and
    the cold rows can be joined separately and the results concatenated.  Set
    ``hot_key_rows`` to ``None`` to skip the hot-key check.  ``detect_on`` is
    a cheaper table with the same key distribution (for example the raw scan
    under a de-duplication) to find hot keys on instead of ``left``.
    """
    on = list(on)
    if how not in ("left", "left_outer", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot_key_rows is None:
        return spread_join(left, right, on, how)
    spark = left.sparkSession
    # The hot-key list is bounded by max_hot_keys, so bringing it to the driver
    # and broadcasting it back is safe at any data size.
    found = hot_keys(left if detect_on is None else detect_on, on, hot_key_rows, max_hot_keys).collect()
    if not found:
        return spread_join(left, right, on, how)
    key_schema = left.select(*on).schema
    hot = F.broadcast(spark.createDataFrame(found, key_schema))
    right_hot = F.broadcast(right.join(hot, on, "left_semi"))
    hot_rows = left.join(hot, on, "left_semi").join(right_hot, on, how)
    cold_rows = spread_join(left.join(hot, on, "left_anti"), right, on, how)
    return hot_rows.unionByName(cold_rows)

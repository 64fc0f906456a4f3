"""Following chains of keyed events in order, without gathering a key in one task.

Sequential request semantics ("rename every account currently named u to v",
applied one request after another) make each account follow a chain of
events: from its name, the next event on that name, then the next event on
the name that event leads to, and so on.  Two distributed steps compute this:

:func:`next_after` finds, for each query ``(key, t)``, the first event on the
same key with a larger ``t``.  It works in two levels so no window holds a
whole hot key: first inside ``(key, t // width)`` buckets (at most ``width``
events each, since event times are unique), then over one summary row per
non-empty bucket for the queries the first level left open.

:func:`resolve_chains` follows every node's pointer to the end of its chain
by pointer jumping: each round joins the nodes with themselves so that every
pointer skips twice as far, so a chain of length L takes about log2(L)
rounds.  Each round's result is checkpointed to the session's checkpoint
folder, which keeps plans short and lets a lost executor recompute only the
current round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsight.operators.joins import DEFAULT_HOT_KEY_ROWS, join_unique
from formsight.session import ensure_checkpoint_dir

# Width of the first-level buckets, in units of event time (request ids).
DEFAULT_BUCKET_WIDTH = 1 << 16


def _last_before(value: Column, partition: Sequence[str]) -> Column:
    """The last non-NULL ``value`` among earlier rows in (time desc, queries first) order."""
    window = (
        Window.partitionBy(*partition)
        .orderBy(F.col("_t").desc(), F.col("_is_event").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.last(value, ignorenulls=True).over(window)


def next_after(queries: DataFrame, events: DataFrame, width: int = DEFAULT_BUCKET_WIDTH,
               hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """For each query, the id of the first event on its key strictly after its time.

    ``queries`` has ``key`` and ``t`` plus any other columns, which are passed
    through; ``events`` has ``eid, key, t`` with event times unique.  Returns
    every query row with ``next_eid`` added (NULL when no later event exists;
    NULL keys never match).  An id may be of any type.
    """
    no_id = F.lit(None).cast(events.schema["eid"].dataType)
    qcols = [c for c in queries.columns if c not in ("key", "t")]
    bucket = F.floor(F.col("t") / F.lit(width)).cast("bigint")
    keyed = queries.where(F.col("key").isNotNull())
    q = keyed.select(*qcols, "key", bucket.alias("_b"), F.col("t").alias("_t"), F.lit(0).alias("_is_event"))
    e = events.where(F.col("key").isNotNull()).select(
        F.col("eid").alias("_eid"), "key", bucket.alias("_b"), F.col("t").alias("_t"), F.lit(1).alias("_is_event"))
    rows = q.unionByName(e, allowMissingColumns=True)
    in_bucket = (
        rows.withColumn("_next", _last_before(F.col("_eid"), ["key", "_b"]))
        .where(F.col("_is_event") == 0)
        .select(*qcols, "key", "_b", "_t", "_next")
    )
    found = in_bucket.where(F.col("_next").isNotNull())
    open_queries = in_bucket.where(F.col("_next").isNull()).drop("_next")
    firsts = events.where(F.col("key").isNotNull()).groupBy("key", bucket.alias("_b")).agg(
        F.min_by("eid", "t").alias("_first"))
    bucket_rows = open_queries.select("key", "_b").distinct().select(
        "key", "_b", F.col("_b").alias("_t"), F.lit(0).alias("_is_event"), no_id.alias("_first")
    ).unionByName(firsts.select("key", "_b", F.col("_b").alias("_t"), F.lit(1).alias("_is_event"), "_first"))
    later = (
        bucket_rows.withColumn("_next", _last_before(F.col("_first"), ["key"]))
        .where(F.col("_is_event") == 0)
        .select("key", "_b", "_next")
    )
    resolved = join_unique(open_queries, later, ["key", "_b"], "left", hot_key_rows)
    out_cols = [*qcols, "key", F.col("_t").alias("t"), F.col("_next").alias("next_eid")]
    no_key = queries.where(F.col("key").isNull()).select(*qcols, "key", "t", no_id.alias("next_eid"))
    return found.select(*out_cols).unionByName(resolved.select(*out_cols)).unionByName(no_key)


def resolve_chains(nodes: DataFrame, carried: Sequence[str], final: Sequence[str],
                   hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
                   max_rounds: int = 64) -> DataFrame:
    """Follow each node's ``jump`` pointer to the end of its chain.

    ``nodes`` has ``id``, ``jump`` (the next node's id, NULL at a chain's end),
    ``carried`` columns whose newest non-NULL value along the chain wins, and
    ``final`` columns that are only meaningful at a chain's end.  Returns the
    same columns with ``jump`` NULL everywhere: each node's ``final`` values
    are those of its chain's last node, and ``carried`` the newest non-NULL
    values from the node to the end.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    cols = ["id", "jump", *carried, *final]
    state = nodes.select(*cols).checkpoint()
    for _ in range(max_rounds):
        active = state.where(F.col("jump").isNotNull()).count()
        if active == 0:
            return state
        # No key can reach the hot threshold when fewer rows than that remain.
        round_hot_rows = hot_key_rows if hot_key_rows is not None and active >= hot_key_rows else None
        ahead = state.select(
            F.col("id").alias("jump"),
            F.col("jump").alias("_jump"),
            *[F.col(c).alias(f"_{c}") for c in carried],
            *[F.col(c).alias(f"_{c}") for c in final],
        )
        stepped = join_unique(state, ahead, ["jump"], "left", round_hot_rows)
        moving = F.col("jump").isNotNull()
        ends_now = moving & F.col("_jump").isNull()
        state = stepped.select(
            "id",
            F.when(moving, F.col("_jump")).alias("jump"),
            *[F.when(moving, F.coalesce(F.col(f"_{c}"), F.col(c))).otherwise(F.col(c)).alias(c) for c in carried],
            *[F.when(ends_now, F.col(f"_{c}")).otherwise(F.col(c)).alias(c) for c in final],
        ).checkpoint()
    raise RuntimeError(f"chains did not end within {max_rounds} rounds")

"""What account tables held at any time, with requests applied one after another.

Rows that share a name share their fate, so nothing is replayed row by row.  A
*holding* is a number of rows that have the same name and password from some
time on: stored rows, a sign-up, or everything that an accepted password change
leaves under its name.  Renames carry a holding from name to name until the next
password change absorbs it or a delete ends it.

* :func:`credential_changes` turns requests into changes of the number of rows
  per credential pair.  Each step of the way doubles its reach, so a chain of
  n requests takes about log2(n) rounds.
* :func:`counts_at` adds these changes up to given times.  Sums of a pair that gets
  much of the log are taken per hour first, which spreads it over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formsight.operators.accounts import with_status
from formsight.operators.chains import DEFAULT_BUCKET_WIDTH, next_after
from formsight.operators.joins import DEFAULT_HOT_KEY_ROWS, DEFAULT_MAX_HOT_KEYS, hot_keys, join_unique
from formsight.operators.ranking import running_total
from formsight.session import ensure_checkpoint_dir

CREDENTIALS = ("target", "username", "password")
# When rows that were there before all requests came to be.
BEGINNING = "1000-01-01"


def _key(username: Column | str) -> Column:
    """One text per target and name; NULL without a name."""
    return F.concat("target", F.lit(":"), username)


def _rename_runs(renames: DataFrame, hot_key_rows: int | None) -> tuple[list[DataFrame], DataFrame]:
    """Follow renames to renames: leaps of 1, 2, 4, ... steps, and the event that ends each one's run."""
    state, leaps = renames.checkpoint(), []
    while not (leap := state.where(F.col("jump").isNotNull()).select("id", "jump")).isEmpty():
        leaps.append(leap)
        ahead = state.select(F.col("id").alias("jump"), F.col("jump").alias("_jump"), F.col("stop").alias("_stop"))
        # A row without a jump meets nothing and keeps its stop.
        state = join_unique(state, ahead, ["jump"], "left", hot_key_rows).select("id", F.col("_jump").alias("jump"), F.coalesce("_stop", "stop").alias("stop")).checkpoint()
    return leaps, state.select("id", "stop")


def _rows_reaching(events: DataFrame) -> DataFrame:
    """``id, n``: how many rows each event is applied to.

    ``events`` has the rows that meet each one first, ``n``, and the event that
    they all meet next, ``jump``.
    """
    state = events.checkpoint()
    while not (moving := state.where(F.col("jump").isNotNull())).isEmpty():
        # Before round k, n covers the events up to 2**k - 1 steps back and jump leads 2**k steps on.
        arriving = moving.groupBy(F.col("jump").alias("id")).agg(F.sum("n").alias("_n"))
        ahead = state.select(F.col("id").alias("jump"), F.col("jump").alias("_jump"))
        state = state.join(arriving, "id", "left").join(ahead, "jump", "left").select(
            "id", (F.col("n") + F.coalesce("_n", F.lit(0))).alias("n"), F.col("_jump").alias("jump")).checkpoint()
    return state.select("id", "n")


def credential_changes(accounts: DataFrame, requests: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``target, username, password, at, change``: how the number of rows of each pair changes over time.

    ``accounts`` has ``target, username, password``, as before all requests.
    ``requests``, one row each, apply by ``requested_at``, then ``request_id``:
    a rename or accepted password change acts on every row then having its
    ``username``; a delete removes those rows and an accepted sign-up adds one, on
    user accounts only.  Rows with a NULL name or password can match nothing
    and are left out once nothing can change that.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    action, users = F.col("action"), F.col("target") == "user"
    renames, resets = action == "rename", action == "set_password"
    effective = (
        (renames & F.col("new_username").isNotNull()) | (resets & (F.col("status") == "ok")) | (users & (action == "delete"))
    ) & F.col("username").isNotNull()
    signup = users & (action == "signup") & (F.col("status") == "ok") & F.col("new_username").isNotNull()
    acting = with_status(requests).where(effective | signup)
    numbered = running_total(acting, ["requested_at", "request_id"], alias="t").select(
        "t", F.col("requested_at").alias("at"), "action", "target", "username", "new_username", "new_password")
    events = numbered.where(action != "signup")

    # Every state that rows can be in, with the event that ends it.
    stored = accounts.where(F.col("username").isNotNull()).groupBy(*CREDENTIALS).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(0).cast("long").alias("t"), F.lit(BEGINNING).cast("timestamp").alias("at"), F.lit("stored").alias("kind"), *CREDENTIALS, "n")
    made = numbered.where(action != "delete").select(
        "t", "at", action.alias("kind"), "target", F.when(resets, F.col("username")).otherwise(F.col("new_username")).alias("username"),
        F.when(~renames, F.col("new_password")).alias("password"), F.when(action == "signup", 1).otherwise(0).cast("long").alias("n"))
    states = next_after(
        stored.unionByName(made).withColumn("key", _key("username")),
        events.select(F.struct("t", "at", action.alias("kind")).alias("eid"), _key("username").alias("key"), "t"),
        bucket_width, hot_key_rows).drop("key").checkpoint()
    following = F.col("next_eid")
    goes_on = F.coalesce(following["kind"] == "rename", F.lit(False))

    # A run of renames ends at a password change, a delete, or never.
    ends_in = F.when(following["kind"] == "set_password", following["t"])
    moves = states.where(F.col("kind") == "rename")
    leaps, runs = _rename_runs(moves.select(F.col("t").alias("id"), F.when(goes_on, following["t"]).alias("jump"), ends_in.alias("stop")), hot_key_rows)
    holdings = states.where(F.col("kind") != "rename").withColumn("first_move", F.when(goes_on, following["t"]))
    ended = join_unique(holdings, runs.withColumnRenamed("id", "first_move"), ["first_move"], "left", hot_key_rows).withColumn("stop", F.coalesce("stop", ends_in))
    is_reset = F.col("kind") == "set_password"
    reached = ended.where(~is_reset & F.col("stop").isNotNull()).groupBy(F.col("stop").alias("id")).agg(F.sum("n").alias("n"))
    sizes = _rows_reaching(
        ended.where(is_reset).select(F.col("t").alias("id"), F.col("stop").alias("jump")).join(reached, "id", "left")
        .select("id", F.coalesce("n", F.lit(0)).alias("n"), "jump"))
    sized = holdings.where(~is_reset).unionByName(
        holdings.where(is_reset).drop("n").join(sizes.withColumnRenamed("id", "t"), "t")).where("n > 0 and password is not null")

    # Each holding counts where it begins and under every name that its run of renames leads to.
    carried = sized.where(F.col("first_move").isNotNull()).groupBy("password", F.col("first_move").alias("id")).agg(F.sum("n").alias("n"))
    for leap in leaps:
        further = join_unique(carried, leap, ["id"], "inner", hot_key_rows).select("password", F.col("jump").alias("id"), "n")
        carried = carried.unionByName(further).checkpoint()
    renamed = join_unique(carried, moves.select(F.col("t").alias("id"), "at", "target", "username", "next_eid"), ["id"], "inner", hot_key_rows)
    columns = [*CREDENTIALS, "at", "n", following["at"].alias("until")]
    spans = sized.select(*columns).unionByName(renamed.select(*columns))
    both = F.array(F.struct("at", F.col("n").alias("change")), F.struct(F.col("until").alias("at"), (-F.col("n")).alias("change")))
    return spans.select(*CREDENTIALS, F.inline(both)).where(F.col("at").isNotNull()).groupBy(*CREDENTIALS, "at").agg(F.sum("change").alias("change"))


def daily_size_changes(accounts: DataFrame, requests: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``day, added, removed``: rows that the requests of each UTC day add to and remove from one account table.

    Requests apply as in :func:`credential_changes`, to ``accounts`` with a ``username``.
    """
    ensure_checkpoint_dir(accounts.sparkSession)
    action = F.col("action")
    checked = with_status(requests).withColumn("day", F.to_date("requested_at"))
    signup = (action == "signup") & (F.col("status") == "ok")
    moves = (action == "rename") & F.col("new_username").isNotNull()
    acting = checked.where(signup | (F.col("username").isNotNull() & (moves | (action == "delete"))))
    numbered = running_total(acting, ["requested_at", "request_id"], alias="t").select("t", "day", "action", "username", "new_username")
    events = numbered.where(action != "signup")
    stored = accounts.groupBy(F.col("username").alias("key")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(0).cast("long").alias("t"), F.lit("stored").alias("action"), "key", "n")
    made = numbered.where(action != "delete").select("t", "action", F.col("new_username").alias("key"), F.when(action == "signup", 1).otherwise(0).cast("long").alias("n"))
    states = next_after(stored.unionByName(made), events.select(F.col("t").alias("eid"), F.col("username").alias("key"), "t"), bucket_width, hot_key_rows).checkpoint()
    first = states.where(action != "rename").groupBy(F.col("next_eid").alias("t")).agg(F.sum("n").alias("n"))
    onward = states.where(action == "rename").select("t", F.col("next_eid").alias("jump"))
    reached = _rows_reaching(events.select("t").join(first, "t", "left").join(onward, "t", "left").select(F.col("t").alias("id"), F.coalesce("n", F.lit(0)).alias("n"), "jump"))
    removed = events.where(action == "delete").join(reached.withColumnRenamed("id", "t"), "t").groupBy("day").agg(F.sum("n").alias("removed"))
    return checked.groupBy("day").agg(F.count_if(signup).alias("added")).join(removed, "day", "left").select("day", "added", F.coalesce("removed", F.lit(0)).alias("removed"))


def counts_at(tries: DataFrame, changes: DataFrame, on: Sequence[str] = CREDENTIALS, alias: str = "match_count",
              hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, detect_on: DataFrame | None = None) -> DataFrame:
    """``tries``, each different row once, with the sum of each ``change`` of the same ``on`` up to and including its ``at``.

    Tries with a NULL in ``on`` count 0.  ``detect_on`` is a cheaper table to
    find busy keys on instead of ``tries``; ``hot_key_rows`` of ``None`` skips that.
    """
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on])
    asked = tries.where(whole).withColumns({"change": F.lit(0).cast("long"), "asked": F.lit(True)})
    rows = asked.unionByName(changes.withColumn("asked", F.lit(False)), allowMissingColumns=True)
    keys, busy = list(on), []
    if hot_key_rows is not None:
        busy = hot_keys(tries if detect_on is None else detect_on, on, hot_key_rows, DEFAULT_MAX_HOT_KEYS).collect()
    if busy:
        # Only busy keys are cut into hours; the rows of any other key stay together.
        marked = tries.sparkSession.createDataFrame(busy, tries.select(*on).schema).withColumn("busy", F.lit(True))
        rows = rows.join(F.broadcast(marked), keys, "left").withColumn("hour", F.when(F.col("busy"), F.date_trunc("hour", "at"))).drop("busy")
        keys.append("hour")
    # A range takes in all rows of the same time.
    so_far = F.sum("change").over(Window.partitionBy(*keys).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    # All rows of a key are in one task by now, so equal ones are found without moving them again.
    counted = rows.withColumn(alias, so_far).where("asked").select(*tries.columns, *keys[len(on):], alias).distinct()
    if busy:
        earlier = Window.partitionBy(*on).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
        before = rows.where("hour is not null").groupBy(*keys).agg(F.sum("change").alias("change")).select(*keys, F.sum("change").over(earlier).alias("before"))
        counted = counted.join(before, keys, "left").withColumn(alias, F.col(alias) + F.coalesce("before", F.lit(0)))
    return counted.select(*tries.columns, alias).unionByName(tries.where(~whole).distinct().withColumn(alias, F.lit(0).cast("long")))

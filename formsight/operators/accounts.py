"""Account-table maintenance as batch transformations.

An account table has ``username`` and ``password`` columns; rows may repeat
and names are compared exactly (case, spaces and accents matter).  Requests
arrive as a table (see :func:`requests_once`), and every change applies to the
table as it was before the batch, with the newest request per key winning.
Passwords are opaque values: outputs that do not need them leave them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formsight.functions.values import password_status
from formsight.operators.joins import DEFAULT_HOT_KEY_ROWS, join_unique

ACCOUNT_COLUMNS = ("username", "password")


def requests_once(requests: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: one row per request (or attempt) id.

    A repeated delivery is an identical copy of the row, so dropping identical
    rows leaves exactly one row per id.  Spark does this as a hash aggregate
    on the row, removing copies inside each task before the shuffle.
    """
    return requests.distinct()


def with_status(requests: DataFrame) -> DataFrame:
    """Add ``status``: blank, mismatch or ok for the requested new password."""
    return requests.withColumn("status", password_status("new_password", "confirmation"))


def validate_requests(requests: DataFrame,
                      actions: Sequence[str] = ("signup", "set_password")) -> DataFrame:
    """``request_id, status`` for every request that sets a password."""
    return with_status(requests.where(F.col("action").isin(*actions))).select("request_id", "status")


def accepted_signups(requests: DataFrame) -> DataFrame:
    """One new account row per sign-up request whose password is ok, however often it was delivered."""
    signups = with_status(requests.where(F.col("action") == "signup")).where(F.col("status") == "ok")
    return requests_once(signups.select("request_id", "new_username", "new_password")).select(
        F.col("new_username").alias("username"), F.col("new_password").alias("password")
    )


def append_accounts(accounts: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The account table with ``new_rows`` added; no uniqueness check."""
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(new_rows.select(*ACCOUNT_COLUMNS))


def latest_per_key(changes: DataFrame, key: str, value: str, alias: str,
                   order: str = "request_id") -> DataFrame:
    """One row per non-NULL ``key``: the ``value`` of its highest ``order`` row.

    The winning value may itself be NULL; callers decide what that means.
    """
    return (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.col(value), F.col(order)).alias(alias))
    )


def update_by_key(
    accounts: DataFrame,
    changes: DataFrame,
    key: str,
    column: str,
    new_value: str,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Set ``column`` to ``new_value`` on every account row whose ``key`` matches.

    ``changes`` has one row per key (see :func:`latest_per_key`).  A NULL new
    value leaves the row unchanged, rows without a change pass through, and
    the row count never changes.
    """
    joined = join_unique(accounts.select(*ACCOUNT_COLUMNS), changes.select(key, new_value), [key],
                         "left", hot_key_rows)
    updated = F.coalesce(F.col(new_value), F.col(column))
    return joined.select(*[updated.alias(c) if c == column else F.col(c) for c in ACCOUNT_COLUMNS])


def delete_by_key(accounts: DataFrame, keys: DataFrame, key: str = "username",
                  hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Remove the account rows whose ``key`` is in ``keys``; NULL keys remove nothing.

    Deleting the same keys again changes nothing.
    """
    targets = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return join_unique(accounts.select(*ACCOUNT_COLUMNS), targets, [key], "left_anti", hot_key_rows)


def credential_counts(accounts: DataFrame, alias: str = "match_count") -> DataFrame:
    """Stored rows per exact (username, password) pair; NULL never matches."""
    return (
        accounts.where(F.col("username").isNotNull() & F.col("password").isNotNull())
        .groupBy("username", "password")
        .agg(F.count(F.lit(1)).alias(alias))
    )


def match_credentials(attempts: DataFrame, accounts: DataFrame,
                      hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
                      detect_on: DataFrame | None = None) -> DataFrame:
    """Add ``match_count`` and ``accepted`` to each attempt.

    An attempt is accepted only when exactly one stored row holds its username
    and password, so a pair stored twice never logs in.  The accounts are
    reduced to one row per pair before the join, so only the attempts side
    can be skewed, and :func:`join_unique` spreads its hot pairs.
    """
    counts = credential_counts(accounts)
    joined = join_unique(attempts, counts, ["username", "password"], "left", hot_key_rows,
                         detect_on=detect_on)
    match = F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint")
    return joined.withColumn("match_count", match).withColumn("accepted", match == 1)

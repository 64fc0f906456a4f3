"""Account-table maintenance jobs over delivered account tables and requests.

Repeated deliveries of a request are identical, so they cannot change which
request is newest; only jobs that return or add a row per request collapse them
first, on the columns they need.  Every change applies to the table as it was
before the batch and the newest request per key wins, so the jobs are plain
joins and aggregations; the newest-wins choice is a ``max_by`` aggregate with
partial aggregation, so a much-requested account is reduced inside each task.
Jobs that change a table write the new table to a fresh folder below the
session's checkpoint folder and return it read back.

Each ``*_SQL`` constant states the same result in SQL over the delivered
tables; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formsight.operators import accounts as acc
from formsight.operators.chains import DEFAULT_BUCKET_WIDTH, next_after, resolve_chains
from formsight.operators.counting import count_where
from formsight.operators.history import daily_size_changes
from formsight.operators.joins import DEFAULT_HOT_KEY_ROWS, join_unique
from formsight.operators.overlap import sharing_owners
from formsight.session import work_dir
from formsight.sources.tables import read_table, save_table

USERS = "user_accounts"
ADMINS = "admin_accounts"
REQUESTS = "account_requests"
ACCOUNT_TABLES = {"user": USERS, "admin": ADMINS}
# A time before every request id, for rows that exist before the batch.
BEFORE_ALL = -(1 << 62)

# One row per request, with the password status, in SQL.
REQUESTS_SQL = """
reqs AS (
  SELECT DISTINCT * FROM account_requests
), checked AS (
  SELECT *, CASE WHEN new_password IS NULL OR new_password = '' THEN 'blank'
                 WHEN new_password = confirmation THEN 'ok' ELSE 'mismatch' END AS status
  FROM reqs
)"""


def _with_requests(query: str) -> str:
    return f"WITH {REQUESTS_SQL}\n{query.strip()}\n"


def _requests(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    rows = read_table(spark, tables_dir, REQUESTS)
    if target is not None:
        rows = rows.where(F.col("target") == F.lit(target))
    return rows


def _requests_once(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """One row per request, with the columns that decide what it does."""
    return acc.requests_once(_requests(spark, tables_dir, target).select(
        "request_id", "action", "target", "username", "new_username", "new_password", "confirmation"))


def _accounts(spark: SparkSession, tables_dir: str, target: str = "user") -> DataFrame:
    return read_table(spark, tables_dir, ACCOUNT_TABLES[target]).select(*acc.ACCOUNT_COLUMNS)


def _store(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    return save_table(df, work_dir(spark, label))


# --- validation and sign-ups -------------------------------------------------------

def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each request that sets a password: blank, mismatch or ok."""
    return acc.requests_once(acc.validate_requests(_requests(spark, tables_dir)))


VALIDATE_REQUESTS_SQL = _with_requests("""
SELECT request_id, status FROM checked WHERE action IN ('signup', 'set_password')""")


def append_accounts_of(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Accounts plus one row per accepted sign-up (no uniqueness check)."""
    return acc.append_accounts(accounts, acc.accepted_signups(requests))


def append_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the accepted user sign-ups to the user table and store the new table."""
    new_table = append_accounts_of(_accounts(spark, tables_dir), _requests(spark, tables_dir, "user"))
    return _store(spark, new_table, "user_accounts_appended")


APPEND_ACCOUNTS_SQL = _with_requests("""
SELECT username, password FROM user_accounts
UNION ALL
SELECT new_username, new_password FROM checked
WHERE action = 'signup' AND target = 'user' AND status = 'ok'""")


# --- renames and password changes ---------------------------------------------------

def rename_accounts_of(accounts: DataFrame, requests: DataFrame,
                       hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Apply each username's newest rename; a NULL new name keeps the row; no chaining."""
    renames = requests.where(F.col("action") == "rename")
    changes = acc.latest_per_key(renames, "username", "new_username", "_new")
    return acc.update_by_key(accounts, changes, "username", "username", "_new", hot_key_rows)


def rename_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply rename requests to the user table and store the new table."""
    new_table = rename_accounts_of(_accounts(spark, tables_dir, "user"), _requests(spark, tables_dir, "user"))
    return _store(spark, new_table, "user_accounts_renamed")


def rename_admins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply rename requests to the admin table and store the new table."""
    new_table = rename_accounts_of(_accounts(spark, tables_dir, "admin"),
                                   _requests(spark, tables_dir, "admin"))
    return _store(spark, new_table, "admin_accounts_renamed")


def _rename_sql(table: str, target: str) -> str:
    return _with_requests(f"""
, winners AS (
  SELECT username, new_username FROM (
    SELECT username, new_username,
           row_number() OVER (PARTITION BY username ORDER BY request_id DESC) AS rn
    FROM checked WHERE action = 'rename' AND target = '{target}' AND username IS NOT NULL)
  WHERE rn = 1
)
SELECT coalesce(w.new_username, a.username) AS username, a.password
FROM {table} a LEFT JOIN winners w ON w.username = a.username""")


RENAME_USERS_SQL = _rename_sql(USERS, "user")
RENAME_ADMINS_SQL = _rename_sql(ADMINS, "admin")


def update_passwords_of(accounts: DataFrame, requests: DataFrame, key: str = "username",
                        hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Apply the newest accepted password change per ``key``.

    With ``key="username"`` each account gets its own newest change.  With
    ``key="password"`` a change matches on the typed current password, so
    every account holding that password gets the new one -- the behaviour of
    single-statement updates keyed on the old password.
    """
    ok = acc.with_status(requests.where(F.col("action") == "set_password")).where(F.col("status") == "ok")
    changes = acc.latest_per_key(ok, key, "new_password", "_new")
    return acc.update_by_key(accounts, changes, key, "password", "_new", hot_key_rows)


def update_user_passwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply accepted password changes to the user table, matched by username."""
    new_table = update_passwords_of(_accounts(spark, tables_dir, "user"), _requests(spark, tables_dir, "user"))
    return _store(spark, new_table, "user_accounts_passwords")


def update_admin_passwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply accepted password changes to the admin table, matched by username."""
    new_table = update_passwords_of(_accounts(spark, tables_dir, "admin"),
                                    _requests(spark, tables_dir, "admin"))
    return _store(spark, new_table, "admin_accounts_passwords")


def update_passwords_by_old_password(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply password changes to every user account holding the typed old password."""
    new_table = update_passwords_of(_accounts(spark, tables_dir, "user"),
                                    _requests(spark, tables_dir, "user"), key="password")
    return _store(spark, new_table, "user_accounts_by_old_password")


def _password_sql(table: str, target: str, key: str) -> str:
    return _with_requests(f"""
, winners AS (
  SELECT {key} AS k, new_password FROM (
    SELECT {key}, new_password,
           row_number() OVER (PARTITION BY {key} ORDER BY request_id DESC) AS rn
    FROM checked WHERE action = 'set_password' AND target = '{target}' AND status = 'ok'
                   AND {key} IS NOT NULL)
  WHERE rn = 1
)
SELECT a.username, coalesce(w.new_password, a.password) AS password
FROM {table} a LEFT JOIN winners w ON w.k = a.{key}""")


UPDATE_USER_PASSWORDS_SQL = _password_sql(USERS, "user", "username")
UPDATE_ADMIN_PASSWORDS_SQL = _password_sql(ADMINS, "admin", "username")
UPDATE_PASSWORDS_BY_OLD_PASSWORD_SQL = _password_sql(USERS, "user", "password")


# --- deletes, listing, counting -------------------------------------------------------

def delete_accounts_of(accounts: DataFrame, requests: DataFrame,
                       hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Remove every account named by a delete request; unknown names change nothing."""
    deletes = requests.where(F.col("action") == "delete")
    return acc.delete_by_key(accounts, deletes, "username", hot_key_rows)


def delete_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the user accounts named in delete requests and store the new table."""
    new_table = delete_accounts_of(_accounts(spark, tables_dir, "user"), _requests(spark, tables_dir, "user"))
    return _store(spark, new_table, "user_accounts_deleted")


DELETE_ACCOUNTS_SQL = _with_requests("""
SELECT username, password FROM user_accounts u
WHERE NOT EXISTS (SELECT 1 FROM checked r
                  WHERE r.action = 'delete' AND r.target = 'user' AND r.username = u.username)""")


def list_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user accounts without their passwords, one row per stored row."""
    return read_table(spark, tables_dir, USERS).select("username")


LIST_ACCOUNTS_SQL = "SELECT username FROM user_accounts"


def filtered_count(spark: SparkSession, tables_dir: str, username: str = "guest",
                   password: str = "guest") -> DataFrame:
    """Rows of the user table holding exactly this username and password (0 if none)."""
    users = read_table(spark, tables_dir, USERS)
    predicate = (F.col("username") == F.lit(username)) & (F.col("password") == F.lit(password))
    return count_where(users, predicate, "match_count")


FILTERED_COUNT_SQL = """
SELECT count(*) AS match_count FROM user_accounts WHERE username = 'guest' AND password = 'guest'
"""


# --- a whole batch in one job ----------------------------------------------------------

def apply_requests_of(accounts: DataFrame, requests: DataFrame,
                      hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Apply deletes, renames, password changes and sign-ups in one pass.

    All changes refer to the table before the batch: rows named by a delete
    go; the remaining rows take their name's newest rename and newest
    accepted password change; accepted sign-ups are added.  Per username, the
    three decisions come from one aggregate, so the accounts are joined once.
    """
    checked = acc.with_status(requests)
    action = F.col("action")
    per_name = (
        checked.where(F.col("username").isNotNull())
        .groupBy("username")
        .agg(
            F.max(action == "delete").alias("_deleted"),
            F.max_by(F.when(action == "rename", F.col("new_username")),
                     F.when(action == "rename", F.col("request_id"))).alias("_new_name"),
            F.max_by(F.col("new_password"),
                     F.when((action == "set_password") & (F.col("status") == "ok"),
                            F.col("request_id"))).alias("_new_password"),
        )
    )
    joined = join_unique(accounts.select(*acc.ACCOUNT_COLUMNS), per_name, ["username"], "left", hot_key_rows)
    kept = joined.where(F.col("_deleted").isNull() | ~F.col("_deleted")).select(
        F.coalesce("_new_name", "username").alias("username"),
        F.coalesce("_new_password", "password").alias("password"),
    )
    return acc.append_accounts(kept, acc.accepted_signups(requests))


def apply_account_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a whole batch of user requests to the user table and store the new table."""
    new_table = apply_requests_of(_accounts(spark, tables_dir, "user"), _requests(spark, tables_dir, "user"))
    return _store(spark, new_table, "user_accounts_applied")


APPLY_ACCOUNT_REQUESTS_SQL = _with_requests("""
, mine AS (SELECT * FROM checked WHERE target = 'user' AND username IS NOT NULL)
, deleted AS (SELECT DISTINCT username FROM mine WHERE action = 'delete')
, renamed AS (
  SELECT username, new_username FROM (
    SELECT username, new_username,
           row_number() OVER (PARTITION BY username ORDER BY request_id DESC) AS rn
    FROM mine WHERE action = 'rename') WHERE rn = 1)
, repassed AS (
  SELECT username, new_password FROM (
    SELECT username, new_password,
           row_number() OVER (PARTITION BY username ORDER BY request_id DESC) AS rn
    FROM mine WHERE action = 'set_password' AND status = 'ok') WHERE rn = 1)
SELECT coalesce(r.new_username, a.username) AS username,
       coalesce(p.new_password, a.password) AS password
FROM user_accounts a
LEFT JOIN renamed r ON r.username = a.username
LEFT JOIN repassed p ON p.username = a.username
WHERE NOT EXISTS (SELECT 1 FROM deleted d WHERE d.username = a.username)
UNION ALL
SELECT new_username, new_password FROM checked
WHERE target = 'user' AND action = 'signup' AND status = 'ok'""")


# --- request outcomes -------------------------------------------------------------------

def request_outcomes_of(requests: DataFrame, users: DataFrame, admins: DataFrame,
                        hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Classify each request: rejected, applied, or aimed at an unknown account."""
    known = (
        users.select(F.lit("user").alias("target"), "username")
        .unionByName(admins.select(F.lit("admin").alias("target"), "username"))
        .where(F.col("username").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    checked = acc.with_status(requests).select("request_id", "action", "target", "username", "status")
    joined = join_unique(checked, known, ["target", "username"], "left", hot_key_rows)
    action = F.col("action")
    outcome = (
        F.when(action.isin("signup", "set_password") & (F.col("status") != "ok"), F.lit("rejected"))
        .when(action == "signup", F.lit("applied"))
        .when(F.col("_known").isNull(), F.lit("unknown_account"))
        .otherwise(F.lit("applied"))
    )
    return joined.select("request_id", "action", outcome.alias("outcome"))


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each account request as rejected, aimed at an unknown account, or applied."""
    return request_outcomes_of(
        _requests_once(spark, tables_dir),
        read_table(spark, tables_dir, USERS),
        read_table(spark, tables_dir, ADMINS),
    )


REQUEST_OUTCOMES_SQL = _with_requests("""
, known AS (
  SELECT DISTINCT 'user' AS target, username FROM user_accounts WHERE username IS NOT NULL
  UNION
  SELECT DISTINCT 'admin', username FROM admin_accounts WHERE username IS NOT NULL)
SELECT r.request_id, r.action,
       CASE WHEN r.action IN ('signup', 'set_password') AND r.status <> 'ok' THEN 'rejected'
            WHEN r.action = 'signup' THEN 'applied'
            WHEN k.username IS NULL THEN 'unknown_account'
            ELSE 'applied' END AS outcome
FROM checked r LEFT JOIN known k ON k.target = r.target AND k.username = r.username""")


# --- stored-table checks -------------------------------------------------------------------

def ambiguous_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose stored (username, password) pair occurs more than once: they can never log in."""
    pairs = acc.credential_counts(read_table(spark, tables_dir, USERS), "_copies")
    return (
        pairs.where(F.col("_copies") >= 2)
        .groupBy("username")
        .agg(F.count(F.lit(1)).alias("ambiguous_pairs"), F.max("_copies").alias("max_copies"))
    )


AMBIGUOUS_CREDENTIALS_SQL = """
SELECT username, count(*) AS ambiguous_pairs, max(copies) AS max_copies FROM (
  SELECT username, password, count(*) AS copies FROM user_accounts
  WHERE username IS NOT NULL AND password IS NOT NULL
  GROUP BY username, password HAVING count(*) >= 2)
GROUP BY username
"""


def duplicate_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames stored in more than one user row, with their distinct passwords."""
    users = read_table(spark, tables_dir, USERS).where(F.col("username").isNotNull())
    counted = users.groupBy("username").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("password").alias("distinct_passwords")
    )
    return counted.where(F.col("rows") >= 2)


DUPLICATE_USERNAMES_SQL = """
SELECT username, count(*) AS rows, count(DISTINCT password) AS distinct_passwords
FROM user_accounts WHERE username IS NOT NULL GROUP BY username HAVING count(*) >= 2
"""


def shared_password_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per username, how many other names have a stored password in common with it; those with none are absent."""
    users = read_table(spark, tables_dir, USERS).where(F.col("password") != "")
    shared = sharing_owners(users.select(F.col("username").alias("owner"), F.col("password").alias("item")))
    return shared.select(F.col("owner").alias("username"), F.col("sharing").alias("sharing_usernames"))


SHARED_PASSWORD_ACCOUNTS_SQL = """
WITH held AS (SELECT DISTINCT username, password FROM user_accounts WHERE username IS NOT NULL AND password <> '')
SELECT a.username, count(DISTINCT b.username) AS sharing_usernames
FROM held a JOIN held b ON a.password = b.password AND a.username <> b.username
GROUP BY a.username
"""


# --- requests applied one after another ---------------------------------------------------

def resolve_rename_chains_of(accounts: DataFrame, requests: DataFrame,
                             hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
                             bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each stored username's name after every rename, applied in request order.

    A rename moves every account currently named ``username`` to
    ``new_username``, so names chain (a -> b, then b -> c) and can merge.
    Each rename points to the next rename on the name it produces; pointer
    jumping follows these chains, and each stored name starts at the first
    rename on it.
    """
    renames = requests.where(
        (F.col("action") == "rename") & F.col("username").isNotNull() & F.col("new_username").isNotNull()
    ).select(F.col("request_id").alias("id"), "username", "new_username")
    events = renames.select(F.col("id").alias("eid"), F.col("username").alias("key"), F.col("id").alias("t"))
    steps = next_after(renames.select("id", F.col("new_username").alias("key"), F.col("id").alias("t")), events,
                       width=bucket_width, hot_key_rows=hot_key_rows)
    nodes = steps.select("id", F.col("next_eid").alias("jump"), F.col("key").alias("final_name"))
    resolved = resolve_chains(nodes, carried=[], final=["final_name"], hot_key_rows=hot_key_rows)
    names = accounts.where(F.col("username").isNotNull()).select("username").distinct()
    starts = next_after(names.select(F.col("username").alias("key"), F.lit(BEFORE_ALL).alias("t")), events,
                        width=bucket_width, hot_key_rows=hot_key_rows)
    ends = resolved.select(F.col("id").alias("next_eid"), "final_name")
    joined = join_unique(starts, ends, ["next_eid"], "left", hot_key_rows)
    return joined.select(
        F.col("key").alias("original_username"),
        F.coalesce("final_name", "key").alias("final_username"),
    )


def resolve_rename_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow chains of user rename requests to each stored username's final name."""
    return resolve_rename_chains_of(_accounts(spark, tables_dir, "user"), _requests_once(spark, tables_dir, "user"))


def replay_requests_of(accounts: DataFrame, requests: DataFrame,
                       hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The account table after applying requests one by one in request order.

    Every stored row, and every row an accepted sign-up adds, follows the
    chain of requests that act on its current name after it exists: a rename
    moves it to the new name, an accepted password change sets its password,
    a delete removes it.  Rows with the same name and start time share a
    chain, so chains are resolved once per (name, start) with
    :func:`resolve_chains` instead of once per row.
    """
    checked = acc.with_status(requests)
    action = F.col("action")
    acting = checked.where(
        F.col("username").isNotNull()
        & (
            ((action == "rename") & F.col("new_username").isNotNull())
            | ((action == "set_password") & (F.col("status") == "ok"))
            | (action == "delete")
        )
    )
    events = acting.select(F.col("request_id").alias("eid"), F.col("username").alias("key"),
                           F.col("request_id").alias("t"))
    name_after = F.when(action == "rename", F.col("new_username")).when(action == "set_password", F.col("username"))
    steps = next_after(
        acting.select(F.col("request_id").alias("id"), name_after.alias("key"), F.col("request_id").alias("t"),
                      F.when(action == "set_password", F.col("new_password")).alias("new_password"),
                      (action == "delete").alias("dead")),
        events, width=bucket_width, hot_key_rows=hot_key_rows)
    nodes = steps.select("id", F.col("next_eid").alias("jump"), "new_password",
                         F.col("key").alias("final_name"), "dead")
    resolved = resolve_chains(nodes, carried=["new_password"], final=["final_name", "dead"],
                              hot_key_rows=hot_key_rows)
    signups = checked.where((action == "signup") & (F.col("status") == "ok")).select(
        F.col("new_username").alias("username"), F.col("new_password").alias("password"),
        F.col("request_id").alias("t"))
    rows = accounts.select("username", "password", F.lit(BEFORE_ALL).alias("t")).unionByName(signups)
    starts = next_after(rows.select("username", "t").distinct().select(F.col("username").alias("key"), "t"),
                        events, width=bucket_width, hot_key_rows=hot_key_rows)
    ends = resolved.select(F.col("id").alias("next_eid"), "new_password", "final_name", "dead")
    outcome = join_unique(starts, ends, ["next_eid"], "left", hot_key_rows).select(
        F.col("key").alias("username"), "t", "new_password", "final_name", "dead")
    placed = join_unique(rows, outcome, ["username", "t"], "left", hot_key_rows)
    alive = placed.where(F.col("dead").isNull() | ~F.col("dead"))
    moved = F.col("final_name").isNotNull()
    return alive.select(
        F.when(moved, F.col("final_name")).otherwise(F.col("username")).alias("username"),
        F.coalesce("new_password", "password").alias("password"),
    )


def replay_requests_sequential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay user requests one by one in request order and store the final table."""
    new_table = replay_requests_of(_accounts(spark, tables_dir, "user"), _requests_once(spark, tables_dir, "user"))
    return _store(spark, new_table, "user_accounts_replayed")


def account_growth_of(accounts: DataFrame, requests: DataFrame, hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
                      bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``day, added, removed, accounts`` for each day with requests, ``accounts`` being the rows left at its end."""
    days = daily_size_changes(accounts, acc.requests_once(requests), hot_key_rows, bucket_width)
    # One row per day.
    so_far = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy(F.lit(0)).orderBy("day"))
    return days.select("day", "added", "removed", (so_far + F.lit(accounts.count())).alias("accounts"))


def user_account_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the size of the user account table day by day, with requests applied one after another."""
    requests = _requests(spark, tables_dir, "user").select("request_id", "requested_at", "action", "username", "new_username", "new_password", "confirmation")
    return account_growth_of(_accounts(spark, tables_dir), requests)

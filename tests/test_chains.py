"""Order-dependent request jobs against a direct one-by-one replay."""

from __future__ import annotations

from collections import Counter

import pytest

from formsight.operators import chains
from formsight.plans import accounts
from formsight.sources.tables import read_table


def _status(r) -> str:
    if r.new_password is None or r.new_password == "":
        return "blank"
    return "ok" if r.new_password == r.confirmation else "mismatch"


def _requests(spark, tables_dir):
    rows = {r.request_id: r for r in read_table(spark, tables_dir, "account_requests").collect()
            if r.target == "user"}
    return [rows[k] for k in sorted(rows)]


def replay(users, requests):
    table = [list(u) for u in users]
    for r in requests:
        if r.action == "signup" and _status(r) == "ok":
            table.append([r.new_username, r.new_password])
        elif r.action == "rename" and r.new_username is not None:
            for row in table:
                if row[0] is not None and row[0] == r.username:
                    row[0] = r.new_username
        elif r.action == "set_password" and _status(r) == "ok":
            for row in table:
                if row[0] is not None and row[0] == r.username:
                    row[1] = r.new_password
        elif r.action == "delete":
            table = [row for row in table if row[0] is None or row[0] != r.username]
    return Counter(tuple(row) for row in table)


def follow_renames(names, requests):
    current = {n: n for n in names}
    for r in requests:
        if r.action == "rename" and r.username is not None and r.new_username is not None:
            for original, now in current.items():
                if now == r.username:
                    current[original] = r.new_username
    return current


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_matches_one_by_one(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    users = [tuple(r) for r in read_table(spark, tables_dir, "user_accounts").select("username", "password").collect()]
    want = replay(users, _requests(spark, tables_dir))
    got = Counter(tuple(r) for r in accounts.replay_requests_sequential(spark, tables_dir).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rename_chains_match_one_by_one(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    names = {r.username for r in read_table(spark, tables_dir, "user_accounts").collect() if r.username is not None}
    want = follow_renames(names, _requests(spark, tables_dir))
    got = {r.original_username: r.final_username for r in accounts.resolve_rename_chains(spark, tables_dir).collect()}
    assert got == want


def test_chains_across_buckets_and_merges(spark):
    # Chains a -> b -> c that cross bucket borders, a merge (d -> c) and a
    # rename that comes back (c -> a, after a moved away).
    reqs = spark.createDataFrame(
        [(1, "user", "rename", "a", None, "b", None, None),
         (5, "user", "rename", "b", None, "c", None, None),
         (9, "user", "rename", "d", None, "c", None, None),
         (12, "user", "set_password", "c", None, None, "z", "z"),
         (13, "user", "rename", "c", None, "a", None, None),
         (20, "user", "delete", "e", None, None, None, None),
         (21, "user", "signup", None, None, "e", "pe", "pe"),
         (22, "user", "rename", "e", None, "f", None, None)],
        "request_id bigint, target string, action string, username string, password string, "
        "new_username string, new_password string, confirmation string")
    users = spark.createDataFrame([("a", "1"), ("d", "2"), ("e", "3"), ("g", "4")], "username string, password string")
    got = Counter(tuple(r) for r in accounts.replay_requests_of(users, reqs, hot_key_rows=2, bucket_width=4).collect())
    want = replay([("a", "1"), ("d", "2"), ("e", "3"), ("g", "4")], reqs.orderBy("request_id").collect())
    assert got == want == Counter([("a", "z"), ("a", "z"), ("f", "pe"), ("g", "4")])


@pytest.mark.parametrize("width", [1, 3, 64])
def test_next_event_lookup_for_any_bucket_width(spark, width):
    events = spark.createDataFrame([(i, k, i) for i, k in [(2, "x"), (3, "y"), (7, "x"), (8, "x"), (15, "y")]],
                                   "eid bigint, key string, t bigint")
    queries = spark.createDataFrame([("q1", "x", 0), ("q2", "x", 2), ("q3", "x", 8), ("q4", "y", 3),
                                     ("q5", "z", 1), ("q6", None, 1)], "qid string, key string, t bigint")
    got = {r.qid: r.next_eid for r in chains.next_after(queries, events, width=width, hot_key_rows=1).collect()}
    assert got == {"q1": 2, "q2": 7, "q3": None, "q4": 15, "q5": None, "q6": None}

"""Logins against past account tables, compared with a replay of one request after another."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from random import Random

import pytest

from formsight.operators.history import counts_at
from formsight.plans.accounts import account_growth_of
from formsight.sources.tables import read_table

START = datetime(2026, 1, 1)
REQUESTS = "request_id long, requested_at timestamp, target string, action string, username string, new_username string, new_password string, confirmation string"


def replayed(attempts: list, accounts: list, requests: list) -> dict[int, int]:
    """Rows matching each attempt, keeping the passwords of each name."""
    names = defaultdict(Counter)
    for a in accounts:
        names[a["target"], a["username"]][a["password"]] += 1
    todo = sorted({(r["requested_at"], r["request_id"]): r for r in requests}.items(), reverse=True)
    counts = {}
    for a in sorted(attempts, key=lambda a: a["attempted_at"]):
        while todo and todo[-1][0][0] <= a["attempted_at"]:
            r = todo.pop()[1]
            old, new, own = (r["target"], r["username"]), (r["target"], r["new_username"]), r["target"] == "user"
            accepted = r["new_password"] and r["new_password"] == r["confirmation"]
            if r["action"] == "signup" and own and accepted:
                names[new][r["new_password"]] += 1
            elif r["username"] is None:
                continue
            elif r["action"] == "rename" and r["new_username"] is not None:
                moved = names.pop(old, Counter())
                names[new] += moved
            elif r["action"] == "set_password" and accepted and old in names:
                names[old] = Counter({r["new_password"]: names[old].total()})
            elif r["action"] == "delete" and own:
                names.pop(old, None)
        known = a["username"] is not None and a["password"] is not None
        counts[a["attempt_id"]] = names[a["target"], a["username"]][a["password"]] if known else 0
    return counts


def test_rows_to_count_move_once(spark, capsys):
    tries = spark.createDataFrame([(1, START, "a"), (1, START, "a"), (2, START, None)], "id long, at timestamp, name string")
    changes = spark.createDataFrame([("a", START, 1), ("a", START, 1)], "name string, at timestamp, change long")
    counted = counts_at(tries, changes, ["name"], "n", hot_key_rows=None)
    counted.explain()
    # One for the tries and changes, one to find equal tries without a name.
    assert capsys.readouterr().out.count("Exchange") == 2
    assert sorted((r["id"], r["n"]) for r in counted.collect()) == [(1, 2), (2, 0)]


def growth(accounts: list, requests: list) -> list[tuple]:
    """Days with requests, and the rows added, removed and left on each."""
    names, days = Counter(a["username"] for a in accounts), {}
    for _, r in sorted({(r["requested_at"], r["request_id"]): r for r in requests}.items()):
        day = days.setdefault(r["requested_at"].date(), [0, 0, 0])
        if r["action"] == "signup" and r["new_password"] and r["new_password"] == r["confirmation"]:
            names[r["new_username"]] += 1
            day[0] += 1
        elif r["username"] is not None and r["action"] == "delete":
            day[1] += names.pop(r["username"], 0)
        elif r["username"] is not None and r["action"] == "rename" and r["new_username"] is not None:
            moved = names.pop(r["username"], 0)
            names[r["new_username"]] += moved
        day[2] = names.total()
    return sorted((d, *n) for d, n in days.items())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_growth_of_delivered_accounts(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    accounts, requests = read_table(spark, tables_dir, "user_accounts"), read_table(spark, tables_dir, "account_requests").where("target = 'user'")
    got = account_growth_of(accounts, requests).collect()
    assert sorted(map(tuple, got)) == growth(accounts.collect(), requests.collect())


def test_growth_with_merging_names(spark):
    # Made-up requests on few names, so that deletes remove rows gathered by many renames.
    random = Random(7)
    pick = lambda: random.choice(["a", "b", "c", "d", None])
    requests = [(i, START + timedelta(hours=random.randrange(400)), "user", random.choice(["signup", "signup", "rename", "rename", "delete", "set_password"]), pick(), pick(), "x", random.choice(["x", "y"])) for i in range(300)]
    accounts = spark.createDataFrame([(pick(),) for _ in range(30)], "username string")
    table = spark.createDataFrame([*requests, *requests[:20]], REQUESTS)
    assert sorted(map(tuple, account_growth_of(accounts, table, bucket_width=16).collect())) == growth(accounts.collect(), table.collect())

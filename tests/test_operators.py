"""Operators on small hand-built tables, including the hot-key join path."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from formsight.operators import accounts as acc
from formsight.operators.joins import join_unique
from formsight.plans import accounts as account_jobs
from formsight.plans import stats
from formsight.sources.tables import conform_forms

# Delivered stats rows with ties, a variant above every base form, an entity
# with no base form, a repeated row, a NULL primary type, an unreadable total
# and punctuation and accents in names.
FORM_ROWS = [
    ("Célo", None, "Water", None, "600", 100, 100, 100, 100, 100, 100),
    ("Aldra", None, "Fire", "Flying", "600", 75, 85, 95, 105, 115, 125),
    ("Aldra", "Mega", "Fire", "Dragon", "720", 120, 120, 120, 120, 120, 120),
    ("Aldra", "Coastal", "Water", None, "600", 100, 100, 100, 100, 100, 100),
    ("Esk:Null", None, "Fire", None, "300", 50, 50, 50, 50, 50, 50),
    ("Bryn'el", None, "Grass", None, " 300", 25, 35, 45, 55, 65, 75),
    ("Bryn'el", "Mega", "Grass", "Dragon", "480", 80, 80, 80, 80, 80, 80),
    ("Dun Jr.", None, "Water", "Flying", "180", 30, 30, 30, 30, 30, 30),
    ("Fenn", "Mega", "Rock", "Flying", "540", 90, 90, 90, 90, 90, 90),
    ("Fenn", "Mega", "Rock", "Flying", "540", 90, 90, 90, 90, 90, 90),
    ("Gorm", None, None, None, "240", 40, 40, 40, 40, 40, 40),
    ("Hale", None, "Rock", None, "n/a", 60, 60, 60, 60, 60, 60),
]
# Header names differ from the flat schema on purpose: binding is positional.
FORM_SCHEMA = ("Name string, Form string, `Type 1` string, `Type 2` string, Total string, HP int, "
               "Attack int, Defense int, `Sp. Atk` int, `Sp. Def` int, Speed int")


@pytest.fixture(scope="module")
def forms(spark):
    return conform_forms(spark.createDataFrame(FORM_ROWS, FORM_SCHEMA))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_rankings_and_counts(forms):
    assert rows(stats.base_total_ranking(forms, True)) == [
        ("Aldra", 600), ("Célo", 600), ("Bryn'el", 300), ("Esk:Null", 300),
        ("Gorm", 240), ("Dun Jr.", 180), ("Hale", None)]
    assert rows(stats.base_total_ranking(forms, False)) == [
        ("Hale", None), ("Dun Jr.", 180), ("Gorm", 240), ("Bryn'el", 300),
        ("Esk:Null", 300), ("Aldra", 600), ("Célo", 600)]
    assert rows(stats.base_total_ranking(forms, True, k=2)) == [("Aldra", 600), ("Célo", 600)]
    assert rows(stats.variation_counts_of(forms)) == [(4, "Mega"), (1, "Coastal")]
    assert rows(stats.most_variations_of(forms)) == [("Aldra", 2), ("Fenn", 2), ("Bryn'el", 1)]
    assert rows(stats.primary_type_counts_of(forms)) == [
        ("Fire", 3), ("Rock", 3), ("Water", 3), ("Grass", 2), (None, 0)]
    assert rows(stats.secondary_type_counts_of(forms)) == [("Flying", 4), ("Dragon", 2)]


def test_top_per_type_and_gain(forms):
    got = rows(stats.top_base_per_primary_type_of(forms, k=1).orderBy("primary_type"))
    assert got == [("Fire", 1, "Aldra", 600), ("Grass", 1, "Bryn'el", 300), ("Water", 1, "Célo", 600)]
    gain = {(r.name, r.variation): r.gain for r in stats.variant_gain_over_base_of(forms).collect()}
    assert gain == {("Aldra", "Mega"): 120, ("Aldra", "Coastal"): 0, ("Bryn'el", "Mega"): 180}


# Stored accounts: a repeated pair, a shared password and an apostrophe.
ACCOUNTS = [("ann", "p1"), ("bo", "p1"), ("cy", "p2"), ("cy", "p2"), ("o'd", "p3")]
REQUEST_SCHEMA = ("request_id bigint, target string, action string, username string, password string, "
                  "new_username string, new_password string, confirmation string")


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame(ACCOUNTS, "username string, password string")


def requests(spark, rows_):
    return spark.createDataFrame(rows_, REQUEST_SCHEMA)


def test_validation_status(spark):
    reqs = requests(spark, [
        (1, "user", "signup", None, None, "n1", "x", "x"),
        (2, "user", "signup", None, None, "n2", "x", "y"),
        (3, "user", "signup", None, None, "n3", "x", None),
        (4, "user", "signup", None, None, "n4", "", ""),
        (5, "user", "set_password", "ann", "p1", None, None, "x"),
        (6, "user", "rename", "ann", "p1", "z", None, None),
    ])
    got = dict(rows(acc.validate_requests(reqs)))
    assert got == {1: "ok", 2: "mismatch", 3: "mismatch", 4: "blank", 5: "blank"}
    appended = account_jobs.append_accounts_of(spark.createDataFrame(ACCOUNTS, "username string, password string"), reqs)
    assert appended.count() == 6


def test_renames_do_not_chain(spark, users):
    reqs = requests(spark, [
        (1, "user", "rename", "ann", None, "a1", None, None),
        (2, "user", "rename", "ann", None, "a2", None, None),
        (3, "user", "rename", "a2", None, "a3", None, None),
    ])
    got = Counter(rows(account_jobs.rename_accounts_of(users, reqs)))
    assert got == Counter([("a2", "p1"), ("bo", "p1"), ("cy", "p2"), ("cy", "p2"), ("o'd", "p3")])


def test_newest_rename_with_null_name_keeps_the_row(spark, users):
    reqs = requests(spark, [
        (1, "user", "rename", "ann", None, "a1", None, None),
        (2, "user", "rename", "ann", None, None, None, None),
    ])
    assert ("ann", "p1") in rows(account_jobs.rename_accounts_of(users, reqs))


def test_password_change_by_name_or_by_old_password(spark, users):
    reqs = requests(spark, [(1, "user", "set_password", "ann", "p1", None, "p9", "p9")])
    by_name = Counter(rows(account_jobs.update_passwords_of(users, reqs)))
    assert by_name == Counter([("ann", "p9"), ("bo", "p1"), ("cy", "p2"), ("cy", "p2"), ("o'd", "p3")])
    by_old = Counter(rows(account_jobs.update_passwords_of(users, reqs, key="password")))
    assert by_old == Counter([("ann", "p9"), ("bo", "p9"), ("cy", "p2"), ("cy", "p2"), ("o'd", "p3")])
    rejected = requests(spark, [(1, "user", "set_password", "ann", "p1", None, "p9", "p8")])
    assert Counter(rows(account_jobs.update_passwords_of(users, rejected))) == Counter(ACCOUNTS)


def test_deletes_are_idempotent(spark, users):
    reqs = requests(spark, [
        (1, "user", "delete", "cy", None, None, None, None),
        (2, "user", "delete", "nobody", None, None, None, None),
        (3, "user", "delete", None, None, None, None, None),
    ])
    once = account_jobs.delete_accounts_of(users, reqs)
    assert Counter(rows(once)) == Counter([("ann", "p1"), ("bo", "p1"), ("o'd", "p3")])
    assert Counter(rows(account_jobs.delete_accounts_of(once, reqs))) == Counter(rows(once))


def test_batch_apply(spark, users):
    reqs = requests(spark, [
        (1, "user", "rename", "ann", "p1", "anna", None, None),
        (2, "user", "set_password", "ann", "p1", None, "p7", "p7"),
        (3, "user", "delete", "bo", None, None, None, None),
        (4, "user", "signup", None, None, "dee", "p4", "p4"),
        (5, "user", "signup", None, None, "eve", "p5", "p6"),
        (6, "user", "set_password", "cy", "p2", None, "p8", "p8 "),
    ])
    got = Counter(rows(account_jobs.apply_requests_of(users, reqs)))
    assert got == Counter([("anna", "p7"), ("cy", "p2"), ("cy", "p2"), ("o'd", "p3"), ("dee", "p4")])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_split_gives_the_plain_join(spark, how):
    # One key holds most rows; another key is NULL; some keys have no partner.
    left_rows = [("guest", i) for i in range(300)] + [(f"u{i % 7}", i) for i in range(70)] + [(None, 1)]
    left = spark.createDataFrame(left_rows, "k string, v int")
    right = spark.createDataFrame([("guest", 10), ("u1", 11), ("u2", 12), ("zz", 13)], "k string, w int")
    split = join_unique(left, right, ["k"], how, hot_key_rows=50)
    plain = left.join(right, ["k"], how)
    assert Counter(rows(split)) == Counter(rows(plain))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan


def test_distinct_and_percentile_estimates(spark, small_dir):
    forms = stats.read_forms(spark, small_dir)
    exact = forms.select("name").where(F.col("name").isNotNull()).distinct().count()
    est = stats.approx_distinct_entities(spark, small_dir).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    base = forms.where(F.col("variation").isNull() & F.col("type1").isNotNull() & F.col("total").isNotNull())
    values = {}
    for r in base.select("type1", "total").collect():
        values.setdefault(r.type1, []).append(r.total)
    got = {r.primary_type: (r.p50, r.p90) for r in stats.approx_base_total_percentiles(spark, small_dir).collect()}
    assert set(got) == set(values)
    for t, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, est_v in zip((0.5, 0.9), got[t]):
            ranks = [i + 1 for i, x in enumerate(vals) if x == est_v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_variant_gain_same_with_hot_entities(spark, odd_dir):
    forms = stats.read_forms(spark, odd_dir)
    hot = Counter(rows(stats.variant_gain_over_base_of(forms, hot_key_rows=2)))
    plain = Counter(rows(stats.variant_gain_over_base_of(forms, hot_key_rows=None)))
    assert hot == plain


def test_strongest_variant_with_ties_and_unreadable_totals(spark):
    made = [("a", "y", 500), ("a", "x", 500), ("a", "z", None), ("a", None, 450), ("a", None, 400),
            ("b", "x", None), ("c", "", -5), (None, "x", 9), ("d", None, 7)]
    forms = spark.createDataFrame(made, "name string, variation string, total int")
    got = Counter(rows(stats.top_variant_per_entity_of(forms)))
    assert got == Counter([("a", "x", 500, 450, 50), ("c", "", -5, None, None)])


def test_repeated_sign_ups_add_one_account(spark):
    # Made-up requests; the first was delivered twice, the second is another request for the same name.
    made = [(1, "signup", None, "jo", "pw", "pw"), (1, "signup", None, "jo", "pw", "pw"),
            (2, "signup", None, "jo", "pw", "pw"), (3, "signup", None, "al", "pw", "no")]
    requests = spark.createDataFrame(made, "request_id long, action string, username string, new_username string, new_password string, confirmation string")
    assert Counter(rows(acc.accepted_signups(requests))) == Counter({("jo", "pw"): 2})

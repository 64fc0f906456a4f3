"""Comparisons across the whole catalog and all accounts, against plain SQL and small brute-force versions."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from formsight.operators.overlap import sharing_owners
from formsight.operators.ranking import running_total
from formsight.operators.skyline import unbeaten_vectors
from formsight.plans import accounts, deliveries, stats
from tests.oracle import assert_same

CASES = [
    (accounts.shared_password_accounts, accounts.SHARED_PASSWORD_ACCOUNTS_SQL),
    (stats.unbeaten_base_forms, stats.UNBEATEN_BASE_FORMS_SQL),
    (stats.similar_base_forms, stats.SIMILAR_BASE_FORMS_SQL),
    (stats.entity_counts_overview, stats.ENTITY_COUNTS_OVERVIEW_SQL),
    (deliveries.form_delivery_changes, deliveries.FORM_DELIVERY_CHANGES_SQL),
    (deliveries.ranking_moves, deliveries.RANKING_MOVES_SQL),
    (deliveries.load_forms_with_quarantine, deliveries.LOAD_FORMS_WITH_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["tiny_dir", "small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_each_trusted_form_is_loaded_once(spark, tmp_path):
    def form(name, total, variation=None, hp=1):
        return (name, variation, "Water", None, total, hp, *[1] * 5)

    rows = [form("a", "512"), form("a", " 512"), form("a", "512.0"), form("a", "9", ""), form("b", "7"), form("b", None), form("b", "x"), form(None, "1")]
    delivery = spark.createDataFrame([*rows, *rows[:5]], "name string, variation string, type1 string, type2 string, total string, hp int, attack int, "
                                     "defense int, specialatk int, specialdef int, speed int")
    status = {(r["name"], r["total"]): r["status"] for r in deliveries.load_trusted_forms(delivery, f"{tmp_path}/t").collect()}
    assert status == {("a", "512"): "loaded", ("a", " 512"): "loaded", ("a", "512.0"): "bad_total", ("a", "9"): "loaded",
                      ("b", "7"): "conflict", ("b", None): "conflict", ("b", "x"): "bad_total", (None, "1"): "no_name"}
    loaded, aside = (spark.read.parquet(f"{tmp_path}/t/{t}") for t in ("loaded", "quarantine"))
    assert sorted((r["name"], r["variation"] or "-", r["total"]) for r in loaded.collect()) == [("a", "-", 9), ("a", "-", 512)]
    assert aside.count() == 5 and aside.where("status = 'loaded'").count() == 0
    split = deliveries.judge_forms(delivery, hot_key_rows=2).collect()
    assert {(r["name"], r["total"]): r["status"] for r in split} == status


@pytest.mark.parametrize("block_rows", [7, 50, 10_000])
def test_unbeaten_vectors_in_blocks(spark, block_rows):
    rows = np.random.default_rng(1).integers(0, 12, (300, 3))
    rows[:60, 2] = 24 - rows[:60, :2].sum(axis=1)
    want = {tuple(r) for r in rows.tolist() if not any((s >= r).all() and (s > r).any() for s in rows)}
    df = spark.createDataFrame([*rows.tolist(), [None, 99, 99]], "a int, b int, c int")
    got = [tuple(r) for r in unbeaten_vectors(df, ["a", "b", "c"], block_rows).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("max_subset_items", [0, 2, 10])
def test_sharing_with_few_and_many_items(spark, max_subset_items):
    random = Random(4)
    held = {f"o{i}": set(random.choices("abcdefghijkl", [9, *[1] * 11], k=random.randint(1, 6))) for i in range(80)} | {"alone": {"z"}}
    rows = [(o, x) for o, items in held.items() for x in items]
    df = spark.createDataFrame([*rows, *rows[:9], (None, "a"), ("o1", None)], "owner string, item string")
    want = {o: sum(bool(held[o] & held[p]) for p in held if p != o) for o in held}
    got = sharing_owners(df, max_subset_items, hot_key_rows=10 if max_subset_items else None).collect()
    assert sorted(map(tuple, got)) == sorted((o, n) for o, n in want.items() if n)


def test_running_total_over_many_ranges(spark):
    df = spark.range(1000).selectExpr("pmod(id * 7919, 1000) as k", "1 as other")
    got = running_total(df.repartition(9), ["k"], "k", "total").collect()
    assert {r["k"]: r["total"] for r in got} == {k: k * (k + 1) // 2 for k in range(1000)}
    assert running_total(df.limit(0), ["k"]).count() == 0

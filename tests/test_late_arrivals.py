"""Rows that arrive late, twice, or in the wrong order, and text at the edges of the rules."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from formsight.operators.joins import spread_join
from formsight.session import ensure_checkpoint_dir
from formsight.sources.jdbc import read_jdbc
from formsight.streaming.logins import (
    backfill_login_results,
    check_new_attempts,
    read_hourly_counts,
    read_login_results,
    start_login_match,
    stored_credentials,
)
from formsight.streaming.requests import published_accounts

START = datetime(2026, 1, 10, 12)
ATTEMPT = "attempt_id long, attempted_at timestamp, received_at timestamp, target string, username string, password string"
REQUEST = ("request_id long, requested_at timestamp, received_at timestamp, target string, action string, username string, "
           "password string, new_username string, new_password string, confirmation string")


def test_every_attempt_counts_once_however_late(spark, tmp_path):
    # Accounts and attempts are made up for the test.
    accounts = spark.createDataFrame([("user", "ann", "pw")], "target string, username string, password string")
    one, two, three = ((i, START, START + timedelta(days=d), "user", "ann", "pw" if i < 3 else None) for i, d in ((1, 5), (2, 0), (3, 9)))
    schema = spark.createDataFrame([], ATTEMPT).schema
    for wave, rows in enumerate([[one, one], [two, one], [three, two]]):
        spark.createDataFrame(rows, ATTEMPT).coalesce(1).write.parquet(f"{tmp_path}/in/wave={wave}")
        start_login_match(spark, f"{tmp_path}/in/*", schema, accounts, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    got = sorted(map(tuple, read_login_results(spark, f"{tmp_path}/out").collect()))
    assert got == [(1, "user", 1, True), (2, "user", 1, True), (3, "user", 0, False)]
    assert [tuple(r)[1:] for r in read_hourly_counts(spark, f"{tmp_path}/out").collect()] == [("user", 3, 2)]


def test_repeats_are_dropped_without_names_and_passwords(spark):
    # Accounts and attempts are made up for the test.
    accounts = spark.createDataFrame([("user", "ann", "pw"), ("user", "bob", "x"), ("user", "bob", "x")], "target string, username string, password string")
    typed = {1: ("ann", "pw"), 2: ("bob", "x"), 3: (None, "pw"), 4: ("ann", None), 5: ("", ""), 6: ("ann", "pw")}
    batch = spark.createDataFrame([(i, START, START, "user", *typed[i]) for i in (1, 1, 2, 3, 3, 4, 5, 6)], ATTEMPT)
    stored, known = stored_credentials(accounts), spark.createDataFrame([(6, START.date())], "attempt_id long, day date")
    checked = check_new_attempts(batch, stored, known)
    assert "first(password" not in checked._jdf.queryExecution().optimizedPlan().toString()
    got = sorted((r["attempt_id"], r["match_count"], r["accepted"]) for r in checked.collect())
    assert got == [(1, 1, True), (2, 2, False), (3, 0, False), (4, 0, False), (5, 0, False)]
    assert check_new_attempts(batch.limit(0), stored, known).count() == 0


def test_each_day_is_stored_in_few_files(spark, tmp_path):
    # Attempts are made up for the test.
    accounts = spark.createDataFrame([], "target string, username string, password string")
    made = spark.range(4000).select(
        F.col("id").alias("attempt_id"), F.lit(START).alias("attempted_at"),
        F.timestamp_seconds(F.unix_seconds(F.lit(START)) + F.col("id") % 10 * 86_400).alias("received_at"),
        F.lit("user").alias("target"), F.lit(None).cast("string").alias("username"), F.lit("pw").alias("password"))
    made.where("id % 2 = 0").write.parquet(f"{tmp_path}/in/wave=0")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        start_login_match(spark, f"{tmp_path}/in/*", made.schema, accounts, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
        backfill_login_results(made, accounts, f"{tmp_path}/out")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = [f"batch={b}/day={(START + timedelta(days=d)).date()}" for b, d in [(0, d) for d in range(0, 10, 2)] + [(-1, d) for d in range(1, 10, 2)]]
    assert sorted(str(p.parent.relative_to(tmp_path / "out")) for p in tmp_path.glob("out/*/*/*.parquet")) == sorted(stored)
    assert read_login_results(spark, f"{tmp_path}/out").select("attempt_id").distinct().count() == 4000


def test_stream_and_backfill_share_credential_counts(spark, tmp_path):
    # Accounts and attempts are made up for the test.
    accounts = spark.createDataFrame([("user", "ann", "pw"), ("user", "bob", "x"), ("user", "bob", "x"), ("user", None, "x")], "target string, username string, password string")
    log = spark.createDataFrame([(i, START, START, "user", name, "x") for i, name in enumerate(("bob", "bob", None))], ATTEMPT)
    log.where("attempt_id = 0").write.parquet(f"{tmp_path}/in/wave=0")
    stored = stored_credentials(accounts)
    start_login_match(spark, f"{tmp_path}/in/*", log.schema, stored, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()
    assert tuple(backfill_login_results(log, stored, f"{tmp_path}/out").first()) == (START.date(), "user", 1, 0, 3, 0, 2, 0)
    got = sorted(map(tuple, read_login_results(spark, f"{tmp_path}/out").collect()))
    assert got == [(0, "user", 2, False), (1, "user", 2, False), (2, "user", 0, False)]


def test_backfilled_results_count_once(spark, tmp_path):
    # Accounts and attempts are made up for the test.
    accounts = spark.createDataFrame([("user", "ann", "pw")], "target string, username string, password string")
    made = [(i, START, START + timedelta(days=d), "user", "ann", "pw") for i, d in ((1, 0), (2, 3), (3, 3))]
    log = spark.createDataFrame([*made, made[1]], ATTEMPT)

    def stream(wave, rows):
        spark.createDataFrame(rows, ATTEMPT).coalesce(1).write.parquet(f"{tmp_path}/in/wave={wave}")
        start_login_match(spark, f"{tmp_path}/in/*", log.schema, accounts, f"{tmp_path}/out", f"{tmp_path}/progress").awaitTermination()

    stream(0, made[:1])
    runs = [backfill_login_results(log, accounts, f"{tmp_path}/out").first() for _ in range(2)]
    assert [tuple(r) for r in runs] == [(START.date(), "user", 1, 1, 3, 3, 2, 0), (START.date(), "user", 3, 3, 3, 3, 0, 0)]
    # The late attempts reach the stream after all.
    stream(1, made[1:])
    assert sorted(r["attempt_id"] for r in read_login_results(spark, f"{tmp_path}/out").collect()) == [1, 2, 3]


def test_an_older_request_does_not_undo_a_newer_one(spark):
    accounts = spark.createDataFrame([("user", "ann", "first")], "target string, username string, password string")
    made = [(i, START, START, "user", "set_password", "ann", "first", None, new, new) for i, new in ((9, "newer"), (5, "older"), (9, "newer"))]
    requests = spark.createDataFrame(made, REQUEST)
    assert [tuple(r) for r in published_accounts(accounts, requests).collect()] == [("user", "ann", "newer")]


def test_rows_with_null_keys_are_spread(spark):
    left = spark.range(2000).select(F.when(F.col("id") < 10, F.col("id")).alias("k"), "id")
    right = spark.range(5).select(F.col("id").alias("k"), F.lit(1).alias("w"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_join(left.hint("merge"), right, ["k"], "left")
        sizes = joined.groupBy(F.spark_partition_id()).count().collect()
        assert joined.count() == 2000 and joined.where("w = 1").count() == 5
        assert max(r["count"] for r in sizes) < 600
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_unsafe_defaults_are_refused(spark):
    with pytest.raises(ValueError, match="partition_column"):
        read_jdbc(spark, "jdbc:none", "users")

    class Cluster:
        class sparkContext:  # a session on a cluster without a shared folder
            master = "yarn"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda key, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(Cluster)

"""Login checks and hourly login counts over a stream of attempts.

An attempt may be delivered twice or days late, and each must count once.  Each
micro-batch is reduced to one row per attempt and compared with the results
already stored for the same days of arrival: repeated deliveries are identical,
so they share that day, and only those days are read.  Nothing expires, so no
attempt is too late.

Results are stored by micro-batch and day.  A replayed micro-batch leaves its own
earlier output out of the comparison and replaces it, so a restart neither
loses nor repeats an attempt.

A batch run over the attempts of some days finds what the stream missed there and
adds it (:func:`backfill_login_results`), where the stream sees it as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from formsight.operators.joins import join_unique
from formsight.session import ensure_checkpoint_dir, work_dir
from formsight.sources.tables import save_table

# Results added by a backfill are stored as a batch before the stream's first.
BACKFILL_BATCH = -1


def credential_counts_by_target(accounts: DataFrame) -> DataFrame:
    """Stored rows per (target, username, password); NULL never matches."""
    return (
        accounts.where(F.col("username").isNotNull() & F.col("password").isNotNull())
        .groupBy("target", "username", "password")
        .agg(F.count(F.lit(1)).alias("match_count"))
    )


def stored_credentials(accounts: DataFrame) -> DataFrame:
    """Credential counts computed once and checkpointed, so micro-batches join stored rows.

    Without this, every micro-batch would re-read and re-aggregate the
    account tables.  Counts made here before are returned as they are, so a
    stream and a backfill over the same accounts can share them.
    """
    if "match_count" in accounts.columns:
        return accounts
    ensure_checkpoint_dir(accounts.sparkSession)
    return credential_counts_by_target(accounts).checkpoint()


def check_new_attempts(batch: DataFrame, stored: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """One row per attempt of ``batch`` that is not in ``earlier``, with ``match_count`` and ``accepted``.

    ``stored`` holds one row per (target, username, password) with its
    ``match_count`` (see :func:`stored_credentials`).  Credentials are checked
    first: repeated and known attempts are then found among rows without names
    and passwords, and hot keys are looked up in ``batch`` as it was delivered.
    """
    match = F.coalesce(F.col("match_count"), F.lit(0)).cast("bigint")
    checked = join_unique(batch, stored, ["target", "username", "password"], "left").select(
        "attempt_id", "attempted_at", "target", match.alias("match_count"), (match == 1).alias("accepted"),
        F.to_date("received_at").alias("day"),
    )
    once = checked.dropDuplicates(["attempt_id"])
    if earlier is None:
        return once
    return once.join(earlier.select("attempt_id", "day"), ["attempt_id", "day"], "left_anti").select(*once.columns)


def start_login_match(
    spark: SparkSession,
    source: str,
    schema: StructType,
    accounts: DataFrame,
    out_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Check arriving attempts against ``accounts`` (columns target, username, password).

    ``accounts`` may also be their counts from :func:`stored_credentials`.
    :func:`read_login_results` and :func:`read_hourly_counts` read what is
    stored at ``out_path``.
    """
    stored = stored_credentials(accounts)
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))

    def store(batch: DataFrame, batch_id: int) -> None:
        session, earlier = batch.sparkSession, None
        if batch_id:
            days = [r["day"] for r in batch.select(F.to_date("received_at").alias("day")).distinct().collect()]
            earlier = _results(session, out_path).where((F.col("batch") < batch_id) & F.col("day").isin(days))
        checked = check_new_attempts(batch, stored, earlier)
        _by_day(checked).write.mode("overwrite").partitionBy("day").parquet(f"{out_path}/batch={batch_id}")

    return (
        reader.load(source).writeStream.foreachBatch(store)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def _by_day(results: DataFrame) -> DataFrame:
    """Results gathered by day before they are stored.

    Otherwise every task writes a small file for every day.  A day too large
    for one task is split among several.
    """
    return results.hint("rebalance", "day")


def _results(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.schema(
        "attempt_id long, attempted_at timestamp, target string, match_count long, accepted boolean, batch long, day date"
    ).parquet(out_path)


def read_login_results(spark: SparkSession, out_path: str) -> DataFrame:
    """``attempt_id, target, match_count, accepted``, one row per attempt."""
    return _results(spark, out_path).select("attempt_id", "target", "match_count", "accepted")


def read_hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Attempts and acceptances per UTC hour of ``attempted_at`` and target, late arrivals in their own hour."""
    return _results(spark, out_path).groupBy(F.window("attempted_at", "1 hour").start.alias("window_start"), "target").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if("accepted").alias("accepted")
    )


def backfill_login_results(attempts: DataFrame, accounts: DataFrame, out_path: str) -> DataFrame:
    """Check ``attempts`` again as one batch, compare with the results at ``out_path``, and add those missing there.

    Give all attempts of the days to check, whenever they arrived.  Returns one
    row per UTC day of ``attempted_at`` and target: results ``stored`` before
    and ``stored_accepted`` among them, the same ``recomputed``, those that were
    ``missing``, and those ``differing`` in their match count, which happens
    if the accounts have changed since.  Stored results are never altered, and
    a second run adds nothing.  The stream must not be running meanwhile.
    ``accounts`` are given as to :func:`start_login_match`.
    """
    spark = attempts.sparkSession
    again = check_new_attempts(attempts, stored_credentials(accounts), None)
    before = _results(spark, out_path).select("attempt_id", F.col("match_count").alias("stored_count"))
    # Stored, because the results they are compared with are about to grow.
    compared = save_table(again.join(before, "attempt_id", "left"), work_dir(spark, "login-backfill"))
    missing = F.col("stored_count").isNull()
    added = _by_day(compared.where(missing).drop("stored_count"))
    added.write.mode("append").partitionBy("day").parquet(f"{out_path}/batch={BACKFILL_BATCH}")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("attempted_at") / 86_400).cast("int"))
    return compared.groupBy(day.alias("day"), "target").agg(
        F.count("stored_count").alias("stored"), F.count_if(F.col("stored_count") == 1).alias("stored_accepted"),
        F.count(F.lit(1)).alias("recomputed"), F.count_if("accepted").alias("recomputed_accepted"),
        F.count_if(missing).alias("missing"), F.count_if(F.col("stored_count") != F.col("match_count")).alias("differing"),
    )

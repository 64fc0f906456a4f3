"""Merge arriving account requests into the account tables.

Requests may arrive days late, and an older one must not undo a newer one.  So
the stream only stores requests as they arrive, and the account tables are
published from all of them: the starting tables with every request applied in
the order in which it was made.  The result does not depend on the order of
arrival or on how files fall into micro-batches, and publishing can run as often
as needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from formsight.operators.accounts import requests_once
from formsight.plans.accounts import replay_requests_of


def start_request_log(
    spark: SparkSession,
    source: str,
    schema: StructType,
    log_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append every arriving request to the Parquet table at ``log_path``, exactly once per delivery."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return (
        reader.load(source).writeStream.format("parquet").option("path", log_path)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def published_accounts(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """``target, username, password`` after all ``requests``, each applied once and in request order.

    ``accounts`` holds the starting tables, told apart by ``target``.
    """
    once = requests_once(requests)
    parts = [
        replay_requests_of(accounts.where(F.col("target") == target), once.where(F.col("target") == target))
        .select(F.lit(target).alias("target"), "username", "password")
        for target in ("user", "admin")
    ]
    return parts[0].unionByName(parts[1])

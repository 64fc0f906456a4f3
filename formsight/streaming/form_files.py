"""Ingest stats deliveries as they arrive as files.

Each new file in the landing folder is read once, conformed (strict integer
totals, text as delivered) and appended to the flat table.  Progress lives in
the checkpoint folder and the Parquet file sink commits each micro-batch in
its own log, so a stopped and restarted job neither skips nor repeats a file,
and readers of the table only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from formsight.sources.csv_files import DELIVERED_CSV
from formsight.sources.tables import conform_forms


def start_form_ingest(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    table_path: str,
    checkpoint: str,
    source_format: str = "parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending conformed rows of every new delivery file under ``landing``.

    ``landing`` may be a glob such as ``/deliveries/*`` so that each delivery
    can be its own folder.  With ``available_now`` the query processes what
    has arrived and stops; otherwise it keeps polling.
    """
    reader = spark.readStream.schema(schema).format(source_format)
    if source_format == "csv":
        reader = reader.option("header", "true").options(**DELIVERED_CSV)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    conformed = conform_forms(reader.load(landing))
    writer = (
        conformed.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows committed so far by the ingest stream."""
    return spark.read.parquet(table_path)

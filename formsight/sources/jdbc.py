"""Relational databases over JDBC: parallel range reads and batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    predicates: list[str] | None = None,
) -> DataFrame:
    """Read a database table with several parallel queries.

    Either split a numeric ``partition_column`` into ``num_partitions`` ranges
    between the bounds (rows outside them still land in the first or last
    range), or pass ``predicates``: one WHERE clause per parallel read, which
    together must cover every row exactly once.
    """
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    raise ValueError("name a partition_column with its bounds, or predicates: one connection cannot read a large table")


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    mode: str = "append",
    max_connections: int | None = None,
    column_types: str | None = None,
) -> None:
    """Append ``df`` to a database table in batches, one connection per task.

    ``max_connections`` caps the writing tasks so the database is not flooded;
    ``column_types`` sets column types when Spark creates the table (for
    example ``VARCHAR`` columns, which databases can compare and index).
    """
    out = df.coalesce(max_connections) if max_connections else df
    writer = out.write.mode(mode).option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=dict(properties or {}))

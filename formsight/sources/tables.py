"""Delivered Parquet tables and the conformed stats schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.values import FLAT_COLUMNS, INT_COLUMNS, as_int


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def conform_forms(raw: DataFrame) -> DataFrame:
    """Bind a stats delivery to the flat schema by position and type it.

    Header names are ignored: the i-th delivered column becomes the i-th flat
    column.  Text columns are kept exactly as delivered (no trimming).  The
    total and the six stats become 32-bit integers by :func:`as_int`, so an
    unreadable total is NULL rather than an error.  Repeated rows are kept.
    """
    if len(raw.columns) != len(FLAT_COLUMNS):
        raise ValueError(
            f"a stats delivery has {len(FLAT_COLUMNS)} columns, got {len(raw.columns)}"
        )
    positional = raw.toDF(*FLAT_COLUMNS)
    types = dict(positional.dtypes)
    out = []
    for name in FLAT_COLUMNS:
        col = F.col(name)
        if name in INT_COLUMNS:
            out.append(as_int(col, types[name]).alias(name))
        elif types[name] == "string":
            out.append(col)
        else:
            out.append(col.cast("string").alias(name))
    return positional.select(*out)


def read_forms(spark: SparkSession, tables_dir: str, name: str = "species_forms") -> DataFrame:
    """Read a stats delivery table and conform it."""
    return conform_forms(read_table(spark, tables_dir, name))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back.

    The write refuses an existing folder, so an earlier table is never
    replaced by accident.  Reading the files back also cuts the lineage: later
    jobs start from the stored table, not from the plan that built it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)

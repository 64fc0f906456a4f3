"""Rows that no other row outclasses: at least as high in every column, and higher in one.

A vector can only be outclassed by one with a larger sum.  So the vectors with
the largest sums are settled first, among themselves, and whatever they
outclass goes.  Few vectors are left after the first block, and each further
block is settled in the same way.  Every task filters its own rows against one
bounded block; the candidates never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formsight.operators.ranking import running_total
from formsight.session import work_dir

# Vectors settled at once.
BLOCK_ROWS = 10_000


def not_outclassed(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
    """Positions of the ``rows`` that no row of ``by`` outclasses."""
    alive = np.arange(len(rows))
    for strong in by:
        if not len(alive):
            break
        left = rows[alive]
        alive = alive[(left > strong).any(axis=1) | (left == strong).all(axis=1)]
    return alive


def _settled(block: np.ndarray) -> np.ndarray:
    """The rows of a block that none of it outclasses; larger sums come first."""
    done = 0
    while done < len(block):
        later = block[done + 1 :]
        block = np.vstack([block[: done + 1], later[not_outclassed(later, block[done : done + 1])]])
        done += 1
    return block


def unbeaten_vectors(df: DataFrame, columns: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The distinct ``columns`` of the rows that no row of ``df`` outclasses; rows with a NULL there are left out.

    ``columns`` are integers.  Equal vectors do not outclass each other.
    """
    spark, columns = df.sparkSession, list(columns)
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    weakness = reduce(lambda a, b: a - b, [F.col(c).cast("long") for c in columns], F.lit(0))
    left = df.where(whole).select(*columns).distinct().withColumn("_weakness", weakness)
    schema, folder, blocks = df.select(*columns).schema, work_dir(spark, "unbeaten"), 0
    while True:
        numbered = running_total(left, ["_weakness", *columns])
        first = numbered.where(F.col("position") <= block_rows).orderBy("position").select(*columns).collect()
        strong = _settled(np.array(first, dtype=np.int64).reshape(-1, len(columns)))
        spark.createDataFrame(strong.tolist(), schema).write.parquet(f"{folder}/block={blocks}")
        blocks += 1
        if len(first) < block_rows:
            return spark.read.schema(schema).parquet(folder).select(*columns)

        def surviving(batches: Iterator[pa.RecordBatch], strong: np.ndarray = strong) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = np.column_stack([batch.column(c).to_numpy() for c in columns])
                yield batch.take(pa.array(not_outclassed(rows, strong)))

        rest = numbered.where(F.col("position") > block_rows).drop("position")
        left = rest.mapInArrow(surviving, rest.schema)

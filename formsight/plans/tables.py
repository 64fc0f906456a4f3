"""Stats tables in the catalog: the flat table and the laid-out table.

The flat table holds the conformed rows in delivery order of columns.  The
laid-out table holds the same rows partitioned by ``total`` (a NULL total gets
its own partition) and bucketed into 10 buckets by ``name``, so

* a filter on ``total`` reads only the matching partition folders, and
* grouping or joining by ``name`` needs no shuffle (the buckets already
  co-locate each name), and an equality filter on ``name`` reads 1 bucket.

Both are Parquet catalog tables at explicit locations below the session's
checkpoint folder.  Inserts bind by position, so every insert first selects
the target table's own column order (partition column last).

Before a laid-out write the rows are range-partitioned by ``(total, name)``:
each task then holds a contiguous slice of totals, which keeps the number of
files close to partitions x buckets, and a very common total is still split
across several tasks by name.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.functions.values import FLAT_COLUMNS, LAYOUT_COLUMNS
from formsight.session import unique_name, work_dir
from formsight.sources.tables import read_forms, save_table

FLAT_DDL = (
    "name STRING, variation STRING, type1 STRING, type2 STRING, total INT, hp INT, attack INT, "
    "defense INT, specialatk INT, specialdef INT, speed INT"
)
LAYOUT_DDL = (
    "name STRING, variation STRING, hp INT, attack INT, defense INT, specialatk INT, "
    "specialdef INT, speed INT, type1 STRING, type2 STRING, total INT"
)
BUCKETS = 10


@contextmanager
def partition_overwrite_mode(spark: SparkSession, mode: str):
    """Set how an overwriting insert treats partitions, restoring the old mode after.

    ``static`` replaces the whole table; ``dynamic`` replaces only the
    partitions that receive rows.  The session setting is used because a
    writer option is not honoured by ``insertInto``.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def create_flat_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the flat Parquet table unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({FLAT_DDL}) USING parquet LOCATION '{location}'")


def create_layout_table(spark: SparkSession, table: str, location: str, buckets: int = BUCKETS) -> None:
    """Create the laid-out table (partitioned by total, bucketed by name) unless it exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({LAYOUT_DDL}) USING parquet "
        f"PARTITIONED BY (total) CLUSTERED BY (name) INTO {buckets} BUCKETS LOCATION '{location}'"
    )


def _in_table_order(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return df.select(*spark.table(table).columns)


def overwrite_table(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Replace every row of the flat ``table`` with ``rows``."""
    with partition_overwrite_mode(spark, "static"):
        _in_table_order(spark, rows, table).write.insertInto(table, overwrite=True)


def _clustered(rows: DataFrame, tasks: int | None) -> DataFrame:
    """Range-partition by (total, name) into one range per writing task.

    The count is explicit so adaptive execution keeps every writing task: a
    partitioned and bucketed write produces many files, and merging the
    writers into a few tasks would serialise their creation.  Choose ``tasks`` by
    the size of the table, some 256 MB each; the default is the session's
    shuffle parallelism.
    """
    return rows.repartitionByRange(tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "total", "name")


def overwrite_layout(spark: SparkSession, rows: DataFrame, table: str, tasks: int | None = None) -> None:
    """Replace every partition of the laid-out ``table`` with ``rows``."""
    with partition_overwrite_mode(spark, "static"):
        _in_table_order(spark, _clustered(rows, tasks), table).write.insertInto(table, overwrite=True)


def overwrite_partitions(spark: SparkSession, rows: DataFrame, table: str, tasks: int | None = None) -> None:
    """Replace only the partitions of ``table`` that ``rows`` has totals for.

    Partitions whose total does not occur in ``rows`` stay as they are.
    """
    with partition_overwrite_mode(spark, "dynamic"):
        _in_table_order(spark, _clustered(rows, tasks), table).write.insertInto(table, overwrite=True)


def write_layout(rows: DataFrame, table: str, location: str, buckets: int = BUCKETS, tasks: int | None = None) -> None:
    """Store conformed rows as a new catalog table partitioned by total and bucketed by name."""
    (
        _clustered(rows, tasks).select(*LAYOUT_COLUMNS).write.format("parquet")
        .partitionBy("total")
        .bucketBy(buckets, "name")
        .option("path", location)
        .saveAsTable(table)
    )


def read_flat_order(spark: SparkSession, table: str) -> DataFrame:
    """A stats table read back in the flat column order."""
    return spark.table(table).select(*FLAT_COLUMNS)


def ingest(spark: SparkSession, conformed: DataFrame, flat_table: str, layout_table: str,
           root: str, tasks: int | None = None) -> DataFrame:
    """Load conformed rows into the flat table, then the laid-out table from it.

    Both tables are created when missing and fully replaced otherwise, so a
    rerun on the same input gives the same tables.  The laid-out table is
    filled from the stored flat table, so the two hold the same rows.
    Returns the laid-out table in flat column order.
    """
    create_flat_table(spark, flat_table, f"{root}/flat")
    create_layout_table(spark, layout_table, f"{root}/layout")
    overwrite_table(spark, conformed, flat_table)
    overwrite_layout(spark, spark.table(flat_table), layout_table, tasks)
    return read_flat_order(spark, layout_table)


def _fresh_tables(spark: SparkSession, label: str) -> tuple[str, str, str]:
    return unique_name(f"{label}_flat"), unique_name(f"{label}_layout"), work_dir(spark, label)


def ingest_forms(spark: SparkSession, tables_dir: str, tasks: int | None = None) -> DataFrame:
    """Load the delivered stats rows into typed flat and laid-out tables; return the laid-out one.

    ``tasks`` write the laid-out table, each some neighbouring totals.
    """
    flat, layout, root = _fresh_tables(spark, "forms")
    return ingest(spark, read_forms(spark, tables_dir), flat, layout, root, tasks)


CONFORMED_FORMS_SQL = """
SELECT name, variation, type1, type2,
       CASE WHEN regexp_full_match(trim(total), '[+-]?[0-9]+')
            THEN try_cast(trim(total) AS INTEGER) END AS total,
       hp, attack, defense, specialatk, specialdef, speed
FROM species_forms
"""

# The conformed rows of the later delivery, in SQL.
CONFORMED_RELOAD_SQL = CONFORMED_FORMS_SQL.replace("FROM species_forms", "FROM form_reload")


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the later delivery into the flat table, then replace it with the main delivery."""
    flat, _, root = _fresh_tables(spark, "overwrite")
    create_flat_table(spark, flat, f"{root}/flat")
    overwrite_table(spark, read_forms(spark, tables_dir, "form_reload"), flat)
    overwrite_table(spark, read_forms(spark, tables_dir), flat)
    return read_flat_order(spark, flat)


def partitioned_bucketed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the conformed rows partitioned by total with 10 buckets on name; read them back."""
    _, layout, root = _fresh_tables(spark, "layout")
    write_layout(read_forms(spark, tables_dir), layout, f"{root}/layout")
    return read_flat_order(spark, layout)


def dynamic_partition_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lay out the main delivery, then apply the later one to the totals it contains only."""
    _, layout, root = _fresh_tables(spark, "reload")
    create_layout_table(spark, layout, f"{root}/layout")
    overwrite_layout(spark, read_forms(spark, tables_dir), layout)
    overwrite_partitions(spark, read_forms(spark, tables_dir, "form_reload"), layout)
    return read_flat_order(spark, layout)


DYNAMIC_PARTITION_OVERWRITE_SQL = f"""
WITH old AS ({CONFORMED_FORMS_SQL}), new AS ({CONFORMED_RELOAD_SQL})
SELECT * FROM old
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.total IS NOT DISTINCT FROM old.total)
UNION ALL
SELECT * FROM new
"""


def merge_delivery(forms: DataFrame, delivery: DataFrame) -> DataFrame:
    """``forms`` with every form that ``delivery`` holds replaced by its rows there, and new forms added.

    A form is a name and a variation, NULL equal to NULL.  Repeated rows are kept.
    """
    revised = delivery.select(F.col("name").alias("_name"), F.col("variation").alias("_variation")).distinct()
    same = F.col("name").eqNullSafe(F.col("_name")) & F.col("variation").eqNullSafe(F.col("_variation"))
    return forms.join(revised, same, "left_anti").unionByName(delivery)


def merge_form_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the stats table up to date with the later delivery and store it."""
    merged = merge_delivery(read_forms(spark, tables_dir), read_forms(spark, tables_dir, "form_reload"))
    return save_table(merged, work_dir(spark, "merged"))


MERGE_FORM_DELIVERY_SQL = f"""
WITH old AS ({CONFORMED_FORMS_SQL}), new AS ({CONFORMED_RELOAD_SQL})
SELECT * FROM old
WHERE NOT EXISTS (SELECT 1 FROM new WHERE new.name IS NOT DISTINCT FROM old.name
                                      AND new.variation IS NOT DISTINCT FROM old.variation)
UNION ALL
SELECT * FROM new
"""


def compare_tables(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compare two tables as multisets of rows (NULL equal to NULL), in one shuffle.

    Returns one row: ``flat_rows, layout_rows`` and ``only_in_flat,
    only_in_layout``, the copies each holds beyond the other.
    """
    cols = list(left.columns)
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return per_row.agg(
        F.sum("_l").cast("bigint").alias("flat_rows"),
        F.sum("_r").cast("bigint").alias("layout_rows"),
        F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))).cast("bigint").alias("only_in_flat"),
        F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))).cast("bigint").alias("only_in_layout"),
    ).select(
        F.coalesce("flat_rows", F.lit(0)).alias("flat_rows"),
        F.coalesce("layout_rows", F.lit(0)).alias("layout_rows"),
        F.coalesce("only_in_flat", F.lit(0)).alias("only_in_flat"),
        F.coalesce("only_in_layout", F.lit(0)).alias("only_in_layout"),
    )


def verify_layout_matches_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest, then compare the flat and laid-out tables row for row."""
    flat, layout, root = _fresh_tables(spark, "verify")
    ingest(spark, read_forms(spark, tables_dir), flat, layout, root)
    return compare_tables(read_flat_order(spark, flat), read_flat_order(spark, layout))


VERIFY_LAYOUT_MATCHES_FLAT_SQL = """
SELECT count(*) AS flat_rows, count(*) AS layout_rows, 0::BIGINT AS only_in_flat,
       0::BIGINT AS only_in_layout
FROM species_forms
"""


def temp_view_sql(spark: SparkSession, tables_dir: str, view: str = "conformed_forms") -> DataFrame:
    """Register the conformed rows as a session view and select them with SQL."""
    read_forms(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {view}")


def preview_limit(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    """Any ``n`` conformed rows, for a quick look (no ordering, so no sort)."""
    return read_forms(spark, tables_dir).limit(n)


def forms_in_total_range(spark: SparkSession, table: str, low: int = 500, high: int = 600) -> DataFrame:
    """Rows of the laid-out ``table`` with ``low <= total <= high``; only those partitions are read."""
    return spark.table(table).where(F.col("total").between(low, high)).select(*FLAT_COLUMNS)


FORMS_IN_TOTAL_RANGE_SQL = f"SELECT * FROM ({CONFORMED_FORMS_SQL}) WHERE total BETWEEN 500 AND 600"

"""CSV exports of the standard rankings and counts.

An export is a headerless CSV folder.  The sorted result is range-partitioned
by the sort, so part files in name order, read line by line, give the rows in
ranking order, and every part is written by its own task.  A folder that
already exists is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.plans import stats
from formsight.session import work_dir
from formsight.sources.csv_files import export_csv, read_csv_in_order
from formsight.sources.tables import read_forms

RANKING_SCHEMA = "name string, total int"


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the full highest-first base ranking as headerless CSV and read it back in file order."""
    folder = work_dir(spark, "highest_base_total_csv")
    export_csv(stats.highest_base_total(spark, tables_dir), folder)
    return read_csv_in_order(spark, folder, RANKING_SCHEMA)


def export_standard_queries(forms: DataFrame, root: str) -> DataFrame:
    """Write each of the six standard results to ``<root>/<query name>``.

    Returns ``query_name, row_count``, counted from the written folders, so
    the counts describe what is on disk.
    """
    spark = forms.sparkSession
    counts = []
    for choice, name in stats.STANDARD_QUERY_NAMES.items():
        result = stats.run_standard_query(forms, choice)
        folder = f"{root}/{name}"
        export_csv(result, folder)
        written = spark.read.option("header", "false").option("multiLine", "true").schema(result.schema).csv(folder)
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("query_name"), "row_count"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def export_query_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the six standard rankings and counts and export each as CSV."""
    return export_standard_queries(read_forms(spark, tables_dir), work_dir(spark, "standard_exports"))


EXPORT_QUERY_RESULTS_SQL = f"""
WITH {stats.CONFORMED_FORMS_SQL}
SELECT 'highest_base_total' AS query_name, count(*) AS row_count FROM forms WHERE variation IS NULL
UNION ALL SELECT 'lowest_base_total', count(*) FROM forms WHERE variation IS NULL
UNION ALL SELECT 'variation_counts', count(DISTINCT variation) FROM forms
UNION ALL SELECT 'most_variations', count(*) FROM (
  SELECT DISTINCT name FROM forms WHERE variation IS NOT NULL)
UNION ALL SELECT 'primary_type_counts', count(*) FROM (SELECT DISTINCT type1 FROM forms)
UNION ALL SELECT 'secondary_type_counts', count(DISTINCT type2) FROM forms
"""

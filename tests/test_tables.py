"""Catalog tables, partition overwrites and CSV exports."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from formsight.plans import exports, stats, tables
from tests.oracle import assert_same

CASES = [
    (tables.ingest_forms, tables.CONFORMED_FORMS_SQL),
    (tables.table_overwrite, tables.CONFORMED_FORMS_SQL),
    (tables.partitioned_bucketed_table, tables.CONFORMED_FORMS_SQL),
    (tables.temp_view_sql, tables.CONFORMED_FORMS_SQL),
    (tables.dynamic_partition_overwrite, tables.DYNAMIC_PARTITION_OVERWRITE_SQL),
    (tables.merge_form_delivery, tables.MERGE_FORM_DELIVERY_SQL),
    (tables.verify_layout_matches_flat, tables.VERIFY_LAYOUT_MATCHES_FLAT_SQL),
    (exports.export_query_results, exports.EXPORT_QUERY_RESULTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql)


def test_csv_export_keeps_ranking_order(spark, odd_dir):
    got = [tuple(r) for r in exports.csv_export(spark, odd_dir).collect()]
    want = [tuple(r) for r in stats.highest_base_total(spark, odd_dir).collect()]
    assert got == want


def test_layout_is_written_by_the_given_number_of_tasks(spark, odd_dir, tmp_path):
    tables.write_layout(stats.read_forms(spark, odd_dir), "t_tasks", str(tmp_path / "t"), tasks=3)
    files = {os.path.basename(f) for f in spark.table("t_tasks").inputFiles()}
    assert {f.split("-")[1] for f in files} == {"00000", "00001", "00002"}


def test_ingest_is_repeatable_and_prunes(spark, odd_dir, tmp_path):
    forms = stats.read_forms(spark, odd_dir)
    root = str(tmp_path / "ingest")
    first = Counter(map(tuple, tables.ingest(spark, forms, "t_flat", "t_layout", root).collect()))
    second = Counter(map(tuple, tables.ingest(spark, forms, "t_flat", "t_layout", root).collect()))
    assert first == second == Counter(map(tuple, forms.collect()))
    plan = tables.forms_in_total_range(spark, "t_layout", 500, 600)._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PartitionFilters: [isnotnull(total" in text
    grouped = spark.table("t_layout").groupBy("name").count()._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in grouped
    assert os.path.isdir(os.path.join(root, "layout", "total=__HIVE_DEFAULT_PARTITION__"))


def test_preview_rows_come_from_the_table(spark, odd_dir):
    conformed = Counter(map(tuple, stats.read_forms(spark, odd_dir).collect()))
    shown = Counter(map(tuple, tables.preview_limit(spark, odd_dir).collect()))
    assert sum(shown.values()) == min(15, sum(conformed.values()))
    assert all(conformed[row] >= n for row, n in shown.items())

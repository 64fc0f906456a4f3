"""Rankings and counts over the stats delivery, checked against DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from formsight.plans import stats
from tests.oracle import assert_same

# (job, SQL stating the expected rows, whether the row order is part of the answer)
CASES = [
    (stats.highest_base_total, stats.HIGHEST_BASE_TOTAL_SQL, True),
    (stats.lowest_base_total, stats.LOWEST_BASE_TOTAL_SQL, True),
    (stats.top_k_base, stats.TOP_K_BASE_SQL, True),
    (stats.bottom_k_base, stats.BOTTOM_K_BASE_SQL, True),
    (stats.variation_counts, stats.VARIATION_COUNTS_SQL, True),
    (stats.most_variations, stats.MOST_VARIATIONS_SQL, True),
    (stats.primary_type_counts, stats.PRIMARY_TYPE_COUNTS_SQL, True),
    (stats.secondary_type_counts, stats.SECONDARY_TYPE_COUNTS_SQL, True),
    (stats.type_pair_counts, stats.TYPE_PAIR_COUNTS_SQL, True),
    (stats.rows_per_total_partition, stats.ROWS_PER_TOTAL_PARTITION_SQL, True),
    (stats.entity_form_summary, stats.ENTITY_FORM_SUMMARY_SQL, False),
    (stats.entities_without_base, stats.ENTITIES_WITHOUT_BASE_SQL, False),
    (stats.variant_gain_over_base, stats.VARIANT_GAIN_OVER_BASE_SQL, False),
    (stats.top_base_per_primary_type, stats.TOP_BASE_PER_PRIMARY_TYPE_SQL, False),
    (stats.forms_by_type, stats.FORMS_BY_TYPE_SQL, False),
    (stats.forms_by_name, stats.FORMS_BY_NAME_SQL, False),
    (stats.form_parse_failures, stats.FORM_PARSE_FAILURES_SQL, False),
    (stats.duplicate_form_rows, stats.DUPLICATE_FORM_ROWS_SQL, False),
    (stats.highest_variant_total, stats.HIGHEST_VARIANT_TOTAL_SQL, True),
    (stats.lowest_variant_total, stats.LOWEST_VARIANT_TOTAL_SQL, True),
    (stats.rank_base_by_stat, stats.RANK_BASE_BY_STAT_SQL, True),
    (stats.elite_base_forms, stats.ELITE_BASE_FORMS_SQL, True),
    (stats.top_variant_per_entity, stats.TOP_VARIANT_PER_ENTITY_SQL, False),
    (stats.type_total_summary, stats.TYPE_TOTAL_SUMMARY_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, folder, job, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), tables_dir, sql, ordered=ordered)


def test_ranking_laws(spark, odd_dir):
    forms = stats.read_forms(spark, odd_dir)
    high = stats.highest_base_total(spark, odd_dir)
    low = stats.lowest_base_total(spark, odd_dir)
    variants = forms.where(F.col("variation").isNotNull()).count()
    assert high.count() + variants == forms.count()
    assert sorted(map(tuple, high.collect()), key=repr) == sorted(map(tuple, low.collect()), key=repr)
    summed = stats.variation_counts(spark, odd_dir).agg(F.sum("variation_count")).first()[0]
    assert summed == variants
    assert stats.most_variations(spark, odd_dir).agg(F.sum("variation_count")).first()[0] == variants


def test_menu_dispatch_runs_each_query(spark, odd_dir):
    for choice, name in stats.STANDARD_QUERY_NAMES.items():
        got = stats.query_menu_dispatch(spark, odd_dir, choice).collect()
        want = getattr(stats, name)(spark, odd_dir).collect()
        assert got == want
    with pytest.raises(ValueError):
        stats.query_menu_dispatch(spark, odd_dir, 7)

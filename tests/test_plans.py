"""Physical plan properties the jobs rely on for scale."""

from __future__ import annotations

import pytest

from formsight.plans import accounts, stats


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_text(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_ranking_pushes_filter_and_prunes_columns(spark, tiny_dir):
    text = plan_text(stats.highest_base_total(spark, tiny_dir))
    assert "PushedFilters: [IsNull(variation)]" in text
    assert "ReadSchema: struct<name:string,variation:string,total:string>" in text


def test_selection_pushes_equality(spark, tiny_dir):
    text = plan_text(stats.forms_by_name(spark, tiny_dir))
    assert "EqualTo(name,Kazumi)" in text
    text = plan_text(stats.forms_by_type(spark, tiny_dir))
    assert "Or(EqualTo(type1,Volt),EqualTo(type2,Volt))" in text


def test_counts_aggregate_before_the_shuffle(spark, tiny_dir):
    text = plan_text(stats.variation_counts(spark, tiny_dir))
    assert "partial_count" in text


def test_top_per_group_limits_before_the_shuffle(spark, tiny_dir):
    text = plan_text(stats.top_base_per_primary_type(spark, tiny_dir))
    assert text.count("WindowGroupLimit") >= 2


def test_top_k_is_one_ordered_take(spark, tiny_dir):
    text = plan_text(stats.top_k_base(spark, tiny_dir))
    assert "TakeOrderedAndProject" in text


@pytest.mark.parametrize("job", [
    stats.highest_base_total, stats.entity_form_summary, stats.variant_gain_over_base,
    stats.top_base_per_primary_type, accounts.validate_requests, accounts.request_outcomes,
    accounts.ambiguous_credentials,
])
def test_no_python_in_the_plan(spark, tiny_dir, job):
    text = plan_text(job(spark, tiny_dir)) + optimized_text(job(spark, tiny_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in text

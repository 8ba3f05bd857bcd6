"""Test physical plan properties that affect performance on a cluster."""

import re

from creditloom.models.store import load_model
from creditloom.operators import customers, explanations, profiles, scoring
from creditloom.plans import exploration
from creditloom.plans.inputs import customer_features
from creditloom.sources.requests import valid_records
from creditloom.sources.schemas import PROFILE_REQUESTS, SCORE_REQUESTS
from creditloom.sources.tables import read_table, read_transactions
from tests.support import physical_plan


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_activity_summary_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, small_data, capsys
):
    plan = physical_plan(
        customers.summarize_activity(read_transactions(spark, small_data)), capsys
    )
    assert (
        "ReadSchema: struct<customer_id:string,amount:double,start_time:string>" in plan
    )
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "HashAggregate"),
    ) == (1, 2)
    assert plan.count("RLIKE") == 1


def test_profile_assessment_pushes_down_filters_and_avoids_shuffle(
    spark, small_data, capsys
):
    forms_df = read_table(spark, small_data, PROFILE_REQUESTS)
    plan = physical_plan(
        profiles.assess(forms_df, load_model(spark, small_data, "forest")), capsys
    )
    assert "LessThanOrEqual(recency,365.0)" in plan
    assert count_plan_nodes(plan, "Exchange") == 0


def test_filters_do_not_duplicate_parsing_or_scoring(spark, small_data, capsys):
    valid_df = valid_records(read_table(spark, small_data, SCORE_REQUESTS))
    scored_df = scoring.predict_records(
        valid_df, load_model(spark, small_data, "forest")
    )
    plan = physical_plan(scored_df.filter("is_high_risk"), capsys)
    assert plan.count("from_json") == count_plan_nodes(plan, "ArrowEvalPython") == 1
    assert (
        count_plan_nodes(plan, "Exchange")
        == count_plan_nodes(plan, "BatchEvalPython")
        == 0
    )


def test_logistic_models_score_in_the_jvm(spark, small_data, capsys):
    model = load_model(spark, small_data, "logistic")
    plan = physical_plan(
        scoring.with_credit_decisions(customer_features(spark, small_data), model),
        capsys,
    )
    assert "EvalPython" not in plan


def test_shap_waterfall_avoids_shuffle(spark, small_data, capsys):
    model = load_model(spark, small_data, "forest")
    shap_df = explanations.explain(customer_features(spark, small_data), model)
    plan = physical_plan(explanations.waterfall(shap_df, ["customer_id"]), capsys)
    assert (
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "ArrowEvalPython"),
    ) == (0, 1)


def test_top_customers_avoids_full_sort(spark, small_data, capsys):
    plan = physical_plan(exploration.top_customers(spark, small_data), capsys)
    assert (
        count_plan_nodes(plan, "TakeOrderedAndProject"),
        count_plan_nodes(plan, "Sort"),
    ) == (1, 0)

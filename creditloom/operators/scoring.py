"""Convert model features into risk probabilities, risk bands and priced credit decisions.

Scoring and pricing are projections, so they work on both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.execution import with_columns_no_pushdown
from creditloom.functions.credit import (
    DISPLAY_POLICY,
    STANDARD_POLICY,
    CreditPolicy,
    money_text,
    percent_text,
)
from creditloom.functions.expressions import constant, inline_rows
from creditloom.functions.features import MODEL_FEATURES
from creditloom.models.risk_model import RiskModel
from creditloom.operators.customers import with_derived_features

Scorer = RiskModel | Transformer

SCORED, REJECTED = "scored", "rejected"
PREDICTION_COLUMNS = (
    "status",
    "customer_id",
    "risk_probability",
    "is_high_risk",
    "risk_category",
)
OFFER_COLUMNS = ("category", "credit_limit", "interest_rate", "expected_loss")


def with_probability(df: DataFrame, model: Scorer) -> DataFrame:
    """Add the model's ``risk_probability`` to a DataFrame of model features.

    A Spark ML model receives the unscaled features, in default order, as the vector ``features``.
    If it outputs no ``probability`` column, its ``prediction`` is used instead.
    """
    if isinstance(model, RiskModel):
        return with_columns_no_pushdown(df, risk_probability=model.probability(df))
    feature_vector = array_to_vector(F.array(*map(F.zeroifnull, MODEL_FEATURES)))
    predictions = model.transform(df.withColumn("features", feature_vector))
    has_probability = "probability" in predictions.columns
    probability = (
        vector_to_array("probability")[1] if has_probability else F.col("prediction")
    )
    return predictions.select(*df.columns, probability.alias("risk_probability"))


def score_with_models(
    df: DataFrame, models: Sequence[RiskModel], keep: Sequence[str]
) -> DataFrame:
    """Return ``keep``, ``model_name`` and ``score`` per input row and model, in a single pass."""
    score_columns = {
        f"_score_{i}": model.probability(df) for i, model in enumerate(models)
    }
    score_rows = [
        (model.name, F.col(column)) for model, column in zip(models, score_columns)
    ]
    scored_df = df.withColumns(score_columns)
    return scored_df.select(
        *keep, inline_rows(score_rows, "model_name string, score double")
    )


def model_inputs(
    df: DataFrame, models: Sequence[RiskModel], keep: Sequence[str]
) -> DataFrame:
    """Return one row per input row, model and feature, with the raw and scaled values."""
    model_rows = [
        (
            model.name,
            constant(model.feature_names, "array<string>"),
            model.raw_inputs(df),
            model.inputs(df),
        )
        for model in models
    ]
    schema = "model_name string, names array<string>, raw array<double>, scaled array<double>"
    return (
        df.select(*keep, inline_rows(model_rows, schema))
        .select("*", F.posexplode("names").alias("input_no", "feature"))
        .select(
            *keep,
            "model_name",
            "input_no",
            "feature",
            F.get("raw", "input_no").alias("raw_value"),
            F.get("scaled", "input_no").alias("input_value"),
        )
    )


def predict_records(
    records: DataFrame, model: Scorer, policy: CreditPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``PREDICTION_COLUMNS`` to parsed records; invalid records get null predictions."""
    is_valid = F.size("faults") == 0
    probability = F.when(is_valid, F.col("risk_probability"))
    return with_probability(with_derived_features(records), model).withColumns(
        {
            "status": F.when(is_valid, SCORED).otherwise(REJECTED),
            "customer_id": F.when(is_valid, F.col("customer_id")),
            "risk_probability": probability,
            "is_high_risk": policy.is_high_risk(probability),
            "risk_category": policy.band(probability),
        }
    )


def quarantine_body() -> Column:
    """Return ``body`` for unscored records, which are quarantined, and null otherwise."""
    return F.when(F.col("status") != SCORED, F.col("body")).alias("body")


def batch_totals(predictions: DataFrame) -> DataFrame:
    """Count the total, high-risk and rejected records per ``batch_id``."""
    return predictions.groupBy("batch_id").agg(
        F.count_if(F.col("status").isin(SCORED, REJECTED)).alias("total_customers"),
        F.count_if("is_high_risk").alias("high_risk_count"),
        F.count_if(F.col("status") == REJECTED).alias("rejected_count"),
    )


def with_credit_decisions(
    df: DataFrame, model: Scorer, policy: CreditPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``risk_probability``, ``is_high_risk`` and the ``OFFER_COLUMNS`` to model features."""
    probability = F.col("risk_probability")
    credit_limit = policy.credit_limit(probability, F.col("avg_amount"))
    return with_probability(df, model).withColumns(
        {
            "is_high_risk": policy.is_high_risk(probability),
            "category": policy.band(probability),
            "credit_limit": credit_limit,
            "interest_rate": policy.interest_rate(probability),
            "expected_loss": policy.expected_loss(probability, credit_limit),
        }
    )


def portfolio_totals(decisions: DataFrame) -> DataFrame:
    """Aggregate exposure and expected loss per risk band, with an ``All`` row for the grand total.

    The mean interest rate is weighted by credit limit.
    """
    credit_limit = F.col("credit_limit")
    weighted_rate = F.try_divide(
        F.sum(credit_limit * F.col("interest_rate")), F.sum(credit_limit)
    )
    totals = decisions.rollup("category").agg(
        F.count("*").alias("customer_count"),
        F.count_if("is_high_risk").alias("high_risk_count"),
        F.avg("risk_probability").alias("mean_pd"),
        F.sum(credit_limit).alias("total_limit"),
        F.sum("expected_loss").alias("total_expected_loss"),
        weighted_rate.alias("mean_interest_rate"),
    )
    return totals.fillna("All", ["category"])


def band_transitions(
    df: DataFrame,
    champion: RiskModel,
    challengers: Sequence[RiskModel],
    policy: CreditPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Count the risk band transitions each challenger would cause if it replaced the champion."""
    champion_score = F.col("risk_probability")
    challenger_score = F.col("score")
    flag_changed = policy.is_high_risk(champion_score) != policy.is_high_risk(
        challenger_score
    )
    return (
        score_with_models(
            with_probability(df, champion), challengers, keep=["risk_probability"]
        )
        .groupBy(
            F.col("model_name").alias("challenger"),
            policy.band(champion_score).alias("champion_band"),
            policy.band(challenger_score).alias("challenger_band"),
        )
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(flag_changed).alias("flag_changes"),
            F.avg(F.abs(champion_score - challenger_score)).alias("mean_gap"),
        )
    )


def format_for_display(
    decisions: DataFrame,
    keep: Sequence[str],
    display_policy: CreditPolicy = DISPLAY_POLICY,
) -> DataFrame:
    """Format decisions that have a ``risk_score`` column for display to loan officers."""
    risk_score = F.col("risk_score")
    display_band = display_policy.band(risk_score)
    return decisions.select(
        *keep,
        "category",
        display_band.alias("display_category"),
        (display_band != F.col("category")).alias("band_differs"),
        percent_text(100 * risk_score).alias("risk_text"),
        percent_text(F.col("interest_rate")).alias("rate_text"),
        money_text(F.col("credit_limit")).alias("limit_text"),
        money_text(F.col("expected_loss")).alias("loss_text"),
    )

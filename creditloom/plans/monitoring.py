"""Model monitoring jobs: performance on logged scores and current labels, and feature drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage
from creditloom.functions.expressions import constant
from creditloom.functions.features import MODEL_FEATURES
from creditloom.functions.times import utc_month
from creditloom.models.store import MODEL_IN_SERVICE, load_models, get_model_by_name
from creditloom.operators import evaluation, scoring
from creditloom.operators.customers import filter_labelled_customers
from creditloom.operators.drift import population_drift
from creditloom.plans.inputs import customer_features, load_request_features
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import PAST_SCORES, RISK_LABELS
from creditloom.sources.tables import read_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each logged model."""
    return evaluation.confusion_matrix(_load_labelled_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's ROC curve at every distinct score, for threshold selection."""
    return evaluation.roc_curve(_load_labelled_scores(spark, data_dir))


def best_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that best separates the two risk classes for each logged model."""
    return evaluation.best_cutoffs(_load_labelled_scores(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the calibration of logged scores, since pricing treats them as probabilities."""
    return evaluation.calibration(_load_labelled_scores(spark, data_dir))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the logged models by exact ROC-AUC and write the comparison as CSV."""
    ranked_df = evaluation.leaderboard(_load_labelled_scores(spark, data_dir))
    comparison_df = checkpoint_to_storage(
        ranked_df.select(
            "model_name",
            "row_count",
            *evaluation.METRIC_COLUMNS,
            "model_rank",
            "is_champion",
        )
    )
    OutputFolder.for_job(spark, "model_leaderboard", output_dir).csv(
        model_comparison=comparison_df
    )
    return comparison_df


def monthly_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each logged model by scoring month to show when performance began to degrade."""
    group_cols = ("model_name", "month_start")
    scores_df = _load_labelled_scores(spark, data_dir).withColumn(
        "month_start", utc_month(F.col("scored_at"))
    )
    return evaluation.evaluate(scores_df, group_cols).select(
        *group_cols, "row_count", "mean_score", "bad_rate", "accuracy", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's ROC-AUC to within 0.001, without sorting the scores."""
    return evaluation.approximate_auc(_load_labelled_scores(spark, data_dir))


def backtest_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the currently labelled customers with every saved model and rank the models."""
    models = load_models(spark, data_dir)
    labels_df = read_table(spark, data_dir, RISK_LABELS)
    labelled_df = filter_labelled_customers(
        customer_features(spark, data_dir), labels_df
    )
    feature_counts = constant(
        {model.name: len(model.feature_names) for model in models}, "map<string, int>"
    )
    scores_df = scoring.score_with_models(labelled_df, models, keep=["is_high_risk"])
    return evaluation.leaderboard(scores_df).select(
        "model_name",
        feature_counts[F.col("model_name")].alias("num_features"),
        *evaluation.CONFUSION_COUNT_COLUMNS,
        *evaluation.METRIC_COLUMNS,
        "model_rank",
    )


def champion_challenger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute applications' risk band transitions from the champion to each challenger model."""
    models = load_models(spark, data_dir)
    champion = get_model_by_name(models, MODEL_IN_SERVICE)
    challengers = [model for model in models if model is not champion]
    return scoring.band_transitions(
        load_request_features(spark, data_dir), champion, challengers
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift of applicants against all customers, as a retraining signal."""
    month = utc_month(F.col("received_at"))
    requests_df = load_request_features(spark, data_dir).withColumn(
        "month_start", month
    )
    baseline_df = customer_features(spark, data_dir)
    drift_df = population_drift(baseline_df, requests_df, MODEL_FEATURES, "month_start")
    return drift_df.withColumnRenamed("row_count", "request_count")


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = read_table(spark, data_dir, PAST_SCORES)
    return evaluation.join_scores_with_labels(
        scores_df, read_table(spark, data_dir, RISK_LABELS)
    )

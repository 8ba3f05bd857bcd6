"""Screening and encoding features by Weight of Evidence (WoE) and Information Value (IV)."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage, create_local_dataframe
from creditloom.functions.features import MODEL_FEATURES
from creditloom.functions.times import utc_month
from creditloom.operators.binning import Binning, quantile_levels
from creditloom.operators.columns import NUMERIC, available_columns, columns_of_kind
from creditloom.operators.customers import (
    filter_labelled_customers,
    filter_valid_labels,
)
from creditloom.operators.evaluation import evaluate
from creditloom.operators.lookups import lookup_join
from creditloom.operators.quantiles import approximate_quantiles
from creditloom.operators.scorecard import Scorecard
from creditloom.operators.transactions import with_transaction_features
from creditloom.operators.woe import (
    CANDIDATE_FEATURES,
    STRONG_IV,
    TARGET_COLUMN,
    WoeEncoder,
    fit_woe_encoder,
    with_target,
)
from creditloom.plans.inputs import HISTORY_END, customer_features, loaded_on_or_after
from creditloom.sources import storage
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import RISK_LABELS
from creditloom.sources.tables import read_table, read_transactions, write_parquet

# Numerically encoded categorical features, whose categories quantile binning would merge.
FLAGS_AND_CODES = ("is_weekend", "is_credit", "country_code", "pricing_strategy")
_MONTHLY_QUALITY = (
    "month_start date, in_history boolean, row_count bigint, bad_rate double, mean_score double, "
    "roc_auc double"
)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WoE of every quantile bin and category of the transaction features."""
    return fit_woe_encoder(_load_transactions_with_target(spark, data_dir)).evidence()


def woe_equal_width_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numeric features' WoE over equal-width bins, which ties cannot collapse."""
    df = _load_transactions_with_target(spark, data_dir)
    return WoeEncoder.fit(
        df, Binning.by_equal_width(df, _numeric_candidates(df))
    ).evidence()


def woe_by_customer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction features' WoE against the customer's risk label instead of fraud."""
    labels = filter_valid_labels(read_table(spark, data_dir, RISK_LABELS))
    transactions = read_transactions(spark, data_dir, ["customer_id"]).drop(
        TARGET_COLUMN
    )
    joined_df = lookup_join(
        with_transaction_features(transactions), labels, "customer_id"
    )
    # Fitting makes several passes over a few columns each, so materialize the join to run it once.
    with storage.scratch_folder(spark, "labelled_transactions") as staging_dir:
        projected_df = joined_df.select(
            TARGET_COLUMN, *available_columns(joined_df, CANDIDATE_FEATURES)
        )
        labelled_df = write_parquet(
            projected_df, storage.join_path(staging_dir, "rows")
        )
        return fit_woe_encoder(labelled_df, categorical=FLAGS_AND_CODES).evidence()


def information_value_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank and grade the transaction features by IV, and publish the selected feature list."""
    encoder = fit_woe_encoder(_load_transactions_with_target(spark, data_dir))
    output = OutputFolder.for_job(spark, "information_value_ranking", output_dir)
    return _publish_iv_ranking(encoder, output)


def build_woe_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """WoE-encode all transactions, and publish them with the bins and the feature ranking."""
    df = _load_transactions_with_target(spark, data_dir, ["customer_id"])
    output = OutputFolder.for_job(spark, "build_woe_dataset", output_dir)
    encoder = fit_woe_encoder(df)
    encoder.save(output.path("bins"))
    _publish_iv_ranking(encoder, output)
    encoded_df = output.parquet("encoded_transactions", encoder.transform(df))
    keys = available_columns(encoded_df, ("transaction_id", "customer_id"))
    return output.parquet(
        "woe_features",
        encoded_df.select(*keys, TARGET_COLUMN, *encoder.encoded_columns),
    )


def woe_encode_new_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """WoE-encode transactions loaded on or after ``history_end``, with bins fit on earlier loads."""
    df = _load_transactions_with_target(
        spark, data_dir, ["transaction_id", "loaded_at"]
    )
    bins_dir = OutputFolder.for_job(
        spark, "woe_encode_new_transactions", output_dir
    ).path("bins")
    is_new = loaded_on_or_after(history_end)
    fit_woe_encoder(df.filter(~is_new)).save(bins_dir)
    encoder = WoeEncoder.load(spark, bins_dir)
    return encoder.transform(df.filter(is_new)).select(
        "transaction_id", *encoder.encoded_columns
    )


def train_woe_logistic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic scorecard on the selected WoE features; return its coefficients."""
    df = _load_transactions_with_target(spark, data_dir)
    encoder = fit_woe_encoder(df)
    iv_by_column = encoder.selected_columns()
    terms = []
    if scorecard := Scorecard.fit(df, encoder, list(iv_by_column)):
        scorecard.save(
            OutputFolder.for_job(spark, "train_woe_logistic", output_dir).path("model")
        )
        weights = {"intercept": scorecard.intercept, **scorecard.coefficients}
        terms = [
            (term, iv_by_column.get(term), scorecard.train_rows, weight)
            for term, weight in weights.items()
        ]
    schema = "term string, iv double, train_rows bigint, coefficient double"
    return create_local_dataframe(spark, terms, schema)


def scorecard_out_of_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Fit bins and a scorecard on loads before ``history_end``, and evaluate them by month.

    Later months provide out-of-time validation of the saved model on unseen transactions. The
    result is empty if either class is missing from the training data.
    """
    df = _load_transactions_with_target(spark, data_dir, ["loaded_at"]).withColumns(
        {
            "month_start": utc_month(F.col("loaded_at")),
            "in_history": ~loaded_on_or_after(history_end),
        }
    )
    train_df = df.filter("in_history")
    encoder = fit_woe_encoder(train_df)
    scorecard = Scorecard.fit(train_df, encoder, list(encoder.selected_columns()))
    if scorecard is None:
        return create_local_dataframe(spark, [], _MONTHLY_QUALITY)
    model_dir = OutputFolder.for_job(spark, "scorecard_out_of_time", output_dir).path(
        "model"
    )
    scorecard.save(model_dir)
    scored_df = Scorecard.load(spark, model_dir).transform(
        df.dropna(subset=TARGET_COLUMN)
    )
    group_keys = ("month_start", "in_history")
    metrics = evaluate(scored_df, group_keys)
    return metrics.select(*group_keys, "row_count", "bad_rate", "mean_score", "roc_auc")


def customer_feature_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the IV and predictive strength of the 15 model features against the risk label."""
    labels = read_table(spark, data_dir, RISK_LABELS)
    labelled_df = checkpoint_to_storage(
        filter_labelled_customers(customer_features(spark, data_dir), labels)
    )
    encoder = WoeEncoder.fit(
        labelled_df, Binning.by_quantiles(labelled_df, MODEL_FEATURES)
    )
    return encoder.information_values().select("feature", "bin_count", "iv", "strength")


def approx_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen the numeric features by IV, with bin edges from a one-pass quantile sketch."""
    df = _load_transactions_with_target(spark, data_dir)
    features = _numeric_candidates(df)
    quantile_summaries = approximate_quantiles(df, features, quantile_levels())
    cut_points_df = create_local_dataframe(
        spark,
        [
            (
                name,
                summary.count,
                list(summary.quantiles.values())[1:-1] if summary.count else [],
            )
            for name, summary in quantile_summaries.items()
        ],
        "feature string, value_count bigint, cuts array<double>",
    )
    iv_df = WoeEncoder.fit(
        df, Binning.from_quantiles(features, quantile_summaries)
    ).information_values()
    return cut_points_df.join(iv_df.select("feature", "iv", "strength"), "feature")


def _load_transactions_with_target(
    spark: SparkSession, data_dir: str, required: Sequence[str] = ()
) -> DataFrame:
    """Load transactions with their derived features and the best available target column."""
    return with_target(
        with_transaction_features(read_transactions(spark, data_dir, required))
    )


def _numeric_candidates(df: DataFrame) -> list[str]:
    numeric_columns = columns_of_kind(df, NUMERIC)
    return [name for name in CANDIDATE_FEATURES if name in numeric_columns]


def _publish_iv_ranking(encoder: WoeEncoder, output: OutputFolder) -> DataFrame:
    ranking = checkpoint_to_storage(
        encoder.information_values().drop("bin_count").orderBy("iv_rank")
    )
    rows = ranking.collect()
    selected_features = [row.selected_name for row in rows if row.selected_name]
    strong_count = sum(row.iv >= STRONG_IV for row in rows)
    output.csv(information_values=ranking)
    output.name_list("selected_features", selected_features)
    output.report(
        "feature_screening",
        top_five=[row.feature for row in rows[:5]],
        predictive_count=len(selected_features),
        predictive_share=len(selected_features) / len(rows),
        strong_count=strong_count,
        strong_share=strong_count / len(rows),
    )
    return ranking

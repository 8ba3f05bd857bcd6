"""End-to-end feature engineering job for transactions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditloom.execution import run_concurrently
from creditloom.functions.numbers import finite
from creditloom.operators import customers
from creditloom.operators.columns import available_columns
from creditloom.operators.encoding import (
    CATEGORY_ENCODINGS,
    ENCODED_COLUMNS,
    TransactionEncoder,
)
from creditloom.operators.lookups import lookup_join
from creditloom.operators.transactions import (
    to_utc_timestamp,
    with_transaction_features,
)
from creditloom.operators.woe import (
    CANDIDATE_FEATURES,
    TARGET_COLUMN,
    fit_woe_encoder,
    derive_target,
)
from creditloom.plans.customers import publish_aggregates
from creditloom.sources import storage
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import CORE_COLUMNS, RISK_LABELS
from creditloom.sources.tables import (
    find_table,
    read_table,
    read_transactions,
    write_parquet,
)

_REQUIRED = ("transaction_id", *CORE_COLUMNS, "txn_value", *CATEGORY_ENCODINGS)
_TIME_FEATURES = (
    "transaction_hour",
    "transaction_day",
    "transaction_dayofweek",
    "is_weekend",
    "is_business_hours",
)


def build_feature_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = TARGET_COLUMN,
) -> DataFrame:
    """Write the customer aggregates, the encoded transactions and the fitted encoders.

    ``target`` is a binary column, looked up first in the risk labels and then in the transactions.
    It is used for Weight of Evidence (WoE) encoding of twelve features, which is skipped if neither
    table has the column.
    """
    transactions_df = _load_with_target(spark, data_dir, target)
    output = OutputFolder.for_job(spark, "build_feature_tables", output_dir)
    input_cols = available_columns(
        transactions_df, dict.fromkeys((*_REQUIRED, *CANDIDATE_FEATURES, target))
    )
    input_df = transactions_df.select(input_cols).withColumn(
        "start_time", to_utc_timestamp(transactions_df)
    )
    # Fitting takes several passes, so materialize to avoid repeating the join and timestamp parsing.
    with storage.scratch_folder(spark, "feature_inputs") as scratch_dir:
        features_df = with_transaction_features(
            write_parquet(input_df, storage.join_path(scratch_dir, "rows"))
        )
        tasks = [
            partial(
                publish_aggregates, customers.summarize_activity(features_df), output
            ),
            partial(TransactionEncoder.fit, features_df),
            partial(_encode_if_labelled, features_df, target, output),
        ]
        _, encoder, (woe_df, woe_cols) = run_concurrently(spark, tasks)
        encoder.save(output.path("encoder"))
        key_cols = available_columns(
            features_df, ("transaction_id", "customer_id", target)
        )
        encoded_df = encoder.transform(woe_df).select(
            *key_cols, *_TIME_FEATURES, *ENCODED_COLUMNS, *woe_cols
        )
        return output.parquet("encoded_transactions", encoded_df)


def _load_with_target(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    df = read_transactions(spark, data_dir, _REQUIRED)
    if find_table(spark, data_dir, RISK_LABELS):
        labels_df = read_table(spark, data_dir, RISK_LABELS, ["customer_id"])
        if target in labels_df.columns:
            target_df = labels_df.select("customer_id", target)
            df = lookup_join(df.drop(target), target_df, "customer_id", "left")
    if target in df.columns:
        return df.withColumn(target, derive_target(target, finite(target)))
    return df


def _encode_if_labelled(
    rows: DataFrame, target: str, output: OutputFolder
) -> tuple[DataFrame, list[str]]:
    if target not in rows.columns:
        return rows, []
    encoder = fit_woe_encoder(rows, target=target)
    encoder.save(output.path("bins"))
    return encoder.transform(rows), encoder.encoded_columns

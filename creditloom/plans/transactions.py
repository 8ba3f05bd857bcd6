"""Transaction-level cleaning and feature encoding."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import run_concurrently
from creditloom.operators.columns import coerce_numeric, count_categories
from creditloom.operators.encoding import (
    CATEGORY_ENCODINGS,
    ENCODED_COLUMNS,
    TransactionEncoder,
)
from creditloom.operators.preprocessing import Imputer
from creditloom.operators.transactions import (
    InvalidTimePolicy,
    dates_to_epoch_days,
    summarize_time_validity,
    with_transaction_features,
)
from creditloom.plans.inputs import HISTORY_END, loaded_on_or_after
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import MONEY_COLUMNS
from creditloom.sources.tables import read_transactions

_FILLED = (*MONEY_COLUMNS, *CATEGORY_ENCODINGS)
_ENCODER_INPUTS = ("transaction_id", "start_time", *_FILLED)


def time_validity_report(
    spark: SparkSession, data_dir: str, on_invalid: InvalidTimePolicy = "keep"
) -> DataFrame:
    """Summarize rows, customers and amounts for valid, missing, zero-padded and invalid timestamps.

    With the ``keep`` policy, this shows what ``fail`` would raise on and ``drop`` would discard.
    """
    return summarize_time_validity(read_transactions(spark, data_dir), on_invalid)


def transaction_features(
    spark: SparkSession, data_dir: str, on_invalid: InvalidTimePolicy = "keep"
) -> DataFrame:
    """Return each transaction's parsed timestamp, calendar features and amount flags."""
    required_columns = ("transaction_id", "start_time", "amount")
    transactions = read_transactions(spark, data_dir, required_columns).select(
        *required_columns
    )
    return with_transaction_features(transactions, on_invalid).drop(
        "start_time", "amount"
    )


def repair_dates_to_epoch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert start times to epoch days, fixing zero padding and imputing nulls with the median."""
    required_columns = ("transaction_id", "start_time")
    transactions = read_transactions(spark, data_dir, required_columns).select(
        *required_columns
    )
    repaired_df = dates_to_epoch_days(transactions, ["start_time"])
    return repaired_df.toDF("transaction_id", "epoch_days", "was_filled")


def impute_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing monetary values with the median (or mean) and categories with the mode."""
    required_columns = ("transaction_id", *_FILLED)
    df = coerce_numeric(
        read_transactions(spark, data_dir, required_columns), MONEY_COLUMNS
    ).withColumns(
        {
            "amount_by_mean": F.col("amount"),
            "gap_count": sum(F.isnull(name).cast("int") for name in _FILLED),
        }
    )
    fit_tasks = [
        lambda: Imputer.fit_medians(df, MONEY_COLUMNS),
        lambda: Imputer.fit_means(df, ["amount_by_mean"]),
        lambda: Imputer.fit_modes(count_categories(df, CATEGORY_ENCODINGS)),
    ]
    medians, means, modes = run_concurrently(spark, fit_tasks)
    imputed_df = Imputer(medians.fills | means.fills | modes.fills).transform(df)
    return imputed_df.select(
        "transaction_id",
        "amount",
        "amount_by_mean",
        "txn_value",
        *CATEGORY_ENCODINGS,
        "gap_count"
    )


def encode_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an encoder on all transactions, save it, and return the numeric feature matrix."""
    transactions = read_transactions(spark, data_dir, _ENCODER_INPUTS)
    encoder = TransactionEncoder.fit(transactions)
    encoder.save(
        OutputFolder.for_job(spark, "encode_transactions", output_dir).path("encoder")
    )
    return encoder.transform(transactions).select("transaction_id", *ENCODED_COLUMNS)


def encode_new_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    history_end: date = HISTORY_END,
) -> DataFrame:
    """Fit an encoder on transactions loaded before ``history_end`` and encode the rest."""
    transactions = read_transactions(spark, data_dir, (*_ENCODER_INPUTS, "loaded_at"))
    encoder_dir = OutputFolder.for_job(
        spark, "encode_new_transactions", output_dir
    ).path("encoder")
    is_new = loaded_on_or_after(history_end)
    TransactionEncoder.fit(transactions.filter(~is_new)).save(encoder_dir)
    encoded_df = TransactionEncoder.load(spark, encoder_dir).transform(
        transactions.filter(is_new)
    )
    return encoded_df.select("transaction_id", *ENCODED_COLUMNS)

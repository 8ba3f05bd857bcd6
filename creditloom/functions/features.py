"""Definitions of the 15 model features, shared by training and scoring to prevent skew."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import clamp_min, right_closed_bin

# Feature names in default model input order.
MODEL_FEATURES = (
    "total_amount",
    "avg_amount",
    "log_total_amount",
    "transaction_count",
    "log_transaction_count",
    "avg_txn_size",
    "days_since_last_transaction",
    "days_since_first_transaction",
    "transaction_frequency",
    "avg_days_between_transactions",
    "active_recently",
    "customer_tenure_weeks",
    "monetary_per_day",
    "amount_category_code",
    "tx_count_category_code",
)
# The four base features from which the other eleven are derived.
TOTAL_AMOUNT_COL = "total_amount"
TRANSACTION_COUNT_COL = "transaction_count"
DAYS_SINCE_LAST_COL = "days_since_last_transaction"
DAYS_SINCE_FIRST_COL = "days_since_first_transaction"
BASE_FEATURES = (
    TOTAL_AMOUNT_COL,
    TRANSACTION_COUNT_COL,
    DAYS_SINCE_LAST_COL,
    DAYS_SINCE_FIRST_COL,
)
DERIVED_FEATURES = tuple(name for name in MODEL_FEATURES if name not in BASE_FEATURES)
INTEGER_FEATURES = (
    TRANSACTION_COUNT_COL,
    "active_recently",
    "amount_category_code",
    "tx_count_category_code",
)

# Inclusive upper edges and labels of the fixed amount and transaction count bands.
AMOUNT_EDGES = (100, 500, 2000)
AMOUNT_BANDS = ("very_low", "low", "medium", "high")
COUNT_EDGES = (5, 20, 50)
COUNT_BANDS = ("few", "moderate", "many", "very_many")
RECENT_DAYS = 30


def derived_feature_expressions(
    available_cols: Collection[str] = BASE_FEATURES,
) -> dict[str, Column]:
    """Return an expression for each derived feature whose inputs are all in ``available_cols``."""
    total, count, days_since_last, days_since_first = (
        F.col(name) for name in BASE_FEATURES
    )
    period_days = clamp_min(days_since_first - days_since_last, 1.0)
    safe_count = clamp_min(count, 1.0)
    avg_amount = total / safe_count
    band_codes = (0.0, 1.0, 2.0, 3.0)
    definitions = {
        "avg_amount": (avg_amount, {TOTAL_AMOUNT_COL, TRANSACTION_COUNT_COL}),
        "log_total_amount": (F.log1p(clamp_min(total, 0.0)), {TOTAL_AMOUNT_COL}),
        "log_transaction_count": (
            F.log1p(clamp_min(count, 0.0)),
            {TRANSACTION_COUNT_COL},
        ),
        "avg_txn_size": (avg_amount, {TOTAL_AMOUNT_COL, TRANSACTION_COUNT_COL}),
        "transaction_frequency": (
            count / period_days,
            {TRANSACTION_COUNT_COL, DAYS_SINCE_LAST_COL, DAYS_SINCE_FIRST_COL},
        ),
        "avg_days_between_transactions": (
            period_days / safe_count,
            {TRANSACTION_COUNT_COL, DAYS_SINCE_LAST_COL, DAYS_SINCE_FIRST_COL},
        ),
        "active_recently": (
            (days_since_last <= RECENT_DAYS).cast("double"),
            {DAYS_SINCE_LAST_COL},
        ),
        "customer_tenure_weeks": (days_since_first / 7, {DAYS_SINCE_FIRST_COL}),
        "monetary_per_day": (
            total / period_days,
            {TOTAL_AMOUNT_COL, DAYS_SINCE_LAST_COL, DAYS_SINCE_FIRST_COL},
        ),
        "amount_category_code": (
            right_closed_bin(total, AMOUNT_EDGES, band_codes),
            {TOTAL_AMOUNT_COL},
        ),
        "tx_count_category_code": (
            right_closed_bin(count, COUNT_EDGES, band_codes),
            {TRANSACTION_COUNT_COL},
        ),
    }
    return {
        name: expr
        for name, (expr, required_cols) in definitions.items()
        if required_cols <= set(available_cols)
    }


def band_label_columns() -> dict[str, Column]:
    """Return human-readable amount and transaction count band labels for reports."""
    return {
        "amount_category": right_closed_bin(
            F.col(TOTAL_AMOUNT_COL), AMOUNT_EDGES, AMOUNT_BANDS
        ),
        "tx_count_category": right_closed_bin(
            F.col(TRANSACTION_COUNT_COL), COUNT_EDGES, COUNT_BANDS
        ),
    }

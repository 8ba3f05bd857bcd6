"""Per-customer transaction aggregates.

Transactions are scanned once into an *activity* table. Customer aggregates, recency / frequency /
monetary (RFM) values and model features are projections of that table. Map-side partial aggregation
handles skew: even a customer with a third of all rows shuffles only one row per task.
Transactions without a customer are aggregated into one row with a null id, because their timestamps
contribute to the snapshot time used to compute ages.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage
from creditloom.functions import times
from creditloom.functions.expressions import constant
from creditloom.functions.features import (
    BASE_FEATURES,
    TRANSACTION_COUNT_COL,
    DAYS_SINCE_FIRST_COL,
    DAYS_SINCE_LAST_COL,
    MODEL_FEATURES,
    TOTAL_AMOUNT_COL,
    derived_feature_expressions,
)
from creditloom.functions.numbers import finite, money_sum, ratio_or_zero
from creditloom.operators.columns import available_columns
from creditloom.operators.preprocessing import Imputer
from creditloom.operators.transactions import to_utc_timestamp

_COUNT_COLUMNS = ("transaction_count", "timed_count", "untimed_rows", "load_count")
_TOTAL_COLUMNS = ("total_amount", "timed_total")


class Snapshot(NamedTuple):
    """A table's latest valid timestamp as a literal, and its count of rows with no valid time."""

    time: Column
    untimed_rows: int


def summarize_activity(
    transactions: DataFrame, by: Sequence[str] = (), *also: Column
) -> DataFrame:
    """Aggregate by ``customer_id`` and the ``by`` columns, adding any aggregates in ``also``."""
    timed_amount = F.when(F.isnotnull("started_at"), F.col("amount"))
    return (
        _prepare_transactions(transactions)
        .groupBy("customer_id", *by)
        .agg(
            F.count("amount").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
            F.count(timed_amount).alias("timed_count"),
            money_sum(timed_amount).alias("timed_total"),
            F.count_if(F.isnull("started_at")).alias("untimed_rows"),
            F.lit(1).cast("bigint").alias("load_count"),
            F.regr_sxx("amount", "amount").alias("squared_deviations"),
            F.min("started_at").alias("first_transaction"),
            F.max("started_at").alias("last_transaction"),
            *also,
        )
    )


def combine_activity(summaries: DataFrame, *also: Column) -> DataFrame:
    """Merge a few per-load activity summaries, as if all their rows were aggregated together.

    Squared deviations are re-centred on the pooled mean before summing, which avoids the precision
    loss of a raw sum of squares. Each window partition has one row per load, and the window shares
    its shuffle with the aggregation.
    """
    count = F.col("transaction_count")
    total = F.col("total_amount")
    by_customer = Window.partitionBy("customer_id")
    pooled_mean = F.try_divide(
        F.sum(total).over(by_customer), F.sum(count).over(by_customer)
    )
    mean_delta = F.try_divide(total, count) - pooled_mean
    adjusted_deviations = F.col("squared_deviations") + count * mean_delta * mean_delta
    return (
        summaries.withColumn("squared_deviations", adjusted_deviations)
        .groupBy("customer_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*_COUNT_COLUMNS, "squared_deviations")
            ),
            *(money_sum(name).alias(name) for name in _TOTAL_COLUMNS),
            F.min("first_transaction").alias("first_transaction"),
            F.max("last_transaction").alias("last_transaction"),
            *also,
        )
    )


def combine_months(summaries: DataFrame) -> DataFrame:
    """Merge like :func:`combine_activity`, counting a month split across batches as one load."""
    window = Window.partitionBy("customer_id").orderBy("first_month", "last_month")
    is_same_month = F.lag("last_month").over(window).eqNullSafe(F.col("first_month"))
    return combine_activity(
        summaries.withColumn(
            "load_count", F.col("load_count") - is_same_month.cast("int")
        ),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    )


def latest_day(summaries: DataFrame) -> int | None:
    """Return the latest UTC date in a materialized activity table, in days since 1970-01-01."""
    return summaries.agg(F.max(times.epoch_day(F.col("last_transaction")))).first()[0]


def compute_snapshot(activity: DataFrame) -> Snapshot:
    """Return the latest timestamp and untimed row count of a materialized activity table."""
    max_micros, untimed_rows = activity.agg(
        _max_timestamp_micros(), F.sum("untimed_rows")
    ).first()
    return Snapshot(_timestamp_literal(max_micros), untimed_rows or 0)


def customer_aggregates(activity: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return each customer's amount sum, mean, sample standard deviation, count and time range."""
    count = F.col("transaction_count")
    return activity.dropna(subset="customer_id").select(
        "customer_id",
        "total_amount",
        F.try_divide("total_amount", count).alias("avg_amount"),
        F.when(count > 1, F.sqrt(F.col("squared_deviations") / (count - 1))).alias(
            "std_amount"
        ),
        "transaction_count",
        "first_transaction",
        "last_transaction",
        *keep,
    )


def compute_rfm(
    activity: DataFrame, snapshot: Snapshot, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute recency, frequency and monetary value from transactions with a valid timestamp."""
    return activity.dropna(subset=["customer_id", "last_transaction"]).select(
        "customer_id",
        *keep,
        times.whole_days_between(F.col("last_transaction"), snapshot.time).alias(
            "recency"
        ),
        F.col("timed_count").alias("frequency"),
        F.col("timed_total").alias("monetary"),
    )


def model_features(
    summaries: DataFrame,
    date_basis: Literal["age", "epoch"] = "age",
    as_of_day: int | None = None,
) -> DataFrame:
    """Build the 15 model features from a materialized activity table or stored customer aggregates.

    With ``date_basis="age"``, the two day features are calendar days before ``as_of_day`` (default:
    the table's :func:`latest_day`), matching how applicants report them. With ``"epoch"``, they are
    days since 1970-01-01, for models trained that way. For customers without a valid timestamp,
    both are imputed with the median of the other customers.
    """
    day_cols = {
        DAYS_SINCE_LAST_COL: times.epoch_day(F.col("last_transaction")),
        DAYS_SINCE_FIRST_COL: times.epoch_day(F.col("first_transaction")),
    }
    if date_basis == "age":
        reference_day = F.lit(latest_day(summaries) if as_of_day is None else as_of_day)
        day_cols = {name: reference_day - day for name, day in day_cols.items()}
    elif date_basis != "epoch":
        raise ValueError(f"date_basis must be 'age' or 'epoch', not {date_basis!r}.")
    df = summaries.dropna(subset="customer_id").withColumns(day_cols)
    imputed_df = (
        Imputer.fit_medians(df, list(day_cols)).transform(df).fillna(0, list(day_cols))
    )
    base_df = imputed_df.select("customer_id", *BASE_FEATURES)
    return with_derived_features(base_df).select("customer_id", *MODEL_FEATURES)


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add every derived feature whose base features are present in ``df``, as doubles.

    Existing non-null values of a derived feature are preserved.
    """
    existing_cols = set(df.columns)
    base_cols = available_columns(df, BASE_FEATURES)
    derived_exprs = {
        name: F.coalesce(name, expr) if name in existing_cols else expr
        for name, expr in derived_feature_expressions(base_cols).items()
    }
    cast_exprs = {name: F.col(name).cast("double") for name in base_cols}
    return df.withColumns(cast_exprs).withColumns(derived_exprs)


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Return ``customer_id`` and ``is_high_risk`` for rows whose label is 0 or 1."""
    return labels.select("customer_id", "is_high_risk").filter(
        F.col("is_high_risk").isin(0, 1)
    )


def with_labels(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join ``is_high_risk``, defaulting to 0 when missing, and add a ``has_label`` flag."""
    joined = customers.join(filter_valid_labels(labels), "customer_id", "left")
    return joined.withColumn("has_label", F.isnotnull("is_high_risk")).fillna(
        0, ["is_high_risk"]
    )


def filter_labelled_customers(customers: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join customers to valid labels. ``customer_id`` must be unique on both sides."""
    return customers.join(filter_valid_labels(labels), "customer_id")


def build_behaviour_profiles(
    transactions: DataFrame, days_per_month: int = 30
) -> DataFrame:
    """Compute the short application form's five fields from payments with a time and an amount."""
    # Null out invalid rows: filtering them would make Catalyst parse each timestamp twice.
    is_valid = F.isnotnull("started_at") & F.isnotnull("amount")
    abs_amount = F.when(is_valid, F.abs("amount"))
    timestamp = F.when(is_valid, F.col("started_at"))
    stats_df = checkpoint_to_storage(
        _prepare_transactions(transactions)
        .groupBy("customer_id")
        .agg(
            F.count(abs_amount).alias("payments"),
            F.avg(abs_amount).alias("avg_amount"),
            F.stddev_samp(abs_amount).alias("deviation"),
            F.avg(times.is_weekend(timestamp).cast("int")).alias("weekend_ratio"),
            F.min(timestamp).alias("first_transaction"),
            F.max(timestamp).alias("last_transaction"),
        )
    )
    as_of = _timestamp_literal(stats_df.agg(_max_timestamp_micros()).first()[0])
    age = times.whole_days_between(F.col("first_transaction"), as_of)
    volatility = ratio_or_zero(F.col("deviation"), F.col("avg_amount"))
    return stats_df.dropna(subset=["customer_id", "last_transaction"]).select(
        "customer_id",
        times.whole_days_between(F.col("last_transaction"), as_of)
        .cast("double")
        .alias("recency"),
        (
            days_per_month * F.col("payments") / F.greatest(age, F.lit(days_per_month))
        ).alias("frequency"),
        F.least(volatility, F.lit(1.0)).alias("monetary_volatility"),
        "avg_amount",
        "weekend_ratio",
    )


def compute_monthly_rfm(transactions: DataFrame) -> DataFrame:
    """Compute month-end RFM from each customer's first month through the table's last month."""
    recency = times.whole_days_between(F.col("last_transaction"), F.col("snapshot"))
    return _monthly_cumulative_aggregates(transactions).select(
        "customer_id", "month_start", recency.alias("recency"), "frequency", "monetary"
    )


def monthly_features(transactions: DataFrame) -> DataFrame:
    """Build the 15 point-in-time model features for each row of :func:`compute_monthly_rfm`."""
    snapshot_day = times.epoch_day(F.col("snapshot"))
    base_df = _monthly_cumulative_aggregates(transactions).select(
        "customer_id",
        "month_start",
        F.col("monetary").alias(TOTAL_AMOUNT_COL),
        F.col("frequency").alias(TRANSACTION_COUNT_COL),
        (snapshot_day - times.epoch_day(F.col("last_transaction"))).alias(
            DAYS_SINCE_LAST_COL
        ),
        (snapshot_day - times.epoch_day(F.col("first_transaction"))).alias(
            DAYS_SINCE_FIRST_COL
        ),
    )
    return with_derived_features(base_df)


def _monthly_cumulative_aggregates(transactions: DataFrame) -> DataFrame:
    """Compute each customer's cumulative month-end aggregates over timestamped payments.

    ``snapshot`` is the latest timestamp across all transactions as of that month's end.
    Transactions are pre-aggregated by customer and month, so window partitions have one row per
    month.
    """
    date = times.utc_date(F.col("started_at"))
    monthly_df = checkpoint_to_storage(
        _prepare_transactions(transactions)
        .groupBy(
            "customer_id", (F.year(date) * 12 + F.month(date) - 1).alias("month_no")
        )
        .agg(
            F.count("amount").alias("frequency"),
            money_sum("amount").alias("monetary"),
            F.min("started_at").alias("first_transaction"),
            F.max("started_at").alias("last_transaction"),
        )
        .dropna(subset="last_transaction")
    )
    latest_by_month = dict(
        monthly_df.groupBy("month_no").agg(_max_timestamp_micros()).collect()
    )
    first_month = min(latest_by_month, default=0)
    last_month = max(latest_by_month, default=0)
    snapshots = [latest_by_month.get(first_month)]
    for month_no in range(first_month + 1, last_month + 1):
        snapshots.append(latest_by_month.get(month_no, snapshots[-1]))

    month = F.col("month_no")
    window = Window.partitionBy("customer_id").orderBy(month)
    cumulative_df = monthly_df.dropna(subset="customer_id").withColumns(
        {
            "frequency": F.sum("frequency").over(window),
            "monetary": money_sum("monetary", window),
            "first_transaction": F.min("first_transaction").over(window),
            "holds_until": F.lead(month, default=last_month + 1).over(window) - 1,
        }
    )
    snapshot = F.timestamp_micros(
        F.get(constant(snapshots, "array<bigint>"), month - first_month)
    )
    return cumulative_df.withColumn(
        "month_no", F.explode(F.sequence(month, "holds_until"))
    ).select(
        "customer_id",
        F.make_date((month / 12).cast("int"), month % 12 + 1, F.lit(1)).alias(
            "month_start"
        ),
        snapshot.alias("snapshot"),
        "first_transaction",
        "last_transaction",
        "frequency",
        "monetary",
    )


def _prepare_transactions(transactions: DataFrame) -> DataFrame:
    parsed_cols = {
        "amount": finite("amount"),
        "started_at": to_utc_timestamp(transactions),
    }
    return transactions.withColumns(parsed_cols)


def _max_timestamp_micros() -> Column:
    """Return the latest timestamp in epoch microseconds to avoid Python's local time conversion."""
    return F.unix_micros(F.max("last_transaction"))


def _timestamp_literal(micros: int | None) -> Column:
    return F.timestamp_micros(F.lit(micros).cast("bigint"))

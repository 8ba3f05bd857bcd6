"""Timestamp parsing and per-transaction features."""

import logging
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.execution import create_local_dataframe
from creditloom.functions import times
from creditloom.functions.numbers import finite, money_sum
from creditloom.operators.columns import is_date_like
from creditloom.operators.preprocessing import Imputer

logger = logging.getLogger(__name__)

InvalidTimePolicy = Literal["fail", "keep", "drop"]

BUSINESS_HOURS = (9, 17)
TIME_STATUSES = ("valid", "absent", "zero_padded", "invalid")


def to_utc_timestamp(df: DataFrame, column: str = "start_time") -> Column:
    """Convert a string, date or timestamp column to a timestamp, assuming UTC if it has no zone."""
    data_type = df.schema[column].dataType.simpleString()
    if data_type == "timestamp":
        return F.col(column)
    text = F.col(column).cast("string")
    if data_type == "timestamp_ntz":
        return F.concat(text, F.lit("Z")).cast("timestamp")
    return times.parse_time(text)


def parse_start_times(
    transactions: DataFrame, on_invalid: InvalidTimePolicy = "keep"
) -> DataFrame:
    """Add ``started_at``, handling an unparseable ``start_time`` according to ``on_invalid``.

    ``fail`` aborts the job at the first such row, ``keep`` leaves its timestamp null, and ``drop``
    removes such rows and logs their count, which requires an extra scan of the column.
    """
    started_at = to_utc_timestamp(transactions)
    if on_invalid == "keep":
        return transactions.withColumn("started_at", started_at)
    if on_invalid == "fail":
        message = F.format_string("Unreadable start_time: %s", "start_time")
        return transactions.withColumn(
            "started_at", F.coalesce(started_at, F.raise_error(message))
        )
    if on_invalid == "drop":
        log_dropped_rows(transactions.filter(started_at.isNull()).count())
        return transactions.withColumn("started_at", started_at).dropna(
            subset="started_at"
        )
    raise ValueError(
        f"on_invalid must be 'fail', 'keep' or 'drop', not {on_invalid!r}."
    )


def log_dropped_rows(count: int) -> None:
    """Log a warning if any transactions were dropped for a missing or invalid timestamp."""
    if count:
        logger.warning("Dropped %d transactions without a valid time.", count)


def with_transaction_features(
    transactions: DataFrame, on_invalid: InvalidTimePolicy = "keep"
) -> DataFrame:
    """Add calendar features and amount flags, skipping any whose source column is missing."""

    def to_flag(condition: Column) -> Column:
        return F.when(condition, 1).otherwise(0)

    features = {}
    if "start_time" in transactions.columns:
        transactions = parse_start_times(transactions, on_invalid)
        started_at = F.col("started_at")
        hour = times.utc_hour(started_at)
        features.update(
            transaction_hour=hour,
            transaction_day=F.dayofmonth(times.utc_date(started_at)),
            transaction_dayofweek=times.utc_weekday(started_at),
            is_weekend=to_flag(times.is_weekend(started_at)),
            is_business_hours=to_flag(hour.between(*BUSINESS_HOURS)),
        )
    if "amount" in transactions.columns:
        amount = finite("amount")
        features.update(amount_abs=F.abs(amount), is_credit=to_flag(amount < 0))
    return transactions.withColumns(features)


def dates_to_epoch_days(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace date strings, by default in all date-like columns, with days since 1970-01-01.

    Zero padding is repaired. Values that still cannot be parsed are imputed with the column's
    median and flagged in a new ``<column>_filled`` column.
    """
    if columns is None:
        columns = [field.name for field in df.schema if is_date_like(field)]
    epoch_days_df = df.withColumns(
        {
            name: times.epoch_day(times.parse_padded_time(F.col(name)))
            for name in columns
        }
    )
    flagged_df = epoch_days_df.withColumns(
        {f"{name}_filled": F.isnull(name) for name in columns}
    )
    return Imputer.fit_medians(epoch_days_df, columns).transform(flagged_df)


def summarize_time_validity(
    transactions: DataFrame, on_invalid: InvalidTimePolicy = "keep"
) -> DataFrame:
    """Total the rows, customers and amounts per ``TIME_STATUSES`` value after ``on_invalid``."""
    valid, absent, zero_padded, invalid = TIME_STATUSES
    text = F.col("start_time").cast("string")
    status = (
        F.when(F.isnotnull("started_at"), valid)
        .when(text.isNull() | (text == ""), absent)
        .when(times.parse_padded_time(text).isNotNull(), zero_padded)
        .otherwise(invalid)
    )
    parsed_df = parse_start_times(transactions, on_invalid)
    status_totals = parsed_df.groupBy(status.alias("time_status")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        money_sum(finite("amount")).alias("amount_sum"),
    )
    statuses = create_local_dataframe(
        transactions.sparkSession, zip(TIME_STATUSES), "time_status string"
    )
    total_rows = F.sum("row_count").over(Window.partitionBy())
    row_percent = F.try_divide(100 * F.col("row_count"), total_rows).alias(
        "row_percent"
    )
    report = statuses.join(status_totals, "time_status", "left").fillna(0)
    return report.select(
        "time_status", "row_count", row_percent, "customer_count", "amount_sum"
    )

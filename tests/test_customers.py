"""Tests for transaction- and customer-level features, using hand-computed examples."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from creditloom.execution import create_local_dataframe
from creditloom.functions.features import BASE_FEATURES, MODEL_FEATURES
from creditloom.operators import customers
from creditloom.operators.transactions import (
    dates_to_epoch_days,
    parse_start_times,
    summarize_time_validity,
    with_transaction_features,
)
from creditloom.plans.customers import merge_customer_aggregates
from creditloom.sources.schemas import TRANSACTIONS
from tests.support import to_pandas, records, write_rows


def payments(spark, rows, time_type="string"):
    return create_local_dataframe(
        spark, rows, f"customer_id string, amount double, start_time {time_type}"
    )


def rfm_of(transactions_df):
    activity_df = customers.summarize_activity(transactions_df)
    return records(
        customers.compute_rfm(activity_df, customers.compute_snapshot(activity_df))
    )


def test_null_amount_affects_recency_only(spark):
    rows = [
        ("C1", 100, "2023-01-01"),
        ("C1", None, "2023-01-02"),
        ("C2", 200, "2023-01-03"),
    ]
    assert rfm_of(payments(spark, rows)) == [("C1", 1, 1, 100), ("C2", 0, 1, 200)]


def test_extreme_amounts_preserve_sign(spark):
    rows = [("C1", 1e12, "2023-01-01"), ("C2", -1e12, "2023-01-01")]
    assert rfm_of(payments(spark, rows)) == [("C1", 0, 1, 1e12), ("C2", 0, 1, -1e12)]


def test_totals_are_exact_in_any_row_order(spark):
    amounts = [0.1] * 1000 + [1e9 + 0.07, -1e9, -0.07]
    rows = [("edge", amount, "2024-01-01") for amount in amounts]
    rows += [("fine", 1e-9, "2024-01-01"), ("vast", 1e308, "2024-01-01")]
    for transactions_df in (
        payments(spark, rows),
        payments(spark, rows[::-1]).repartition(3),
    ):
        assert [monetary for *_, monetary in rfm_of(transactions_df)] == [
            100,
            1e-9,
            1e308,
        ]


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz", "date"])
def test_rfm_for_round_robin_daily_transactions(spark, time_type):
    start = datetime(2023, 1, 1)
    rows = [(f"C{day % 10}", 5, start + timedelta(days=day)) for day in range(100)]
    expected = [(f"C{i}", 9 - i, 10, 50) for i in range(10)]
    assert rfm_of(payments(spark, rows, time_type)) == expected


def test_recency_uses_whole_days_and_snapshot_includes_null_customer_rows(spark):
    rows = [("a", 1, "2024-01-02 23:00:00"), ("b", 1, "2024-01-01"), ("c", 1, "never")]
    transactions_df = payments(spark, [*rows, (None, 1, "2024-01-03 01:00:00")])
    assert rfm_of(transactions_df) == [("a", 0, 1, 1), ("b", 2, 1, 1)]
    assert (
        customers.compute_snapshot(
            customers.summarize_activity(transactions_df)
        ).untimed_rows
        == 1
    )


def test_business_hours_end_at_6pm(spark):
    timestamps = [
        f"2024-01-06 {time_of_day}:00"
        for time_of_day in ("08:59", "09:00", "17:59", "18:00")
    ]
    features_pdf = to_pandas(
        with_transaction_features(payments(spark, [("a", -1, t) for t in timestamps]))
    )
    assert features_pdf["is_business_hours"].tolist() == [0, 1, 1, 0]
    first_row = features_pdf.iloc[0]
    assert (
        first_row.transaction_dayofweek,
        first_row.is_weekend,
        first_row.is_credit,
    ) == (5, 1, 1)


def test_keep_drop_and_fail_policies_for_invalid_timestamps(spark, caplog):
    df = payments(spark, [("a", 1, "2024-01-01"), ("b", 1, "soon")])
    parsed_rows = records(parse_start_times(df, "keep").select("started_at"))
    assert parsed_rows == [(None,), (datetime(2024, 1, 1),)]
    assert (
        records(parse_start_times(df, "drop").select("started_at")) == parsed_rows[1:]
    )
    assert "Dropped 1 transactions" in caplog.text
    with pytest.raises(PySparkException, match="Unreadable start_time: soon"):
        parse_start_times(df, "fail").collect()
    with pytest.raises(PySparkException, match="Unreadable start_time: soon"):
        summarize_time_validity(df, "fail").collect()
    with pytest.raises(ValueError, match="on_invalid"):
        parse_start_times(df, "guess")


def test_converts_date_like_columns_to_epoch_days(spark):
    rows = [("a", "001970-01-02"), ("b", "1970-01-05"), ("c", "?")]
    epoch_days_df = dates_to_epoch_days(
        create_local_dataframe(spark, rows, "id string, last_transaction string")
    )
    assert records(epoch_days_df) == [
        ("a", 1, False),
        ("b", 4, False),
        ("c", 2.5, True),
    ]


def test_model_features_match_hand_computed_values(spark):
    schema = ", ".join(f"{name} double" for name in BASE_FEATURES)
    features_df = customers.with_derived_features(
        create_local_dataframe(spark, [(1500.75, 12, 7, 365)], schema)
    )
    expected = [
        1500.75,
        125.0625,
        7.3144,
        12,
        2.5649,
        125.0625,
        7,
        365,
        0.0335,
        29.8333,
        1,
    ]
    expected += [52.1429, 4.1920, 2, 1]
    assert records(features_df.select(*MODEL_FEATURES)) == [
        pytest.approx(expected, abs=1e-4)
    ]


def test_skips_derived_features_with_missing_input_columns(spark):
    features_df = customers.with_derived_features(
        create_local_dataframe(spark, [(-5,)], "total_amount double")
    )
    assert features_df.columns == [
        "total_amount",
        "log_total_amount",
        "amount_category_code",
    ]
    assert records(features_df) == [(-5, 0, 0)]


@pytest.mark.parametrize("basis, days", [("age", (0, 9)), ("epoch", (10, 1))])
def test_model_features_support_age_and_epoch_date_basis(spark, basis, days):
    df = payments(
        spark, [("a", 1, "1970-01-02"), ("a", 1, "1970-01-11"), ("timeless", 1, None)]
    )
    aggregates_df = customers.customer_aggregates(customers.summarize_activity(df))
    features_df = customers.model_features(aggregates_df, basis)
    assert records(features_df.select(*BASE_FEATURES[2:])) == [days, days]


def test_incremental_monthly_merge_resumes_without_source_history(spark, tmp_path):
    def make_batch(year, month, *amounts):
        row = {
            "transaction_id": 1,
            "customer_id": "a",
            "loaded_at": datetime(year, month, 1),
        }
        return [row | {"amount": 1e9 + amount} for amount in amounts]

    def run_merge(source_dir, **options):
        merged_df = merge_customer_aggregates(
            spark, tmp_path / source_dir, tmp_path / "table", **options
        )
        return records(
            merged_df.select("std_amount", "transaction_count", "load_count")
        )

    history = make_batch(2023, 11, 1) + make_batch(2023, 12, 2, 3)
    write_rows(tmp_path / "first", TRANSACTIONS, history + make_batch(2024, 1, 4))
    write_rows(tmp_path / "second", TRANSACTIONS, make_batch(2024, 1, 4, 5))
    assert run_merge("first", until=date(2024, 1, 15)) == [(1.0, 3, 2)]
    expected = [(pytest.approx(2.5**0.5, rel=1e-12), 5, 3)]
    assert run_merge("second") == expected
    assert run_merge("first") == expected

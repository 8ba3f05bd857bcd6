"""End-to-end job tests on small synthetic inputs with hand-calculated expected values."""

import json
import math
from datetime import date, datetime

import pytest

from creditloom.errors import MissingInputError
from creditloom.models.risk_model import LOGISTIC, RiskModel
from creditloom.models.store import save_models
from creditloom.plans import (
    applications,
    customers,
    ingestion,
    monitoring,
    portfolio,
    training,
)
from creditloom.plans.explanations import explain_holdout_sample
from creditloom.plans.feature_tables import build_feature_tables
from creditloom.plans.inputs import customer_features
from creditloom.sources.schemas import (
    CUSTOMER_AGGREGATES,
    RISK_LABELS,
    SCORE_REQUESTS,
    TRANSACTIONS,
    UPLOAD_LINES,
    TableSpec,
)
from creditloom.sources.tables import read_table
from creditloom.streaming.jobs import stream_assess_form_files
from tests.support import assert_tables_equal, records, write_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
# Rows are (customer_id, amount, start_time, channel_id). 2024-01-06 is a Saturday.
PAYMENTS = [
    ("ann", 10_000, "2024-01-06", "web"),
    ("ann", 30_000, "2024-03-06", "web"),
    ("bob", -50, "2024-01-16T12:00:00", "app"),
    ("cyd", 7, "someday", "web"),
    (None, 1, "2024-03-26", "till"),
]


def make_recency_model(name, odds_ratio):
    """Build a model with odds of 1:3 if active in the last 30 days, else ``odds_ratio``:3."""
    weights = {
        "coefficients": (-math.log(odds_ratio),),
        "intercept": math.log(odds_ratio / 3),
    }
    return RiskModel(name, LOGISTIC, ("active_recently",), (0.0,), (1.0,), **weights)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    columns = ("customer_id", "amount", "start_time", "channel_id")
    write_rows(
        base_dir,
        TRANSACTIONS,
        (dict(zip(columns, row), fraud_result=0) for row in PAYMENTS),
    )
    labels = {"ann": 0, "bob": 1, "cyd": 0, "gone": 1}
    write_rows(
        base_dir,
        RISK_LABELS,
        (dict(zip(RISK_LABELS.columns, row)) for row in labels.items()),
    )
    save_models(
        spark,
        base_dir,
        [make_recency_model("forest", 9), make_recency_model("milder", 2)],
    )
    return base_dir


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_monthly_snapshots_include_inactive_months(spark, data_dir):
    assert records(customers.rfm_monthly_snapshots(spark, data_dir)) == [
        ("ann", JANUARY, 10, 1, 10_000),
        ("ann", FEBRUARY, 10, 1, 10_000),
        ("ann", MARCH, 20, 2, 40_000),
        ("bob", JANUARY, 0, 1, -50),
        ("bob", FEBRUARY, 0, 1, -50),
        ("bob", MARCH, 69, 1, -50),
    ]


def test_risk_history_moves_inactive_customer_to_high_band(spark, data_dir, tmp_path):
    history = records(portfolio.backfill_risk_history(spark, data_dir, tmp_path))
    assert [row[2:] for row in history if row[1] != FEBRUARY] == approx_rows(
        [
            (0.25, "Low", None, 150_000, 18_750),
            (0.25, "Low", "Low", 300_000, 37_500),
            (0.25, "Low", None, 50_000, 6_250),
            (0.75, "High", "Low", 50_000, 18_750),
        ]
    )
    transitions_spec = TableSpec(
        "band_moves", {"month_start": "date", "customer_count": "bigint"}
    )
    assert records(read_table(spark, tmp_path, transitions_spec)) == [
        (JANUARY, None, "Low", 2),
        (FEBRUARY, "Low", "Low", 2),
        (MARCH, "Low", "High", 1),
        (MARCH, "Low", "Low", 1),
    ]


def test_behaviour_profiles(spark, data_dir):
    assert records(
        customers.customer_behaviour_profiles(spark, data_dir)
    ) == approx_rows(
        [
            ("ann", 20, 30 * 2 / 80, 0.5**0.5, 20_000, 0.5),
            ("bob", 69, 30 / 69, 0, 50, 0),
        ]
    )


def test_unlabelled_customers_default_to_low_risk_in_modeling_dataset(spark, tmp_path):
    write_rows(
        tmp_path, TRANSACTIONS, [{"customer_id": name, "amount": 2} for name in "aab"]
    )
    write_rows(
        tmp_path,
        RISK_LABELS,
        [{"customer_id": name, "is_high_risk": 1} for name in "ac"],
    )
    dataset_df = customers.modeling_dataset(spark, tmp_path)
    actual_df = dataset_df.select(
        "customer_id", "total_amount", "is_high_risk", "has_label"
    )
    assert records(actual_df) == [("a", 4, 1, True), ("b", 2, 0, False)]


def test_class_balance_counts_unmatched_labels_separately(spark, data_dir):
    balance = records(training.training_class_balance(spark, data_dir))
    assert balance == approx_rows([(0, 2, 0, 200 / 3, 0.75), (1, 1, 1, 100 / 3, 1.5)])


def test_portfolio_rate_is_weighted_by_credit_limit(spark, data_dir):
    assert records(portfolio.portfolio_expected_loss(spark, data_dir)) == approx_rows(
        [
            ("All", 3, 2, 1.75 / 3, 400_000, 75_000, 14.375),
            ("High", 2, 2, 0.75, 100_000, 37_500, 20.75),
            ("Low", 1, 0, 0.25, 300_000, 37_500, 12.25),
        ]
    )


def test_lenient_challenger_lowers_risk_band_of_inactive_applicants(spark, data_dir):
    base_request = {"CustomerId": "a", "total_amount": 1, "transaction_count": 1}
    recency_fields = [
        {"days_since_last_transaction": n, "days_since_first_transaction": 99}
        for n in (5, 40, 50)
    ]
    write_rows(
        data_dir,
        SCORE_REQUESTS,
        [{"body": json.dumps(base_request | fields)} for fields in recency_fields],
    )
    assert records(
        monitoring.champion_challenger_bands(spark, data_dir)
    ) == approx_rows(
        [("milder", "High", "Medium", 2, 2, 0.35), ("milder", "Low", "Low", 1, 0, 0)]
    )


def test_stored_aggregates_preserve_snapshot_date_and_are_opt_in(
    spark, data_dir, tmp_path
):
    customers.build_customer_aggregates(spark, data_dir, tmp_path)
    features_df = customer_features(spark, "nowhere", aggregates_dir=tmp_path)
    recency_df = features_df.select("customer_id", "days_since_last_transaction")
    assert records(recency_df) == [("ann", 20), ("bob", 70), ("cyd", 45)]
    save_models(spark, tmp_path, [make_recency_model("forest", 9)])
    with pytest.raises(MissingInputError, match="no table raw_transactions"):
        explain_holdout_sample(spark, tmp_path, labels_dir=data_dir)


def test_feature_tables_use_selected_target_for_woe_encoding(spark, data_dir, tmp_path):
    encoded_df = build_feature_tables(spark, data_dir, tmp_path)
    max_woe = math.log(1e10)
    woe_df = encoded_df.select(
        "customer_id", "is_high_risk", "channel_id_woe"
    ).distinct()
    assert records(woe_df) == approx_rows(
        [
            (None, None, 0),
            ("ann", 0, max_woe),
            ("bob", 1, -max_woe),
            ("cyd", 0, max_woe),
        ]
    )
    single_class_df = build_feature_tables(
        spark, data_dir, tmp_path, target="fraud_result"
    )
    assert (
        records(single_class_df.select("fraud_result", "channel_id_woe"))
        == [(0, 0)] * 5
    )
    unencoded_df = build_feature_tables(spark, data_dir, tmp_path, target="defaulted")
    assert unencoded_df.columns == [
        c for c in encoded_df.columns if c != "is_high_risk" and "_woe" not in c
    ]
    assert read_table(spark, tmp_path, CUSTOMER_AGGREGATES).count() == 3


def test_form_files_give_same_result_in_batch_and_streaming(spark, data_dir, tmp_path):
    form = dict(
        recency=40, frequency=2, monetary_volatility=0, avg_amount=2e4, weekend_ratio=1
    )
    overrides = [
        {"recency": "4e0", "other": {"recency": -1}},
        {"customer_id": 7, "recency": 366},
    ]
    overrides += [{"frequency": "often", "avg_amount": None}]
    lines = [
        json.dumps(form | override | {"request_id": i})
        for i, override in enumerate(overrides)
    ]
    (tmp_path / "forms").mkdir()
    (tmp_path / "forms" / "a.jsonl").write_text("\n".join(lines))
    (tmp_path / "forms" / "b.jsonl").write_text(lines[0][:-1])
    null_decision = (None,) * 7
    batch_df = applications.assess_form_files(
        spark, data_dir, tmp_path / "forms", tmp_path / "a"
    )
    assert records(batch_df) == [
        (None, "rejected", ["line:malformed"], *null_decision),
        (
            0,
            "assessed",
            [],
            "DASHBOARD_USER",
            *approx_rows([0.25, "Low", 3e5, 0.25, 12.25, 37_500]),
        ),
        (1, "rejected", ["customer_id:wrong_type", "recency:too_high"], *null_decision),
        (2, "rejected", ["avg_amount:missing", "frequency:wrong_type"], *null_decision),
    ]
    streamed_df = stream_assess_form_files(
        spark, data_dir, tmp_path / "forms", tmp_path / "b", max_bytes=1
    )
    assert_tables_equal(streamed_df, batch_df)
    for subdir in "ab":
        quarantine_df = spark.read.parquet(f"{tmp_path}/{subdir}/quarantine.parquet")
        assert records(quarantine_df.select("line")) == sorted(
            zip([*lines[1:], lines[0][:-1]])
        )
        assert spark.read.parquet(f"{tmp_path}/{subdir}/decisions.parquet").count() == 1


def test_mid_month_incremental_merge_matches_full_rebuild(spark, tmp_path):
    days = [(1, 5), (1, 20), (1, 21), (2, 2), (2, 3), (2, 4), (2, 5), (2, 6)]
    rows = [
        {"customer_id": "a", "amount": 1, "loaded_at": datetime(2024, *day)}
        for day in days
    ]
    for row_count, month_count in (
        (1, 1),
        (2, 1),
        (4, 2),
        (5, 2),
        (6, 2),
        (7, 2),
        (8, 2),
        (8, 2),
    ):
        write_rows(tmp_path, TRANSACTIONS, rows[:row_count])
        merged_df = customers.merge_customer_aggregates(
            spark, tmp_path, tmp_path / "table"
        )
        assert records(merged_df.select("transaction_count", "load_count")) == [
            (row_count, month_count)
        ]
    assert_tables_equal(
        merged_df.drop("load_count"),
        customers.build_customer_aggregates(spark, tmp_path),
    )


@pytest.fixture(scope="module")
def uploads_dir(tmp_path_factory):
    files = {
        1: [
            "customer_id,amount,start_time,fraud_result",
            "a,5,2024-01-01,1",
            "b,x,?,0",
            "c,5",
            "",
        ],
        2: ["amount,start_time", "-1,2024-01-01", "3,2024-01-01", "4,2024-01-01"],
    }
    base_dir = tmp_path_factory.mktemp("uploads")
    rows = [
        (file_id, *line)
        for file_id, lines in files.items()
        for line in enumerate(lines, start=1)
    ]
    write_rows(
        base_dir, UPLOAD_LINES, (dict(zip(UPLOAD_LINES.columns, row)) for row in rows)
    )
    return base_dir


def test_upload_check_counts_invalid_data_in_accepted_and_rejected_files(
    spark, uploads_dir
):
    assert records(ingestion.check_upload_files(spark, uploads_dir)) == [
        (1, 4, "", True, 3, 1, 1),
        (2, 2, "customer_id", False, 3, 0, 0),
    ]


def test_each_upload_resolves_to_highest_priority_available_target(spark, uploads_dir):
    assert records(ingestion.resolve_upload_targets(spark, uploads_dir)) == [
        (1, "fraud_result", 1, 1, 0, True),
        (2, "amount", 1, 2, 0, True),
    ]

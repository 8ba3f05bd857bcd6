"""Table schema definitions."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    """A table's name in a data directory, its column types and its accepted column aliases."""

    name: str
    columns: Mapping[str, str]
    aliases: Mapping[str, str] = field(default_factory=dict)
    text_aliases: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def type_under(self, header: str) -> str | None:
        """Return the declared data type for a CSV column header, or None if undeclared."""
        if header in self.text_aliases:
            return "string"
        return self.columns.get(self.aliases.get(header, header))


TRANSACTIONS = TableSpec(
    "raw_transactions",
    {
        "transaction_id": "bigint",
        "account_id": "string",
        "customer_id": "string",
        "currency_code": "string",
        "country_code": "int",
        "provider_id": "string",
        "product_id": "string",
        "product_category": "string",
        "channel_id": "string",
        "amount": "double",
        "txn_value": "double",
        "start_time": "string",
        "pricing_strategy": "int",
        "fraud_result": "int",
        "memo": "string",
        "loaded_at": "timestamp",
    },
    # Column names used in payment platform exports.
    aliases={
        "TransactionId": "transaction_id",
        "AccountId": "account_id",
        "CustomerId": "customer_id",
        "CurrencyCode": "currency_code",
        "CountryCode": "country_code",
        "ProviderId": "provider_id",
        "ProductId": "product_id",
        "ProductCategory": "product_category",
        "ChannelId": "channel_id",
        "Amount": "amount",
        "Value": "txn_value",
        "TransactionStartTime": "start_time",
        "PricingStrategy": "pricing_strategy",
        "FraudResult": "fraud_result",
    },
    # Those exports use string transaction IDs rather than numeric ones.
    text_aliases=("TransactionId",),
)
# The only columns required by the per-customer jobs.
CORE_COLUMNS = ("customer_id", "amount", "start_time")
MEASURE_COLUMNS = (
    "country_code",
    "amount",
    "txn_value",
    "pricing_strategy",
    "fraud_result",
)
MONEY_COLUMNS = ("amount", "txn_value")

UPLOAD_LINES = TableSpec(
    "upload_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)
RISK_LABELS = TableSpec(
    "risk_labels",
    {"customer_id": "string", "is_high_risk": "int"},
    aliases={"CustomerId": "customer_id"},
)
CUSTOMER_AGGREGATES = TableSpec(
    "customer_aggregates",
    {
        "customer_id": "string",
        "total_amount": "double",
        "avg_amount": "double",
        "std_amount": "double",
        "transaction_count": "bigint",
        "first_transaction": "timestamp",
        "last_transaction": "timestamp",
    },
    aliases={"CustomerId": "customer_id"},
)
# Mergeable per-customer summary used to derive aggregates, RFM values and features.
ACTIVITY = TableSpec(
    "customer_activity",
    {
        "customer_id": "string",
        "transaction_count": "bigint",
        "total_amount": "double",
        "timed_count": "bigint",
        "timed_total": "double",
        "untimed_rows": "bigint",
        "load_count": "bigint",
        "squared_deviations": "double",
        "first_transaction": "timestamp",
        "last_transaction": "timestamp",
    },
)
# Activity merged month by month, with the first and last load month it covers.
MONTHLY_ACTIVITY = TableSpec(
    "monthly_activity",
    {**ACTIVITY.columns, "first_month": "date", "last_month": "date"},
)
PAST_SCORES = TableSpec(
    "past_scores",
    {
        "score_id": "bigint",
        "model_name": "string",
        "customer_id": "string",
        "scored_at": "timestamp",
        "score": "double",
    },
)
SCORE_REQUESTS = TableSpec(
    "score_requests",
    {"request_id": "bigint", "received_at": "timestamp", "body": "string"},
)
BATCH_REQUESTS = TableSpec(
    "batch_requests",
    {"batch_id": "bigint", "received_at": "timestamp", "body": "string"},
)
PROFILE_REQUESTS = TableSpec(
    "profile_requests",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "customer_id": "string",
        "recency": "double",
        "frequency": "double",
        "monetary_volatility": "double",
        "avg_amount": "double",
        "weekend_ratio": "double",
    },
)
SAVED_MODELS = TableSpec(
    "saved_models",
    {
        "model_name": "string",
        "model_kind": "string",
        "feature_names": "array<string>",
        "scaler_mean": "array<double>",
        "scaler_scale": "array<double>",
        "coefficients": "array<double>",
        "intercept": "double",
        "fill_values": "array<double>",
    },
)
SAVED_TREES = TableSpec(
    "saved_trees",
    {
        "tree_id": "bigint",
        "model_name": "string",
        "split_feature": "array<int>",
        "threshold": "array<double>",
        "left_child": "array<int>",
        "right_child": "array<int>",
        "leaf_value": "array<double>",
        "cover": "array<double>",
    },
)

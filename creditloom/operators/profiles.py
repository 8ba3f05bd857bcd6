"""Parsing, validation and scoring of applicant profiles with five self-reported behavioural fields."""

import sys
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.execution import with_columns_no_pushdown
from creditloom.functions import text_formats as formats
from creditloom.functions.credit import STANDARD_POLICY, CreditPolicy
from creditloom.functions.expressions import bind_once
from creditloom.functions.features import (
    TRANSACTION_COUNT_COL,
    DAYS_SINCE_FIRST_COL,
    DAYS_SINCE_LAST_COL,
    TOTAL_AMOUNT_COL,
)
from creditloom.functions.numbers import finite, parse_integer
from creditloom.operators.customers import with_derived_features
from creditloom.operators.scoring import REJECTED, Scorer, with_credit_decisions

# Inclusive valid range of each field. Volatility and weekend ratio are validated but not scored.
PROFILE_RANGES = {
    "recency": (0.0, 365.0),
    "frequency": (0.0, 100.0),
    "monetary_volatility": (0.0, 1.0),
    "avg_amount": (0.0, sys.float_info.max),
    "weekend_ratio": (0.0, 1.0),
}
DEFAULT_CUSTOMER_ID = "DASHBOARD_USER"
STATUS_ASSESSED = "assessed"
DECISION_COLUMNS = (
    "customer_id",
    "risk_score",
    "category",
    "credit_limit",
    "pd",
    "interest_rate",
    "expected_loss",
)
# Length of history assumed when deriving features from the self-reported behaviour.
ASSUMED_MONTHS = 6
ASSUMED_DAYS = 180


def filter_valid_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return profiles with all five fields in range. The filter supports Parquet predicate pushdown."""
    return profiles_df.filter(_all_in_range())


def filter_invalid_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return invalid profiles with a ``faults`` array of (field_name, problem, given_value)."""

    def validate_field(name: str) -> Column:
        fields = {
            "field_name": F.lit(name),
            "problem": _field_error(name),
            "given_value": finite(name),
        }
        return F.struct(*(value.alias(field) for field, value in fields.items()))

    checks = F.array(*map(validate_field, PROFILE_RANGES))
    errors = F.filter(checks, lambda check: check["problem"].isNotNull())
    invalid_df = profiles_df.filter(~_all_in_range().eqNullSafe(True))
    return _fill_missing_customer_id(invalid_df).withColumn("faults", errors)


def parse_profiles(lines_df: DataFrame) -> DataFrame:
    """Parse each ``line`` as a JSON profile, adding a sorted ``faults`` array of "field:problem".

    Field names must match exactly, unknown fields are ignored, and numeric strings are coerced to
    numbers. A line that is not a JSON object gets the single error "line:malformed".
    """
    parsers = {
        "request_id": lambda token: parse_integer(token, "bigint"),
        "customer_id": formats.json_string,
        **dict.fromkeys(PROFILE_RANGES, formats.json_number),
    }
    members = formats.parse_json_members(
        formats.tag_json_strings(F.col("line")), list(parsers)
    )
    tokens = {name: F.col("tokens")[i] for i, name in enumerate(parsers)}
    parsed_df = with_columns_no_pushdown(
        lines_df.select("line", members.alias("tokens")),
        **{name: bind_once(tokens[name], parser) for name, parser in parsers.items()},
    )

    def format_error(name: str) -> Column:
        has_wrong_type = tokens[name].isNotNull() & F.isnull(name)
        value_error = _field_error(name) if name in PROFILE_RANGES else None
        return F.concat(
            F.lit(f"{name}:"),
            F.when(has_wrong_type, "wrong_type").otherwise(value_error),
        )

    field_errors = F.sort_array(F.array_compact(F.array(*map(format_error, parsers))))
    errors = F.when(F.isnull("tokens"), F.lit(["line:malformed"])).otherwise(
        field_errors
    )
    return parsed_df.select("line", *parsers, errors.alias("faults"))


def derive_profile_features(profiles_df: DataFrame) -> DataFrame:
    """Derive the 15 model features from valid profiles, keeping the reported average unchanged."""
    transaction_count = F.greatest(
        F.floor(F.col("frequency") * ASSUMED_MONTHS), F.lit(1)
    )
    base_features = {
        TRANSACTION_COUNT_COL: transaction_count,
        TOTAL_AMOUNT_COL: F.col("avg_amount") * transaction_count,
        DAYS_SINCE_LAST_COL: F.col("recency"),
        DAYS_SINCE_FIRST_COL: F.col("recency") + ASSUMED_DAYS,
    }
    return with_derived_features(profiles_df.withColumns(base_features))


def assess(
    profiles_df: DataFrame,
    model: Scorer,
    policy: CreditPolicy = STANDARD_POLICY,
    keep: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Return a credit decision for each valid profile; ``pd`` is the probability of default."""
    return _with_credit_decision(
        filter_valid_profiles(profiles_df), model, policy
    ).select(*keep, *DECISION_COLUMNS)


def assess_json_lines(
    lines_df: DataFrame, model: Scorer, policy: CreditPolicy = STANDARD_POLICY
) -> DataFrame:
    """Score each JSON ``line``: return request_id, status, faults, and the decision or rejected line."""
    is_valid = F.size("faults") == 0
    masked_fields = {name: F.when(is_valid, F.col(name)) for name in PROFILE_RANGES}
    return _with_credit_decision(
        parse_profiles(lines_df).withColumns(masked_fields), model, policy
    ).select(
        "request_id",
        F.when(is_valid, STATUS_ASSESSED).otherwise(REJECTED).alias("status"),
        "faults",
        *(F.when(is_valid, F.col(name)).alias(name) for name in DECISION_COLUMNS),
        F.when(~is_valid, F.col("line")).alias("line"),
    )


def split_outcomes(outcomes_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`assess_json_lines` output into (decisions, rejects); each line is in exactly one."""
    is_assessed = F.col("status") == STATUS_ASSESSED
    return (
        outcomes_df.filter(is_assessed).select("request_id", *DECISION_COLUMNS),
        outcomes_df.filter(~is_assessed).select("request_id", "faults", "line"),
    )


def _with_credit_decision(
    profiles_df: DataFrame, model: Scorer, policy: CreditPolicy
) -> DataFrame:
    decisions_df = with_credit_decisions(
        derive_profile_features(_fill_missing_customer_id(profiles_df)), model, policy
    )
    return decisions_df.withColumns(
        dict.fromkeys(("risk_score", "pd"), F.col("risk_probability"))
    )


def _field_error(name: str) -> Column:
    value, (low, high) = finite(name), PROFILE_RANGES[name]
    range_error = F.when(value < low, "too_low").when(value > high, "too_high")
    return range_error.when(value.isNull(), "missing")


def _all_in_range() -> Column:
    """Check that all fields are in range. NaN and infinity fail: Spark orders them outside finite values."""
    return reduce(
        and_, (F.col(name).between(*bounds) for name, bounds in PROFILE_RANGES.items())
    )


def _fill_missing_customer_id(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.fillna(DEFAULT_CUSTOMER_ID, ["customer_id"])

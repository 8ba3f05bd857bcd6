"""Transaction-level cleaning and feature encoding in DuckDB SQL."""

from creditloom.plans.inputs_sql import (
    PAYMENTS_WITH_FEATURES,
    HISTORY_FILTER,
    PAYMENTS,
    parse_timestamp,
)

_REPAIRED_TIME = parse_timestamp("ltrim(start_time, '0')")


def _mode(column: str, source: str) -> str:
    return f"""(SELECT {column} FROM {source} WHERE {column} IS NOT NULL
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


def encode_rows_query(key: str, source: str) -> str:
    """Build a query that encodes ``source`` using statistics from the ``history`` table."""

    def z_score(column: str) -> str:
        imputed = f"coalesce({column}, (SELECT median({column}) FROM history))"
        mean, stddev = (
            f"(SELECT {agg}({imputed}) FROM history)" for agg in ("avg", "stddev_pop")
        )
        has_variance = f"(SELECT min({column}) < max({column}) FROM history)"
        return f"if({has_variance}, ({imputed} - {mean}) / {stddev}, 0)"

    def categories(column: str) -> str:
        subquery = f"SELECT list(DISTINCT {column} ORDER BY {column}) FROM history WHERE {column} NOT NULL"
        return f"coalesce(({subquery}), [])"

    return f"""
SELECT {key}, amount_z, value_z, hour_z,
       [(known = channel)::INT FOR known IN channels] AS channel_onehot,
       [(known = category)::INT FOR known IN categories] AS category_onehot
FROM (SELECT {key}, {z_score("amount")} AS amount_z, {z_score("txn_value")} AS value_z,
             {z_score("transaction_hour")} AS hour_z,
             coalesce(channel_id, {_mode("channel_id", "history")}) AS channel,
             coalesce(product_category, {_mode("product_category", "history")}) AS category,
             {categories("channel_id")} AS channels, {categories("product_category")} AS categories
      FROM {source})
"""


def _fit_transform_query(fit_filter: str, transform_filter: str) -> str:
    """Build a query that fits on ``fit_filter`` rows and encodes ``transform_filter`` rows."""
    return f"""
WITH {PAYMENTS_WITH_FEATURES}, history AS MATERIALIZED (SELECT * FROM featured WHERE {fit_filter})
{encode_rows_query("transaction_id", f"featured WHERE {transform_filter}")}"""


TIME_VALIDITY_REPORT = f"""
WITH {PAYMENTS},
    judged AS (
        SELECT *, CASE WHEN started_at IS NOT NULL THEN 'valid'
                       WHEN coalesce(start_time, '') = '' THEN 'absent'
                       WHEN {_REPAIRED_TIME} IS NOT NULL THEN 'zero_padded'
                       ELSE 'invalid' END AS time_status
        FROM payments)
SELECT time_status, count(transaction_id) AS row_count,
       100 * count(transaction_id) / (SELECT nullif(count(*), 0) FROM payments) AS row_percent,
       count(DISTINCT customer_id) AS customer_count, coalesce(fsum(amount), 0) AS amount_sum
FROM unnest(['valid', 'absent', 'zero_padded', 'invalid']) AS statuses(time_status)
LEFT JOIN judged USING (time_status) GROUP BY time_status
"""

TRANSACTION_FEATURES = f"""
WITH {PAYMENTS_WITH_FEATURES}
SELECT transaction_id, started_at, transaction_hour, transaction_day, transaction_dayofweek,
       is_weekend, is_business_hours, amount_abs, is_credit
FROM featured
"""

REPAIR_DATES_TO_EPOCH_DAYS = f"""
WITH dated AS (
    SELECT transaction_id, ({_REPAIRED_TIME})::DATE - DATE '1970-01-01' AS day_no
    FROM raw_transactions)
SELECT transaction_id, coalesce(day_no, (SELECT median(day_no) FROM dated))::DOUBLE AS epoch_days,
       day_no IS NULL AS was_filled
FROM dated
"""

IMPUTE_TRANSACTIONS = f"""
WITH {PAYMENTS}
SELECT transaction_id, coalesce(p.amount, (SELECT median(amount) FROM payments)) AS amount,
       coalesce(p.amount, (SELECT favg(amount) FROM payments)) AS amount_by_mean,
       coalesce(p.txn_value, (SELECT median(txn_value) FROM payments)) AS txn_value,
       coalesce(p.channel_id, {_mode("channel_id", "payments")}) AS channel_id,
       coalesce(p.product_category, {_mode("product_category", "payments")}) AS product_category,
       (p.amount IS NULL)::INT + (p.txn_value IS NULL)::INT + (p.channel_id IS NULL)::INT
           + (p.product_category IS NULL)::INT AS gap_count
FROM payments AS p
"""

ENCODE_TRANSACTIONS = _fit_transform_query("true", "true")

ENCODE_NEW_TRANSACTIONS = _fit_transform_query(HISTORY_FILTER, f"NOT {HISTORY_FILTER}")

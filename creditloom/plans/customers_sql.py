"""DuckDB SQL queries for the per-customer tables."""

from creditloom.plans.inputs_sql import (
    AMOUNT_SUM,
    CUSTOMER_FEATURES,
    FEATURE_FORMULAS,
    FEATURE_NAMES,
    PAYMENTS,
    PAYMENTS_BY_MONTH_END,
    full_days_between,
)

_AGGREGATE_EXPRS = f"""
    customer_id, {AMOUNT_SUM} AS total_amount, favg(amount) AS avg_amount,
    stddev_samp(amount) AS std_amount, count(amount) AS transaction_count,
    min(started_at) AS first_transaction, max(started_at) AS last_transaction"""

RFM_TABLE = f"""{PAYMENTS},
    rfm AS (
        SELECT customer_id, max(started_at) AS last_transaction,
               {full_days_between("max(started_at)", "(SELECT max(started_at) FROM payments)")} AS recency,
               count(amount) AS frequency, {AMOUNT_SUM} AS monetary
        FROM payments WHERE customer_id IS NOT NULL AND started_at IS NOT NULL
        GROUP BY customer_id)"""

BUILD_CUSTOMER_AGGREGATES = f"""
WITH {PAYMENTS}
SELECT {_AGGREGATE_EXPRS} FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MERGE_CUSTOMER_AGGREGATES = f"""
WITH {PAYMENTS}
SELECT {_AGGREGATE_EXPRS}, count(DISTINCT date_trunc('month', loaded_at)) AS load_count
FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

MODELING_DATASET = f"""
SELECT aggregates.*, coalesce(risk_labels.is_high_risk, 0) AS is_high_risk,
       risk_labels.is_high_risk IS NOT NULL AS has_label
FROM ({BUILD_CUSTOMER_AGGREGATES}) AS aggregates LEFT JOIN risk_labels USING (customer_id)
"""

CUSTOMER_RFM = f"WITH {RFM_TABLE} SELECT * EXCLUDE (last_transaction) FROM rfm"

RFM_MONTHLY_SNAPSHOTS = f"""
WITH {PAYMENTS_BY_MONTH_END}
SELECT customer_id, month_start, {full_days_between("max(started_at)", "max(as_of)")} AS recency,
       count(amount) AS frequency, {AMOUNT_SUM} AS monetary
FROM seen WHERE customer_id IS NOT NULL GROUP BY customer_id, month_start
"""

CUSTOMER_BEHAVIOUR_PROFILES = f"""
WITH {PAYMENTS},
    usable AS (
        SELECT *, max(started_at) OVER () AS as_of
        FROM payments WHERE started_at IS NOT NULL AND amount IS NOT NULL)
SELECT customer_id, {full_days_between("max(started_at)", "max(as_of)")}::DOUBLE AS recency,
       30 * count(*) / greatest({full_days_between("min(started_at)", "max(as_of)")}, 30) AS frequency,
       least(coalesce(stddev_samp(abs(amount)) / nullif(favg(abs(amount)), 0), 0), 1)
           AS monetary_volatility,
       favg(abs(amount)) AS avg_amount, avg((isodow(started_at) >= 6)::INT) AS weekend_ratio
FROM usable WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CUSTOMER_MODEL_FEATURES = f"""
WITH {CUSTOMER_FEATURES}
SELECT *, ['very_low', 'low', 'medium', 'high'][amount_category_code::INT + 1] AS amount_category,
       ['few', 'moderate', 'many', 'very_many'][tx_count_category_code::INT + 1]
           AS tx_count_category
FROM book
"""

STRONG_FEATURE_CORRELATIONS = f"""
WITH {CUSTOMER_FEATURES},
    cells AS MATERIALIZED (
        SELECT customer_id, unnest(range(15)) AS place, unnest({list(FEATURE_FORMULAS)}) AS feature,
               unnest([{FEATURE_NAMES}]) AS x
        FROM book)
SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS pearson_r
FROM cells AS a JOIN cells AS b USING (customer_id) WHERE a.place < b.place
GROUP BY ALL HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x) AND abs(corr(a.x, b.x)) > 0.5
"""

"""DuckDB SQL queries for Weight of Evidence (WoE) and Information Value (IV)."""

from collections.abc import Sequence

from creditloom.plans.inputs_sql import (
    CUSTOMER_FEATURES,
    FEATURE_FORMULAS,
    PAYMENTS_WITH_FEATURES,
    HISTORY_FILTER,
)

_CONTINUOUS_FEATURES = (
    "amount",
    "txn_value",
    "transaction_hour",
    "transaction_dayofweek",
    "amount_abs",
)
_NUMERIC_FEATURES = (
    *_CONTINUOUS_FEATURES,
    "is_weekend",
    "is_credit",
    "country_code",
    "pricing_strategy",
)
_FEATURES = (
    "amount",
    "txn_value",
    "transaction_hour",
    "transaction_dayofweek",
    "is_weekend",
    "amount_abs",
    "is_credit",
    "channel_id",
    "product_category",
    "country_code",
    "provider_id",
    "pricing_strategy",
)

QUINTILE_EDGES = (
    "list_sort(list_distinct(quantile_cont(x, [0, 0.2, 0.4, 0.6, 0.8, 1])))"
)
_EQUAL_WIDTH_EDGES = "list_sort(list_distinct([min(x) + (max(x) - min(x)) * step / 5 FOR step IN range(6)]))"
_IV_STRENGTH_EXPR = """CASE WHEN iv < 0.02 THEN 'Not predictive' WHEN iv < 0.1 THEN 'Weak'
                    WHEN iv < 0.3 THEN 'Medium' ELSE 'Strong' END AS strength"""
_FRAUD_TARGET_QUERY = (
    "SELECT *, if(fraud_result IN (0, 1), fraud_result, NULL) AS target FROM featured"
)


def _woe_ctes(
    source_query: str,
    features: Sequence[str] = _FEATURES,
    numeric: Sequence[str] = _NUMERIC_FEATURES,
    edges: str = QUINTILE_EDGES,
    fitted: str = "true",
) -> str:
    """Build the CTEs ``binned`` (one row per source row and feature) and ``evidence`` (per bin)."""
    numeric_exprs = ", ".join(
        f"{name}::DOUBLE" if name in numeric else "NULL" for name in features
    )
    categorical_exprs = ", ".join(
        "NULL::TEXT" if name in numeric else f"{name}::TEXT" for name in features
    )
    return f"""
    targeted AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({source_query})),
    cells AS MATERIALIZED (
        SELECT row_no, target, {fitted} AS fitted, unnest({list(features)}) AS feature,
               unnest([{numeric_exprs}]) AS x, unnest([{categorical_exprs}]) AS category
        FROM targeted),
    cuts AS (SELECT feature, {edges} AS edges FROM cells WHERE fitted GROUP BY feature),
    binned AS MATERIALIZED (
        SELECT *, coalesce(category, bin_no::TEXT, 'MISSING') AS bin
        FROM (SELECT *, CASE WHEN x IS NOT NULL
                        THEN coalesce(len([edge FOR edge IN edges[2:-2] IF edge < x]), 0)
                        END AS bin_no
              FROM cells LEFT JOIN cuts USING (feature))),
    shares AS (
        SELECT feature, bin, any_value(edges[bin_no + 1]) AS lower_edge,
               coalesce(any_value(edges[bin_no + 2]), lower_edge) AS upper_edge, count(*) AS total,
               count(*) FILTER (target = 0) AS good, count(*) FILTER (target = 1) AS bad,
               good / nullif(sum(good) OVER (PARTITION BY feature), 0) AS pct_good,
               bad / nullif(sum(bad) OVER (PARTITION BY feature), 0) AS pct_bad
        FROM binned WHERE fitted AND target IS NOT NULL GROUP BY feature, bin),
    evidence AS (
        SELECT *, ln((pct_good + 1e-10) / (pct_bad + 1e-10)) AS woe,
               (pct_good - pct_bad) * woe AS iv_component
        FROM shares)"""


def _woe_table_query(ctes: str) -> str:
    return f"WITH {PAYMENTS_WITH_FEATURES}, {ctes} SELECT * FROM evidence WHERE woe IS NOT NULL"


_WOE_COLUMN_EXPRS = ", ".join(
    f"coalesce(max(woe) FILTER (feature = '{name}'), 0) AS {name}_woe"
    for name in _FEATURES
)
_WOE_ENCODED_CTE = f"""
    codes AS (
        SELECT row_no, {_WOE_COLUMN_EXPRS}
        FROM binned LEFT JOIN evidence USING (feature, bin) GROUP BY row_no)"""


def woe_encoding_ctes(source_query: str) -> str:
    """Build the CTEs ``targeted`` (source rows) and ``codes`` (WoE values), keyed by row_no."""
    return f"{_woe_ctes(source_query)}, {_WOE_ENCODED_CTE}"


WOE_TABLE = _woe_table_query(_woe_ctes(_FRAUD_TARGET_QUERY))

WOE_EQUAL_WIDTH_TABLE = _woe_table_query(
    _woe_ctes(_FRAUD_TARGET_QUERY, _NUMERIC_FEATURES, edges=_EQUAL_WIDTH_EDGES)
)

WOE_BY_CUSTOMER_LABEL = _woe_table_query(
    _woe_ctes(
        "SELECT *, is_high_risk AS target FROM featured JOIN risk_labels USING (customer_id)",
        numeric=_CONTINUOUS_FEATURES,
    )
)

INFORMATION_VALUE_RANKING = f"""
WITH {PAYMENTS_WITH_FEATURES}, {_woe_ctes(_FRAUD_TARGET_QUERY)}
SELECT feature, if(feature IN {_NUMERIC_FEATURES}, 'Numerical', 'Categorical') AS feature_type, iv,
       {_IV_STRENGTH_EXPR}, row_number() OVER (ORDER BY round(iv, 9) DESC, feature)::INT AS iv_rank,
       CASE WHEN iv >= 0.02 THEN feature || '_woe' END AS selected_name
FROM (SELECT feature, coalesce(sum(iv_component), 0) AS iv
      FROM unnest({list(_FEATURES)}) AS candidates(feature) LEFT JOIN evidence USING (feature)
      GROUP BY feature)
"""

BUILD_WOE_DATASET = f"""
WITH {PAYMENTS_WITH_FEATURES}, {woe_encoding_ctes(_FRAUD_TARGET_QUERY)}
SELECT transaction_id, customer_id, target AS is_high_risk, codes.* EXCLUDE (row_no)
FROM targeted JOIN codes USING (row_no)
"""

WOE_ENCODE_NEW_TRANSACTIONS = f"""
WITH {PAYMENTS_WITH_FEATURES}, {_woe_ctes(_FRAUD_TARGET_QUERY, fitted=HISTORY_FILTER)}, {_WOE_ENCODED_CTE}
SELECT transaction_id, codes.* EXCLUDE (row_no)
FROM targeted JOIN codes USING (row_no) WHERE NOT {HISTORY_FILTER}
"""

_LABELLED_CUSTOMERS_QUERY = (
    "SELECT *, is_high_risk AS target FROM book JOIN risk_labels USING (customer_id)"
)

CUSTOMER_FEATURE_IV = f"""
WITH {CUSTOMER_FEATURES}, {_woe_ctes(_LABELLED_CUSTOMERS_QUERY, FEATURE_FORMULAS, FEATURE_FORMULAS)}
SELECT feature, count(bin)::INT AS bin_count, coalesce(sum(iv_component), 0) AS iv, {_IV_STRENGTH_EXPR}
FROM unnest({list(FEATURE_FORMULAS)}) AS candidates(feature) LEFT JOIN evidence USING (feature)
GROUP BY feature
"""

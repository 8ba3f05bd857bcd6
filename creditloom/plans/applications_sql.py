"""DuckDB SQL queries for validating, scoring and pricing credit applications."""

from creditloom.plans.inputs_sql import (
    DERIVED_FEATURES,
    FEATURE_FORMULAS,
    FEATURE_NAMES,
    OFFER_EXPRS,
    band,
    finite,
    number,
    probabilities_cte,
)

_REQUIRED_FIELD_ALIASES = {
    "total_amount": "total",
    "transaction_count": "n",
    "days_since_last_transaction": "last_age",
    "days_since_first_transaction": "first_age",
}
_INTEGER_FIELDS = (
    "transaction_count",
    "active_recently",
    "amount_category_code",
    "tx_count_category_code",
)
_SUPPLIED_FEATURE_EXPRS = ", ".join(
    f"max(figure) FILTER (field_name = '{name}') AS {_REQUIRED_FIELD_ALIASES.get(name, f'sent_{name}')}"
    for name in FEATURE_FORMULAS
)
_COMPLETED_FEATURE_EXPRS = ", ".join(
    f"coalesce({_REQUIRED_FIELD_ALIASES.get(name, f'sent_{name}')}, ({formula})::DOUBLE) AS {name}"
    for name, formula in FEATURE_FORMULAS.items()
)
# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject them outside strings.
_JSON_OBJECT_EXPR = r"""
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
    THEN body ELSE NULL END"""


def _parsed_record_ctes(source_query: str) -> str:
    """Build the ``faults`` and ``applicants`` CTEs from a query returning record_id and body."""
    return f"""
    records AS MATERIALIZED (SELECT record_id, {_JSON_OBJECT_EXPR} AS object FROM ({source_query})),
    members AS (
        SELECT record_id, member.key AS field_name,
               arg_max_null(member.value, member.id) AS token
        FROM records, json_each(object) AS member GROUP BY ALL),
    fields AS MATERIALIZED (
        SELECT record_id, field_name, coalesce(json_type(token), 'NULL') AS kind,
               token ->> '$' AS spelled,
               if(kind = 'BOOLEAN', (spelled = 'true')::DOUBLE, {number("spelled")}) AS figure
        FROM (SELECT record_id, unnest({["CustomerId", *FEATURE_FORMULAS]}) AS field_name
              FROM records WHERE object IS NOT NULL)
        LEFT JOIN members USING (record_id, field_name)),
    faults AS MATERIALIZED (
        SELECT record_id, 'body' AS field_name, 'malformed' AS problem
        FROM records WHERE object IS NULL
        UNION ALL
        SELECT record_id, field_name,
               CASE WHEN kind = 'NULL'
                        THEN if(field_name IN {("CustomerId", *_REQUIRED_FIELD_ALIASES)}, 'missing', NULL)
                    WHEN field_name = 'CustomerId' THEN if(kind = 'VARCHAR', NULL, 'wrong_type')
                    WHEN figure IS NULL OR (field_name IN {_INTEGER_FIELDS} AND figure <> floor(figure))
                        THEN 'wrong_type' END AS problem
        FROM fields WHERE problem IS NOT NULL),
    applicants AS MATERIALIZED (
        SELECT record_id, customer_id, {_COMPLETED_FEATURE_EXPRS}, supplied_count
        FROM (SELECT record_id, max(spelled) FILTER (field_name = 'CustomerId') AS customer_id,
                     {_SUPPLIED_FEATURE_EXPRS}, (count(figure) FILTER (field_name <> 'CustomerId') - 4)::INT
                         AS supplied_count
              FROM fields ANTI JOIN faults USING (record_id) GROUP BY record_id))"""


_SCORED_APPLICANTS = f"""{probabilities_cte("applicants", "record_id")},
    scored AS (
        SELECT record_id, customer_id, p FROM applicants JOIN probabilities ON id = record_id)"""

PREDICTION_EXPRS = f"""
    if(p IS NULL, 'rejected', 'scored') AS status, customer_id, p AS risk_probability,
    p >= 0.5 AS is_high_risk, {band("p")} AS risk_category"""

REQUEST_RECORDS = _parsed_record_ctes(
    "SELECT request_id AS record_id, body FROM score_requests"
)

SCORED_REQUESTS = f"{REQUEST_RECORDS}, {_SCORED_APPLICANTS}"

_PROFILE_ERRORS = f"""
    answers AS (
        SELECT request_id, coalesce(customer_id, 'DASHBOARD_USER') AS customer_id,
               unnest(['recency', 'frequency', 'monetary_volatility', 'avg_amount',
                       'weekend_ratio']) AS field_name,
               unnest([recency, frequency, monetary_volatility, avg_amount, weekend_ratio]) AS x,
               unnest([365, 100, 1, NULL, 1]) AS highest
        FROM profile_requests),
    form_faults AS (
        SELECT request_id, field_name, customer_id,
               CASE WHEN {finite("x")} IS NULL THEN 'missing' WHEN x < 0 THEN 'too_low'
                    WHEN x > highest THEN 'too_high' END AS problem,
               {finite("x")} AS given_value
        FROM answers WHERE problem IS NOT NULL)"""

PROFILE_DECISIONS = f"""{_PROFILE_ERRORS},
    forms AS MATERIALIZED (
        SELECT request_id, received_at, customer_id, {DERIVED_FEATURES}
        FROM (SELECT request_id, received_at, customer_id, greatest(floor(6 * frequency), 1) AS n,
                     avg_amount * n AS total, recency AS last_age, recency + 180 AS first_age
              FROM profile_requests ANTI JOIN form_faults USING (request_id))),
    {probabilities_cte("forms", "request_id")},
    decisions AS (
        SELECT request_id, received_at, customer_id, p AS risk_score, {OFFER_EXPRS}
        FROM forms JOIN probabilities ON id = request_id)"""

VALIDATE_SCORE_REQUESTS = f"""
WITH {REQUEST_RECORDS} SELECT record_id AS request_id, field_name, problem FROM faults
"""

COMPLETE_REQUEST_FEATURES = f"""
WITH {REQUEST_RECORDS}
SELECT record_id AS request_id, customer_id, {FEATURE_NAMES}, supplied_count FROM applicants
"""

SCORE_SINGLE_REQUESTS = f"""
WITH RECURSIVE {SCORED_REQUESTS}
SELECT request_id, {PREDICTION_EXPRS} FROM score_requests LEFT JOIN scored ON record_id = request_id
"""

SCORE_BATCH_REQUESTS = f"""
WITH RECURSIVE
    batches AS MATERIALIZED (
        SELECT batch_id, CASE WHEN json_type(listed) = 'ARRAY' THEN listed -> '$[*]' END AS elements
        FROM (SELECT batch_id, ({_JSON_OBJECT_EXPR}) -> '$.customers' AS listed FROM batch_requests)),
    items AS MATERIALIZED (
        SELECT *, row_number() OVER () AS record_id
        FROM (SELECT batch_id, generate_subscripts(elements, 1)::INT AS item_no,
                     unnest(elements)::TEXT AS body
              FROM batches)),
    {_parsed_record_ctes("SELECT * FROM items")}, {_SCORED_APPLICANTS},
    outcomes AS (
        SELECT batch_id, item_no, {PREDICTION_EXPRS} FROM items LEFT JOIN scored USING (record_id)
        UNION ALL BY NAME
        SELECT batch_id, 0 AS item_no, if(elements IS NULL, 'unreadable', 'empty') AS status
        FROM batches WHERE coalesce(len(elements), 0) = 0)
SELECT *, count(*) FILTER (item_no > 0) OVER batch AS total_customers,
       count(*) FILTER (is_high_risk) OVER batch AS high_risk_count,
       count(*) FILTER (status = 'rejected') OVER batch AS rejected_count
FROM outcomes WINDOW batch AS (PARTITION BY batch_id)
"""

VALIDATE_PROFILES = f"WITH {_PROFILE_ERRORS} SELECT * FROM form_faults"

ASSESS_PROFILES = f"""
WITH RECURSIVE {PROFILE_DECISIONS}
SELECT request_id, coalesce(customer_id, 'DASHBOARD_USER') AS customer_id, risk_score, category,
       credit_limit, risk_score AS pd, interest_rate, expected_loss
FROM decisions
"""

DECISION_REPORT = f"""
SELECT request_id, customer_id, category, {band("risk_score", 0.33, 0.67)} AS display_category,
       display_category <> category AS band_differs,
       printf('%.1f%%', 100 * risk_score) AS risk_text,
       printf('%.1f%%', interest_rate) AS rate_text,
       printf('UGX %,d', round_even(credit_limit, 0)::BIGINT) AS limit_text,
       printf('UGX %,d', round_even(expected_loss, 0)::BIGINT) AS loss_text
FROM ({ASSESS_PROFILES})
"""

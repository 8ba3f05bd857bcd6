"""Customer portfolio scoring in DuckDB SQL."""

from creditloom.plans.inputs_sql import (
    AMOUNT_SUM,
    CUSTOMER_FEATURES,
    DERIVED_FEATURES,
    OFFER_EXPRS,
    PAYMENTS_BY_MONTH_END,
    band,
    model_inputs_cte,
    probabilities_cte,
)

_CUSTOMER_DECISIONS = f"""{CUSTOMER_FEATURES}, {probabilities_cte("book", "customer_id")},
    decisions AS MATERIALIZED (
        SELECT customer_id, p AS risk_probability, p >= 0.5 AS is_high_risk, {OFFER_EXPRS}
        FROM book JOIN probabilities ON id = customer_id)"""

SCORE_CUSTOMER_BOOK = f"WITH RECURSIVE {_CUSTOMER_DECISIONS} SELECT * FROM decisions"

BACKFILL_RISK_HISTORY = f"""
WITH RECURSIVE {PAYMENTS_BY_MONTH_END},
    month_ends AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, customer_id, month_start, {DERIVED_FEATURES}
        FROM (SELECT customer_id, month_start, {AMOUNT_SUM} AS total, count(amount) AS n,
                     max(as_of)::DATE - max(started_at)::DATE AS last_age,
                     max(as_of)::DATE - min(started_at)::DATE AS first_age
              FROM seen WHERE customer_id IS NOT NULL GROUP BY customer_id, month_start)),
    {probabilities_cte("month_ends", "row_no")}
SELECT customer_id, month_start, p AS risk_probability, category,
       lag(category) OVER (PARTITION BY customer_id ORDER BY month_start) AS previous_category,
       credit_limit, expected_loss
FROM (SELECT *, {OFFER_EXPRS} FROM month_ends JOIN probabilities ON id = row_no)
"""

PORTFOLIO_EXPECTED_LOSS = f"""
WITH RECURSIVE {_CUSTOMER_DECISIONS}
SELECT coalesce(decisions.category, 'All') AS category, count(*) AS customer_count,
       count(*) FILTER (is_high_risk) AS high_risk_count, avg(risk_probability) AS mean_pd,
       sum(credit_limit) AS total_limit, sum(expected_loss) AS total_expected_loss,
       sum(interest_rate * credit_limit) / sum(credit_limit) AS mean_interest_rate
FROM decisions GROUP BY ROLLUP (decisions.category) HAVING count(*) > 0
"""

EXTREME_CUSTOMERS = f"""
WITH RECURSIVE {_CUSTOMER_DECISIONS}
SELECT extreme, customer_id, risk_probability
FROM decisions, (VALUES ('highest', -1), ('lowest', 1)) AS ends(extreme, direction)
QUALIFY row_number() OVER (
    PARTITION BY extreme ORDER BY direction * risk_probability, customer_id) = 1
"""

CONFIDENT_EXAMPLES = f"""
WITH RECURSIVE {_CUSTOMER_DECISIONS},
    judged AS (
        SELECT *, if(example = 'high_risk', risk_probability > 0.8, risk_probability < 0.2) AS fits
        FROM decisions, (VALUES ('high_risk', 1), ('low_risk', 2)) AS examples(example, stand_in))
SELECT example, customer_id, risk_probability,
       count(*) FILTER (fits) OVER (PARTITION BY example) AS candidate_count,
       candidate_count = 0 AS is_fallback
FROM judged
QUALIFY row_number() OVER (PARTITION BY example ORDER BY fits DESC, customer_id)
    = if(is_fallback, stand_in, 1)
"""

ALIGN_MODEL_INPUTS = f"""
WITH {CUSTOMER_FEATURES}, {model_inputs_cte("book", "customer_id")}
SELECT id AS customer_id, model_name, (place - 1)::INT AS input_no, feature, raw_value, input_value
FROM inputs
"""

RESCORE_WITH_SAVED_MODELS = f"""
WITH RECURSIVE {CUSTOMER_FEATURES}, {probabilities_cte("book", "customer_id", models="true")}
SELECT id AS customer_id, model_name, p AS risk_probability, {band("p")} AS risk_category
FROM probabilities
"""

"""DuckDB reference queries for each streaming job's output after all input is processed."""

from creditloom.plans.applications_sql import (
    ASSESS_PROFILES,
    PROFILE_DECISIONS,
    PREDICTION_EXPRS,
    SCORED_REQUESTS,
)
from creditloom.plans.customers_sql import RFM_TABLE

STREAM_SCORE_REQUESTS = f"""
WITH RECURSIVE {SCORED_REQUESTS}
SELECT request_id, received_at, {PREDICTION_EXPRS}
FROM score_requests LEFT JOIN scored ON record_id = request_id
"""

STREAM_ASSESS_PROFILES = ASSESS_PROFILES

STREAM_LATEST_DECISIONS = f"""
WITH RECURSIVE {PROFILE_DECISIONS}
SELECT customer_id, * EXCLUDE (customer_id), count(*) OVER applicant AS request_count
FROM decisions WHERE customer_id IS NOT NULL
WINDOW applicant AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (applicant ORDER BY received_at DESC, request_id DESC) = 1
"""

STREAM_DAILY_DECISIONS = f"""
WITH RECURSIVE {PROFILE_DECISIONS}
SELECT received_at::DATE AS received_date, coalesce(decisions.category, 'Rejected') AS category,
       count(*) AS request_count, sum(credit_limit) AS total_limit,
       sum(expected_loss) AS total_expected_loss, avg(risk_score) AS mean_risk_score
FROM profile_requests LEFT JOIN decisions USING (request_id, received_at) GROUP BY ALL
"""

STREAM_CUSTOMER_RFM = f"WITH {RFM_TABLE} SELECT * FROM rfm"

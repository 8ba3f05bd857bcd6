"""The class balance of the training table in DuckDB SQL."""

TRAINING_CLASS_BALANCE = """
WITH counts AS (
    SELECT is_high_risk, count(known.customer_id) AS customer_count,
           count(*) - count(known.customer_id) AS unmatched_count
    FROM risk_labels
    LEFT JOIN (SELECT DISTINCT customer_id FROM raw_transactions) AS known USING (customer_id)
    GROUP BY is_high_risk)
SELECT *, 100 * nullif(customer_count, 0) / sum(customer_count) OVER () AS customer_percent,
       100 / customer_percent / count(*) FILTER (customer_count > 0) OVER () AS class_weight
FROM counts
"""

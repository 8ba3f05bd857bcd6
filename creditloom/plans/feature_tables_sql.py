"""DuckDB reference query for the encoded transactions table."""

from creditloom.plans.evidence_sql import woe_encoding_ctes
from creditloom.plans.inputs_sql import PAYMENTS_WITH_FEATURES
from creditloom.plans.transactions_sql import encode_rows_query

_LABELLED_TRANSACTIONS_QUERY = """
    SELECT *, is_high_risk AS target FROM featured LEFT JOIN risk_labels USING (customer_id)"""

BUILD_FEATURE_TABLES = f"""
WITH {PAYMENTS_WITH_FEATURES}, {woe_encoding_ctes(_LABELLED_TRANSACTIONS_QUERY)}, history AS (FROM featured),
    matrix AS ({encode_rows_query("row_no", "targeted")})
SELECT transaction_id, customer_id, is_high_risk, transaction_hour, transaction_day,
       transaction_dayofweek, is_weekend, is_business_hours, matrix.* EXCLUDE (row_no),
       codes.* EXCLUDE (row_no)
FROM targeted JOIN matrix USING (row_no) JOIN codes USING (row_no)
"""

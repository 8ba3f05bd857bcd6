"""DuckDB reference queries for the exploratory data analysis tables."""

from creditloom.plans.inputs_sql import PAYMENTS, equal_width_bin

_NUMERIC_COLUMNS = [
    "country_code",
    "amount",
    "txn_value",
    "pricing_strategy",
    "fraud_result",
]

_NUMERIC_VALUES = f"""{PAYMENTS},
    cells AS MATERIALIZED (
        SELECT row_no, unnest({_NUMERIC_COLUMNS}) AS column_name,
               unnest([{", ".join(_NUMERIC_COLUMNS)}]) AS x
        FROM (SELECT *, row_number() OVER () AS row_no FROM payments)),
    numbers AS (SELECT column_name, x FROM cells WHERE x IS NOT NULL)"""

_TEXT_COLUMNS = [
    "account_id",
    "customer_id",
    "currency_code",
    "provider_id",
    "product_id",
    "product_category",
    "channel_id",
    "start_time",
    "memo",
]

_TEXT_COUNTS = f"""
    text_counts AS (
        SELECT column_name, category, count(*) AS row_count,
               row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category)::INT
                   AS category_rank
        FROM (SELECT unnest({_TEXT_COLUMNS}) AS column_name,
                     unnest([{", ".join(_TEXT_COLUMNS)}]) AS category
              FROM raw_transactions)
        WHERE category IS NOT NULL GROUP BY column_name, category)"""

_IQR_FENCES = f"""{_NUMERIC_VALUES},
    fences AS (
        SELECT column_name, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, p25 - 1.5 * (p75 - p25) AS lower_fence,
               p75 + 1.5 * (p75 - p25) AS upper_fence
        FROM numbers GROUP BY column_name)"""

EXPLORE_TRANSACTIONS = f"""
WITH {_NUMERIC_VALUES}, {_TEXT_COUNTS}
SELECT column_name, 'numeric' AS kind, count(x) AS value_count, favg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM unnest({_NUMERIC_COLUMNS}) AS measures(column_name) LEFT JOIN numbers USING (column_name)
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, 'text' AS kind, coalesce(sum(row_count), 0)::BIGINT AS value_count,
       count(category) AS distinct_count, arg_min(category, category_rank) AS top_value,
       max(row_count) AS top_count
FROM unnest({_TEXT_COLUMNS}) AS texts(column_name) LEFT JOIN text_counts USING (column_name)
GROUP BY column_name
"""

COLUMN_OVERVIEW = f"""
WITH {PAYMENTS},
    present AS (
        UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (started_at))) FROM payments)
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE value_count),
    types AS (
        SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                            ELSE lower(column_type) END AS data_type
        FROM (DESCRIBE raw_transactions))
SELECT column_name, data_type,
       CASE data_type WHEN 'string' THEN 'text' WHEN 'timestamp' THEN 'time' ELSE 'numeric' END
           AS kind,
       data_type = 'string' AND regexp_matches(lower(column_name), 'date|time|transaction')
           AS is_date_like,
       row_count, row_count - value_count AS missing_count,
       100 * missing_count / nullif(row_count, 0) AS missing_percent,
       row_number() OVER (ORDER BY value_count, column_name)::INT AS missing_rank
FROM types JOIN present USING (column_name)
"""

MEASURE_HISTOGRAMS = f"""
WITH {_NUMERIC_VALUES},
    charts AS (
        SELECT column_name, min(x) AS low, max(x) AS high, if(low = high, 0.5, 0) AS margin,
               unnest(CASE column_name WHEN 'amount' THEN [30, 50, 100]
                                       WHEN 'txn_value' THEN [30, 50] ELSE [30] END) AS bin_count
        FROM numbers GROUP BY column_name),
    counts AS (
        SELECT column_name, bin_count, {equal_width_bin("x", "low", "high", "bin_count")} AS bin_no,
               count(*) AS n
        FROM numbers JOIN charts USING (column_name) GROUP BY ALL)
SELECT column_name, bin_count, bin_no,
       low - margin + (high - low + 2 * margin) * bin_no / bin_count AS lower_edge,
       low - margin + (high - low + 2 * margin) * (bin_no + 1) / bin_count AS upper_edge,
       coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(bin_count))::INT AS bin_no FROM charts)
LEFT JOIN counts USING (column_name, bin_count, bin_no)
"""

AMOUNT_DENSITY = f"""
WITH {_NUMERIC_VALUES},
    shapes AS (
        SELECT column_name, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS low,
               max(x) AS high, unnest(range(200))::INT AS point_no
        FROM numbers WHERE column_name IN ('amount', 'txn_value')
        GROUP BY column_name HAVING min(x) < max(x)),
    grid AS (SELECT *, low + (high - low) * point_no / 199 AS grid_value FROM shapes),
    curves AS (
        SELECT column_name, point_no, grid_value,
               avg(exp(-pow((grid_value - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS exact
        FROM numbers JOIN grid USING (column_name) GROUP BY ALL)
SELECT column_name, point_no, grid_value, if(exact < 1e-100, 0, exact) AS density FROM curves
"""

CATEGORY_COUNTS = f"""
WITH {_TEXT_COUNTS}
SELECT * FROM text_counts QUALIFY count(*) OVER (PARTITION BY column_name) < 20
"""

CORRELATION_MATRIX = f"""
WITH {_NUMERIC_VALUES},
    pairs AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, a.x AS x, b.x AS y
        FROM cells AS a JOIN cells AS b USING (row_no) WHERE a.x IS NOT NULL AND b.x IS NOT NULL)
SELECT column_a, column_b, count(x) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson_r,
       coalesce(column_a <> column_b AND abs(pearson_r) > 0.5, false) AS is_strong
FROM (SELECT column_a, unnest({_NUMERIC_COLUMNS}) AS column_b
      FROM unnest({_NUMERIC_COLUMNS}) AS measures(column_a))
LEFT JOIN pairs USING (column_a, column_b) GROUP BY column_a, column_b
"""

BOX_AND_OUTLIER_SUMMARY = f"""
WITH {_IQR_FENCES}
SELECT fences.*, least(min(x) FILTER (x >= lower_fence), p25) AS lower_whisker,
       greatest(max(x) FILTER (x <= upper_fence), p75) AS upper_whisker,
       count(*) FILTER (x NOT BETWEEN lower_fence AND upper_fence) AS outlier_count,
       100 * outlier_count / (SELECT count(*) FROM payments) AS outlier_percent
FROM fences JOIN numbers USING (column_name)
GROUP BY column_name, p25, p50, p75, lower_fence, upper_fence
"""

OUTLIER_TRANSACTIONS = f"""
WITH {_IQR_FENCES}
SELECT transaction_id, customer_id, column_name, outlier_value,
       if(outlier_value < lower_fence, 'low', 'high') AS side, lower_fence, upper_fence
FROM (SELECT transaction_id, customer_id, unnest(['amount', 'txn_value']) AS column_name,
             unnest([amount, txn_value]) AS outlier_value
      FROM payments)
JOIN fences USING (column_name) WHERE outlier_value NOT BETWEEN lower_fence AND upper_fence
"""

AMOUNT_VALUE_GRID = f"""
WITH {PAYMENTS},
    ranged AS (
        SELECT amount, txn_value, min(amount) OVER () AS x0, max(amount) OVER () AS x1,
               min(txn_value) OVER () AS y0, max(txn_value) OVER () AS y1
        FROM payments WHERE amount IS NOT NULL AND txn_value IS NOT NULL)
SELECT {equal_width_bin("amount", "x0", "x1", "50")} AS amount_bin,
       {equal_width_bin("txn_value", "y0", "y1", "50")} AS value_bin,
       count(*) AS row_count, favg(amount) AS mean_amount, favg(txn_value) AS mean_value
FROM ranged GROUP BY ALL
"""

FRAUD_DISTRIBUTION = """
SELECT fraud_result, count(*) AS row_count, 100 * count(*) / sum(count(*)) OVER () AS row_percent
FROM raw_transactions WHERE fraud_result IS NOT NULL GROUP BY fraud_result
"""

TOP_CUSTOMERS = """
SELECT customer_id, row_number() OVER (ORDER BY count(*) DESC, customer_id)::INT AS customer_rank,
       count(*) AS row_count
FROM raw_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id QUALIFY customer_rank <= 10
"""

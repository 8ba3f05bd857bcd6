"""Shared DuckDB SQL fragments for derived inputs.

Constants and formulas are duplicated on purpose, so the queries check the library independently.
"""

# Model features in default order, as SQL expressions over total, n, last_age and first_age.
FEATURE_FORMULAS = {
    "total_amount": "total",
    "avg_amount": "total / greatest(n, 1)",
    "log_total_amount": "ln(1 + greatest(total, 0))",
    "transaction_count": "n",
    "log_transaction_count": "ln(1 + greatest(n, 0))",
    "avg_txn_size": "total / greatest(n, 1)",
    "days_since_last_transaction": "last_age",
    "days_since_first_transaction": "first_age",
    "transaction_frequency": "n / greatest(first_age - last_age, 1)",
    "avg_days_between_transactions": "greatest(first_age - last_age, 1) / greatest(n, 1)",
    "active_recently": "last_age <= 30",
    "customer_tenure_weeks": "first_age / 7",
    "monetary_per_day": "total / greatest(first_age - last_age, 1)",
    "amount_category_code": "(total > 100)::INT + (total > 500)::INT + (total > 2000)::INT",
    "tx_count_category_code": "(n > 5)::INT + (n > 20)::INT + (n > 50)::INT",
}
FEATURE_NAMES = ", ".join(FEATURE_FORMULAS)
DERIVED_FEATURES = ", ".join(
    f"({sql})::DOUBLE AS {name}" for name, sql in FEATURE_FORMULAS.items()
)


def finite(value: str) -> str:
    """Return SQL that casts a value to double, mapping NaN and infinity to null."""
    return f"CASE WHEN isfinite({value}::DOUBLE) THEN {value}::DOUBLE END"


def number(text: str) -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    pattern = r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *"
    value = finite(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a string as a UTC timestamp, or null if invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        r"(Z|[+-]((0\d|1[0-3]):[0-5]\d|14:00))?)?"
    )
    hours, minutes = (f"try_cast(substr({text}, {pos}, 2) AS INT)" for pos in (21, 24))
    offset = f"coalesce({hours} * 60 + {minutes}, 0) * if(substr({text}, 20, 1) = '-', -1, 1)"
    return f"""
        CASE WHEN regexp_full_match({text}, '{pattern}')
              AND left({text}, 4) BETWEEN '1678' AND '2261'
        THEN try_cast(left({text}, 19) AS TIMESTAMP) - to_minutes({offset}) END"""


def full_days_between(start: str, end: str) -> str:
    """Return SQL for the number of complete 24-hour periods between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) // 86400000000)"


def band(
    probability: str, medium_threshold: float = 0.3, high_threshold: float = 0.7
) -> str:
    """Return SQL that maps a probability to its risk band."""
    return f"""
        CASE WHEN {probability} < {medium_threshold} THEN 'Low'
             WHEN {probability} < {high_threshold} THEN 'Medium'
             WHEN {probability} IS NOT NULL THEN 'High' END"""


def equal_width_bin(value: str, low: str, high: str, num_bins: str) -> str:
    """Return SQL for the index of a value's left-closed, equal-width bin within a range."""
    bin_index = f"least(floor({num_bins} * ({value} - {low}) / ({high} - {low})), {num_bins} - 1)"
    return f"(CASE WHEN {low} = {high} THEN {num_bins} // 2 ELSE {bin_index} END)::INT"


def model_inputs_cte(source: str, key: str) -> str:
    """Build the ``inputs`` CTE, with one row per ``source`` row, saved model and input feature."""
    default_features = list(FEATURE_FORMULAS)
    return f"""
    layouts AS (
        SELECT * EXCLUDE (names), unnest(names) AS feature, generate_subscripts(names, 1) AS place
        FROM (SELECT *, if(len(feature_names) = 0, {default_features}, feature_names) AS names
              FROM saved_models)),
    inputs AS (
        SELECT {key} AS id, model_name, place, feature, coefficients[place] AS coefficient,
               coalesce([{FEATURE_NAMES}][list_position({default_features}, feature)], 0) AS raw_value,
               coalesce((raw_value - scaler_mean[place]) / scaler_scale[place], raw_value)
                   AS input_value
        FROM {source}, layouts)"""


def probabilities_cte(
    source: str, key: str, models: str = "model_name = 'forest'"
) -> str:
    """Build the ``probabilities`` CTE (id, model_name, p). Requires WITH RECURSIVE."""
    return f"""{model_inputs_cte(source, key)},
    vectors AS MATERIALIZED (
        SELECT id, model_name, list(input_value ORDER BY place) AS x,
               sum(coefficient * input_value ORDER BY place) AS linear_sum
        FROM inputs WHERE {models} GROUP BY ALL),
    nodes AS MATERIALIZED (
        SELECT tree_id, generate_subscripts(cover, 1) - 1 AS node,
               unnest(split_feature) AS tested, unnest(threshold) AS cut,
               unnest(left_child) AS low, unnest(right_child) AS high, unnest(leaf_value) AS worth
        FROM saved_trees),
    walk AS (
        SELECT id, model_name, tree_id, 0 AS node FROM vectors JOIN saved_trees USING (model_name)
        UNION ALL
        SELECT id, model_name, tree_id, if(x[tested + 1] <= cut, low, high)
        FROM walk JOIN nodes USING (tree_id, node) JOIN vectors USING (id, model_name)
        WHERE low >= 0),
    tree_sums AS (
        SELECT id, model_name, sum(worth ORDER BY tree_id) AS tree_sum, count(*) AS trees
        FROM walk JOIN nodes USING (tree_id, node) WHERE low < 0 GROUP BY ALL),
    probabilities AS MATERIALIZED (
        SELECT id, model_name, if(exact < 1e-300, 0, exact) AS p
        FROM (SELECT id, model_name,
                     if(model_kind = 'forest', tree_sum / trees,
                        1 / (1 + exp(-intercept - coalesce(tree_sum, linear_sum)))) AS exact
              FROM vectors JOIN saved_models USING (model_name)
              LEFT JOIN tree_sums USING (id, model_name)))"""


# Sum whole cents as decimals so that floating-point error does not make equal totals differ.
AMOUNT_SUM = """
    coalesce(sum(round(amount, 2)::DECIMAL(38, 2))::DOUBLE + fsum(amount - round(amount, 2)), 0)"""

PAYMENTS = f"""
    payments AS MATERIALIZED (
        SELECT * REPLACE ({finite("amount")} AS amount, {finite("txn_value")} AS txn_value),
               {parse_timestamp("start_time")} AS started_at
        FROM raw_transactions)"""

# The ``seen`` CTE holds cumulative monthly snapshots: all payments made up to each month end.
PAYMENTS_BY_MONTH_END = f"""{PAYMENTS},
    months AS (
        SELECT unnest(generate_series(date_trunc('month', min(started_at)), max(started_at),
                                      INTERVAL 1 MONTH))::DATE AS month_start
        FROM payments),
    seen AS (
        SELECT customer_id, month_start, amount, started_at,
               max(started_at) OVER (PARTITION BY month_start) AS as_of
        FROM payments JOIN months ON started_at < month_start + INTERVAL 1 MONTH)"""

PAYMENTS_WITH_FEATURES = f"""{PAYMENTS},
    featured AS MATERIALIZED (
        SELECT *, hour(started_at)::INT AS transaction_hour,
               day(started_at)::INT AS transaction_day,
               (isodow(started_at) - 1)::INT AS transaction_dayofweek,
               if(isodow(started_at) >= 6, 1, 0) AS is_weekend,
               if(hour(started_at) BETWEEN 9 AND 17, 1, 0) AS is_business_hours,
               abs(amount) AS amount_abs, if(amount < 0, 1, 0) AS is_credit
        FROM payments)"""

CUSTOMER_FEATURES = f"""{PAYMENTS},
    ages AS (
        SELECT customer_id, {AMOUNT_SUM} AS total, count(amount) AS n,
               (SELECT max(started_at)::DATE FROM payments) - max(started_at)::DATE AS last_age,
               (SELECT max(started_at)::DATE FROM payments) - min(started_at)::DATE AS first_age
        FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id),
    book AS MATERIALIZED (
        SELECT customer_id, {DERIVED_FEATURES}
        FROM (SELECT * REPLACE (
                  coalesce(last_age, (SELECT median(last_age) FROM ages), 0) AS last_age,
                  coalesce(first_age, (SELECT median(first_age) FROM ages), 0) AS first_age)
              FROM ages))"""

# Credit offer pricing expressions. Require the columns p (risk probability) and avg_amount.
OFFER_EXPRS = f"""
    {band("p")} AS category,
    least(greatest(10 * avg_amount * CASE WHEN p < 0.3 THEN 1.5 WHEN p < 0.7 THEN 1 ELSE 0.5 END,
                   50000), 5000000) AS credit_limit,
    8 + 17 * p AS interest_rate,
    p * credit_limit * 0.5 AS expected_loss"""

HISTORY_FILTER = "loaded_at < TIMESTAMP '2024-10-01'"

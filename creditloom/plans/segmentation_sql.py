"""DuckDB SQL for the segmentation jobs that do not require model fitting."""

from creditloom.plans.customers_sql import RFM_TABLE
from creditloom.plans.inputs_sql import equal_width_bin


def _cap_long_tail(expr: str) -> str:
    median, p99 = (
        f"quantile_cont({expr}::DOUBLE, {quantile}) OVER ()" for quantile in (0.5, 0.99)
    )
    return f"if({p99} > 10 * {median}, least({expr}, {p99}), {expr})::DOUBLE"


def _z_score(expr: str) -> str:
    low, high, mean, stddev = (
        f"{agg}({expr}) OVER ()" for agg in ("min", "max", "avg", "stddev_pop")
    )
    return f"if({low} < {high}, ({expr} - {mean}) / {stddev}, 0)"


def _min_max_scale(expr: str) -> str:
    low = f"min({expr}) OVER ()"
    high = f"max({expr}) OVER ()"
    return f"if({low} < {high}, ({expr} - {low}) / ({high} - {low}), 0)"


def _grid_bin(expr: str) -> str:
    return equal_width_bin(expr, f"min({expr}) OVER ()", f"max({expr}) OVER ()", "50")


_PREPROCESSED_RFM = f"""{RFM_TABLE},
    tamed AS MATERIALIZED (
        SELECT customer_id, {_cap_long_tail("recency")} AS recency,
               {_cap_long_tail("greatest(frequency, 1)")} AS frequency, monetary,
               {_cap_long_tail("abs(monetary)")} AS monetary_abs
        FROM rfm)"""

_CLUSTER_POINTS = f"""{_PREPROCESSED_RFM},
    points AS (
        SELECT *, {_z_score("recency")} AS recency_z,
               {_z_score("ln(1 + frequency)")} AS frequency_z,
               {_z_score("ln(1 + monetary_abs)")} AS monetary_z
        FROM tamed)"""

CLEAN_RFM = f"WITH {_PREPROCESSED_RFM} SELECT * FROM tamed"

RFM_CLUSTER_INPUTS = f"""
WITH {_CLUSTER_POINTS} SELECT customer_id, recency_z, frequency_z, monetary_z FROM points
"""

RANK_FROZEN_SEGMENTS = f"""
WITH {_CLUSTER_POINTS},
    measured AS (
        SELECT *, [pow(recency_z - step, 2) + pow(frequency_z + step, 2) + pow(monetary_z + step, 2)
                   FOR step IN [-1, 0, 1]] AS distances
        FROM points),
    profiles AS (
        SELECT (list_position(distances, list_min(distances)) - 1)::INT AS cluster_no,
               count(*) AS customer_count,
               100 * count(*) / (SELECT count(*) FROM tamed) AS customer_percent,
               favg(recency) AS mean_recency, favg(frequency) AS mean_frequency,
               favg(monetary_abs) AS mean_monetary_abs
        FROM measured GROUP BY 1),
    scaled AS (
        SELECT *, {_min_max_scale("mean_recency")} AS recency_norm,
               {_min_max_scale("mean_frequency")} AS frequency_norm,
               {_min_max_scale("mean_monetary_abs")} AS monetary_norm,
               (recency_norm + (1 - frequency_norm) + (1 - monetary_norm)) / 3 AS risk_score
        FROM profiles)
SELECT *, (row_number() OVER (ORDER BY risk_score DESC, cluster_no) = 1)::INT AS is_high_risk
FROM scaled
"""

RFM_HISTOGRAMS = f"""
WITH {_PREPROCESSED_RFM},
    cells AS (
        SELECT unnest(['recency', 'frequency', 'log_monetary']) AS metric,
               unnest([recency, frequency, ln(1 + monetary_abs)]) AS x
        FROM tamed),
    charts AS (
        SELECT metric, min(x) AS low, max(x) AS high, if(low = high, 0.5, 0) AS margin
        FROM cells GROUP BY metric),
    counts AS (
        SELECT metric, {equal_width_bin("x", "low", "high", "50")} AS bin_no, count(*) AS n
        FROM cells JOIN charts USING (metric) GROUP BY ALL)
SELECT metric, bin_no, low - margin + (high - low + 2 * margin) * bin_no / 50 AS lower_edge,
       low - margin + (high - low + 2 * margin) * (bin_no + 1) / 50 AS upper_edge,
       coalesce(n, 0) AS customer_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM charts)
LEFT JOIN counts USING (metric, bin_no)
"""

RFM_SCATTER_GRID = f"""
WITH {_PREPROCESSED_RFM}
SELECT recency_bin, frequency_bin, count(*) AS customer_count,
       avg(ln(1 + monetary_abs)) AS mean_log_monetary
FROM (SELECT *, {_grid_bin("recency")} AS recency_bin, {_grid_bin("frequency")} AS frequency_bin FROM tamed)
GROUP BY recency_bin, frequency_bin
"""

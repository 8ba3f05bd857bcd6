"""Model quality and drift in DuckDB SQL."""

from creditloom.plans.applications_sql import REQUEST_RECORDS
from creditloom.plans.evidence_sql import QUINTILE_EDGES
from creditloom.plans.inputs_sql import (
    CUSTOMER_FEATURES,
    FEATURE_NAMES,
    band,
    probabilities_cte,
)

_LABELLED_SCORES = """
    scored AS (
        SELECT model_name, date_trunc('month', scored_at)::DATE AS month_start, score,
               is_high_risk AS y
        FROM past_scores JOIN risk_labels USING (customer_id) WHERE isfinite(score))"""
_METRIC_NAMES = "accuracy, precision_score, recall_score, f1_score, roc_auc"
_MODEL_RANK = "row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model_name)::INT AS model_rank"


def _metrics_cte(group_keys: str) -> str:
    """Build the ``metrics`` CTE over ``scored``, with ROC-AUC from the positive-class rank sum."""
    return f"""
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY score)
                  + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2 AS mid_rank
        FROM scored),
    metrics AS (
        SELECT {group_keys}, count(*) AS row_count, avg(score) AS mean_score, avg(y) AS bad_rate,
               count(*) FILTER (score >= 0.5 AND y = 1) AS tp,
               count(*) FILTER (score >= 0.5 AND y = 0) AS fp,
               count(*) FILTER (score < 0.5 AND y = 1) AS fn,
               count(*) FILTER (score < 0.5 AND y = 0) AS tn, (tp + tn) / row_count AS accuracy,
               if(tp = 0, 0, tp / (tp + fp)) AS precision_score,
               if(tp = 0, 0, tp / (tp + fn)) AS recall_score,
               if(tp = 0, 0, 2 / (1 / precision_score + 1 / recall_score)) AS f1_score,
               (sum(mid_rank * y) - sum(y) * (sum(y) + 1) / 2) / nullif(sum(y) * sum(1 - y), 0)
                   AS roc_auc
        FROM ranked GROUP BY {group_keys})"""


CONFUSION_MATRIX = f"""
WITH {_LABELLED_SCORES}
SELECT model_name, actual, count(*) FILTER (y = actual AND score < 0.5) AS predicted_low,
       count(*) FILTER (y = actual AND score >= 0.5) AS predicted_high
FROM scored, (VALUES (0), (1)) AS classes(actual) GROUP BY model_name, actual
"""

ROC_CURVE = f"""
WITH {_LABELLED_SCORES},
    points AS (
        SELECT model_name, row_number() OVER downwards AS point_no, score AS threshold,
               (sum(sum(y)) OVER downwards)::BIGINT AS tp,
               (sum(sum(1 - y)) OVER downwards)::BIGINT AS fp
        FROM scored GROUP BY model_name, score
        WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
        UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM scored)
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model_name), 0) AS tpr,
       fp / nullif(max(fp) OVER (PARTITION BY model_name), 0) AS fpr
FROM points
"""

BEST_CUTOFFS = f"""
SELECT model_name, threshold, tpr, fpr, abs(tpr - fpr) AS ks_statistic, tpr < fpr AS is_inverted
FROM ({ROC_CURVE}) WHERE point_no > 0 AND ks_statistic IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name ORDER BY round(ks_statistic, 12) DESC, point_no) = 1
"""

SCORE_CALIBRATION = f"""
WITH {_LABELLED_SCORES}
SELECT model_name, least(greatest(floor(10 * score), 0), 9)::INT AS score_bin,
       count(*) AS row_count, avg(score) AS mean_score, avg(y) AS bad_rate
FROM scored GROUP BY ALL
"""

MODEL_LEADERBOARD = f"""
WITH {_LABELLED_SCORES}, {_metrics_cte("model_name")}
SELECT model_name, row_count, {_METRIC_NAMES}, {_MODEL_RANK}, model_rank = 1 AS is_champion
FROM metrics
"""

MONTHLY_MODEL_PERFORMANCE = f"""
WITH {_LABELLED_SCORES}, {_metrics_cte("model_name, month_start")}
SELECT model_name, month_start, row_count, mean_score, bad_rate, accuracy, roc_auc FROM metrics
"""

BACKTEST_SAVED_MODELS = f"""
WITH RECURSIVE {CUSTOMER_FEATURES}, {probabilities_cte("book", "customer_id", models="true")},
    scored AS (
        SELECT model_name, p AS score, is_high_risk AS y
        FROM probabilities JOIN risk_labels ON id = customer_id),
    {_metrics_cte("model_name")}
SELECT model_name, coalesce(nullif(len(feature_names), 0), 15)::INT AS num_features, tp, fp, fn, tn,
       {_METRIC_NAMES}, {_MODEL_RANK}
FROM metrics JOIN saved_models USING (model_name)
"""

CHAMPION_CHALLENGER_BANDS = f"""
WITH RECURSIVE {REQUEST_RECORDS}, {probabilities_cte("applicants", "record_id", models="true")}
SELECT other.model_name AS challenger, {band("champion.p")} AS champion_band,
       {band("other.p")} AS challenger_band, count(*) AS request_count,
       count(*) FILTER ((champion.p >= 0.5) <> (other.p >= 0.5)) AS flag_changes,
       avg(abs(champion.p - other.p)) AS mean_gap
FROM probabilities AS champion JOIN probabilities AS other USING (id)
WHERE champion.model_name = 'forest' AND other.model_name <> 'forest' GROUP BY ALL
"""

REQUEST_FEATURE_DRIFT = f"""
WITH {CUSTOMER_FEATURES}, {REQUEST_RECORDS},
    cells AS MATERIALIZED (
        UNPIVOT (SELECT NULL::DATE AS month_start, {FEATURE_NAMES} FROM book
                 UNION ALL
                 SELECT date_trunc('month', received_at)::DATE, {FEATURE_NAMES}
                 FROM applicants JOIN score_requests ON record_id = request_id)
        ON {FEATURE_NAMES} INTO NAME feature VALUE x),
    cuts AS (
        SELECT feature, {QUINTILE_EDGES} AS edges FROM cells WHERE month_start IS NULL
        GROUP BY feature),
    shares AS MATERIALIZED (
        SELECT feature, month_start, bin_no, avg((own_bin = bin_no)::INT) AS part
        FROM (SELECT *, len([edge FOR edge IN edges[2:-2] IF edge < x]) AS own_bin
              FROM cells JOIN cuts USING (feature)), range(5) AS bins(bin_no)
        GROUP BY ALL)
SELECT feature, a.month_start,
       (SELECT count(*) // 15 FROM cells WHERE month_start = a.month_start) AS request_count,
       sum((a.part - b.part) * ln((a.part + 1e-10) / (b.part + 1e-10))) AS drift
FROM shares AS a JOIN shares AS b USING (feature, bin_no)
WHERE a.month_start IS NOT NULL AND b.month_start IS NULL GROUP BY feature, a.month_start
"""

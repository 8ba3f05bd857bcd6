"""Binary classifier evaluation: threshold metrics, ROC curves and ROC-AUC.

The metric functions expect a finite ``score`` and a 0/1 ``is_high_risk`` label. Results are grouped
by ``group_cols``, for example by model or by model and month.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage, merge_group
from creditloom.functions.credit import HIGH_RISK_THRESHOLD
from creditloom.functions.expressions import constant, inline_rows
from creditloom.functions.numbers import (
    clamp,
    equal_width_bin,
    finite,
    ratio_or_zero,
    rounded_sort_key,
)
from creditloom.operators.customers import filter_valid_labels
from creditloom.operators.lookups import lookup_join
from creditloom.operators.ordering import rank_small_table, running_totals

MODEL_GROUP_KEYS = ("model_name",)
CONFUSION_COUNT_COLUMNS = ("tp", "fp", "fn", "tn")
METRIC_COLUMNS = ("accuracy", "precision_score", "recall_score", "f1_score", "roc_auc")


def join_scores_with_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join a score log to labels, keeping rows with a finite score and a valid label."""
    valid_scores = scores.filter(finite("score").isNotNull())
    return lookup_join(valid_scores, filter_valid_labels(labels), "customer_id")


def confusion_matrix(
    scored: DataFrame,
    group_cols: Sequence[str] = MODEL_GROUP_KEYS,
    cutoff: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Count low- and high-risk predictions, with two rows per group: one per ``actual`` label."""
    counts = (
        _with_class_indicators(scored)
        .groupBy(*group_cols)
        .agg(*_confusion_count_exprs(cutoff))
    )
    return counts_to_confusion_matrix(counts, group_cols)


def counts_to_confusion_matrix(
    counts: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Reshape each group's ``CONFUSION_COUNT_COLUMNS`` into the :func:`confusion_matrix` layout."""
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNT_COLUMNS)
    schema = "actual int, predicted_low bigint, predicted_high bigint"
    return counts.select(*group_cols, inline_rows([(0, tn, fp), (1, fn, tp)], schema))


def evaluate(
    scored: DataFrame,
    group_cols: Sequence[str] = MODEL_GROUP_KEYS,
    cutoff: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Compute classification metrics for each group.

    The result has ``row_count``, ``mean_score``, ``bad_rate``, the ``CONFUSION_COUNT_COLUMNS`` and
    the ``METRIC_COLUMNS``. ROC-AUC is exact, counts ties as half, and is null for single-class
    groups. The other metrics treat high risk as the positive class and are 0 where undefined.
    """
    bad, good = F.col("bad"), F.col("good")
    totals = (
        _cumulative_counts_by_threshold(scored, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_confusion_count_exprs(cutoff),
            F.sum((bad + good) * F.col("score")).alias("score_sum"),
            F.sum(good * (F.col("bad_so_far") - bad / 2)).alias("ordered_pairs"),
        )
    )
    tp, fp, fn, tn = map(F.col, CONFUSION_COUNT_COLUMNS)
    row_count = tp + fp + fn + tn
    return totals.select(
        *group_cols,
        row_count.alias("row_count"),
        (F.col("score_sum") / row_count).alias("mean_score"),
        ((tp + fn) / row_count).alias("bad_rate"),
        *CONFUSION_COUNT_COLUMNS,
        ((tp + tn) / row_count).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision_score"),
        ratio_or_zero(tp, tp + fn).alias("recall_score"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
        F.try_divide("ordered_pairs", (tp + fn).cast("double") * (fp + tn)).alias(
            "roc_auc"
        ),
    )


def leaderboard(scored: DataFrame, cutoff: float = HIGH_RISK_THRESHOLD) -> DataFrame:
    """Run :func:`evaluate` per model, adding ``model_rank`` by ROC-AUC and ``is_champion``."""
    metrics = evaluate(scored, MODEL_GROUP_KEYS, cutoff)
    ranked = rank_small_table(
        metrics, "model_rank", F.desc_nulls_last("roc_auc"), "model_name"
    )
    return ranked.withColumn("is_champion", F.col("model_rank") == 1)


def roc_curve(
    scored: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Return one ROC point per distinct score, highest first, with the origin as ``point_no`` 0."""
    fields = ("point_no", "threshold", "tp", "fp")
    source_cols = ("step_so_far", "score", "bad_so_far", "good_so_far")
    point = F.struct(
        *(F.col(source).alias(name) for source, name in zip(source_cols, fields))
    )
    origin = F.struct(
        *(F.lit(value).alias(name) for value, name in zip((0, None, 0, 0), fields))
    )
    points = F.when(F.col("step_so_far") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return (
        _cumulative_counts_by_threshold(scored, group_cols)
        .select(*group_cols, "bad_overall", "good_overall", F.inline(points))
        .select(
            *group_cols,
            *fields,
            F.try_divide("tp", "bad_overall").alias("tpr"),
            F.try_divide("fp", "good_overall").alias("fpr"),
        )
    )


def best_cutoffs(
    scored: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS
) -> DataFrame:
    """Find the threshold that maximizes the absolute difference between TPR and FPR per group.

    That difference is the Kolmogorov-Smirnov statistic, ``ks_statistic``. Ties go to the highest
    threshold, and single-class groups are omitted. ``is_inverted`` is true when FPR exceeds TPR at
    the selected threshold.
    """
    ks_statistic = F.abs(F.col("tpr") - F.col("fpr"))
    point = F.struct(rounded_sort_key(ks_statistic, 12), "threshold", "tpr", "fpr")
    best = (
        roc_curve(scored, group_cols)
        .dropna()
        .groupBy(*group_cols)
        .agg(F.max(point).alias("point"))
    )
    return best.select(
        *group_cols, "point.threshold", "point.tpr", "point.fpr"
    ).withColumns(
        {"ks_statistic": ks_statistic, "is_inverted": F.col("tpr") < F.col("fpr")}
    )


def calibration(
    scored: DataFrame, group_cols: Sequence[str] = MODEL_GROUP_KEYS, bins: int = 10
) -> DataFrame:
    """Compute ``mean_score`` and the observed ``bad_rate`` per equal-width probability bin."""
    score_bin = equal_width_bin(F.col("score"), 0.0, 1.0, bins).alias("score_bin")
    return scored.groupBy(*group_cols, score_bin).agg(
        F.count("*").alias("row_count"),
        F.avg("score").alias("mean_score"),
        F.avg("is_high_risk").alias("bad_rate"),
    )


def approximate_auc(
    scored: DataFrame,
    group_cols: Sequence[str] = MODEL_GROUP_KEYS,
    max_error: float = 0.001,
) -> DataFrame:
    """Compute ``bad_count``, ``good_count`` and ``auc_estimate`` within ``max_error`` in one pass.

    Within each merge group, each class is approximated by m evenly spaced quantiles from a sketch
    with rank error e, so only sketches are shuffled. The error in each class's CDF is at most
    1/(2m) + e, and the AUC error at most twice that: 0.7 * ``max_error`` for the m and e used here.
    """
    num_quantiles = math.ceil(2 / max_error)
    levels = constant(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "array<double>"
    )
    indicators_df = _with_class_indicators(scored).withColumn(
        "merge_group", merge_group()
    )
    sketches = indicators_df.groupBy(*group_cols, "is_high_risk", "merge_group").agg(
        F.sum("bad").alias("bad"),
        F.sum("good").alias("good"),
        F.percentile_approx("score", levels, math.ceil(10 / max_error)).alias("scores"),
    )
    # Each quantile row carries its sketch's full class count, so all counts are inflated m times.
    quantiles_df = sketches.select(
        *group_cols, "bad", "good", F.explode("scores").alias("score")
    )
    # A window has 2m rows per merge group. Its default frame includes ties, which count as half.
    cumulative_good = F.sum("good").over(
        Window.partitionBy(*group_cols).orderBy("score")
    )
    tied_good = F.sum("good").over(Window.partitionBy(*group_cols, "score"))
    total_bad = F.sum("bad").cast("double")
    total_good = F.sum("good").cast("double")
    return (
        quantiles_df.withColumn(
            "wins", F.col("bad") * (cumulative_good - tied_good / 2)
        )
        .groupBy(*group_cols)
        .agg(
            F.expr(f"sum(bad) div {num_quantiles}").alias("bad_count"),
            F.expr(f"sum(good) div {num_quantiles}").alias("good_count"),
            clamp(F.try_divide(F.sum("wins"), total_bad * total_good), 0.0, 1.0).alias(
                "auc_estimate"
            ),
        )
    )


def _with_class_indicators(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {"bad": F.col("is_high_risk"), "good": 1 - F.col("is_high_risk")}
    )


def _confusion_count_exprs(cutoff: float) -> list[Column]:
    flagged = F.col("score") >= cutoff
    cells = ((flagged, "bad"), (flagged, "good"), (~flagged, "bad"), (~flagged, "good"))
    return [
        F.sum(F.when(predicted, F.col(actual)).otherwise(0)).alias(name)
        for name, (predicted, actual) in zip(CONFUSION_COUNT_COLUMNS, cells)
    ]


def _cumulative_counts_by_threshold(
    scored: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count each class per group and distinct score, with running totals by descending score."""
    counts = (
        _with_class_indicators(scored)
        .groupBy(*group_cols, "score")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    )
    thresholds_df = checkpoint_to_storage(counts).withColumn("step", F.lit(1))
    return running_totals(thresholds_df, group_cols, "score", ["step", "bad", "good"])

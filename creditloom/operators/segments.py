"""Customer segmentation and the proxy risk label derived from it.

Loan outcomes are unavailable, so the least engaged segment is a proxy for likely defaulters.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage, run_concurrently
from creditloom.functions.numbers import clamp_min, money_sum
from creditloom.operators.kmeans import assign_clusters, fit_kmeans
from creditloom.operators.preprocessing import (
    Imputer,
    Standardizer,
    cap_long_tails,
    min_max_scale,
)
from creditloom.operators.sampling import DEFAULT_SEED

RFM_COLUMNS = ("recency", "frequency", "monetary")
ENGAGEMENT_COLUMNS = ("recency", "frequency", "monetary_abs")
CLUSTER_FEATURE_COLUMNS = ("recency_z", "frequency_z", "monetary_z")
DEFAULT_CLUSTER_COUNT = 3
# Centres for engaged, average and lapsed customers, as z-scores of the cluster features.
DEFAULT_CENTRES = ((-1.0, 1.0, 1.0), (0.0, 0.0, 0.0), (1.0, -1.0, -1.0))
_CLUSTER_LABEL_COLUMNS = ("cluster_no", "risk_score", "is_high_risk")


@dataclass(frozen=True)
class Segmentation:
    """Customers with their cluster, risk score and label, plus one profile row per cluster."""

    customers: DataFrame
    clusters: DataFrame


def preprocess_rfm(rfm: DataFrame, may_have_gaps: bool = True) -> DataFrame:
    """Clean RFM values so that a few outliers do not form their own clusters.

    Imputes missing values with the median, clamps frequency to at least 1, adds absolute spend as
    ``monetary_abs`` and caps very long tails. No customer is dropped.
    """
    imputer = Imputer.fit_medians(rfm, RFM_COLUMNS if may_have_gaps else ())
    recency, frequency, monetary = (F.col(name).cast("double") for name in RFM_COLUMNS)
    cleaned_df = imputer.transform(rfm).withColumns(
        {
            "recency": recency,
            "frequency": clamp_min(frequency, 1.0),
            "monetary": monetary,
            "monetary_abs": F.abs(monetary),
        }
    )
    return cap_long_tails(cleaned_df, ENGAGEMENT_COLUMNS)


def with_cluster_features(preprocessed_rfm: DataFrame) -> DataFrame:
    """Add the standardized ``CLUSTER_FEATURE_COLUMNS``: recency, log frequency and log spend."""
    feature_exprs = (F.col("recency"), F.log1p("frequency"), F.log1p("monetary_abs"))
    unscaled_df = preprocessed_rfm.withColumns(
        dict(zip(CLUSTER_FEATURE_COLUMNS, feature_exprs))
    )
    return Standardizer.fit(unscaled_df, CLUSTER_FEATURE_COLUMNS).transform(unscaled_df)


def rank_clusters(assigned: DataFrame) -> DataFrame:
    """Profile each cluster and flag the least engaged one, by RFM score, as high risk."""
    mean_columns = [f"mean_{name}" for name in ENGAGEMENT_COLUMNS]
    norm_columns = [f"{name}_norm" for name in RFM_COLUMNS]
    profiles = checkpoint_to_storage(
        assigned.groupBy("cluster_no").agg(
            F.count("*").alias("customer_count"),
            *(
                _deterministic_mean(name).alias(alias)
                for name, alias in zip(ENGAGEMENT_COLUMNS, mean_columns)
            ),
        )
    )
    scaled_df = min_max_scale(
        profiles.withColumns(dict(zip(norm_columns, map(F.col, mean_columns)))),
        norm_columns,
    )
    recency, frequency, monetary = map(F.col, norm_columns)
    risk_score = (recency + (1 - frequency) + (1 - monetary)) / 3
    sort_key = F.struct(-risk_score, "cluster_no")
    customer_count = F.col("customer_count")
    total, riskiest_cluster = scaled_df.agg(
        F.sum(customer_count), F.min_by("cluster_no", sort_key)
    ).first()
    return scaled_df.select(
        "cluster_no",
        customer_count,
        (100 * customer_count / total).alias("customer_percent"),
        *mean_columns,
        *norm_columns,
        risk_score.alias("risk_score"),
        (F.col("cluster_no") == riskiest_cluster).cast("int").alias("is_high_risk"),
    )


def segment_by_centres(points: DataFrame, centres: Sequence) -> Segmentation:
    """Cluster and label the output of :func:`with_cluster_features` using the given centres."""
    assigned = assign_clusters(points, CLUSTER_FEATURE_COLUMNS, centres)
    clusters = rank_clusters(assigned)
    return Segmentation(_join_cluster_labels(assigned, clusters), clusters)


def label_for_each_k(
    points: DataFrame, cluster_counts: Iterable[int]
) -> tuple[DataFrame, list[int]]:
    """Segment the output of :func:`prepare_cluster_points` for each k with enough distinct points.

    Returns the labelled customers and the k values used. Each customer gets ``verdicts``, a map
    from k to their cluster_no, risk_score and is_high_risk.
    """
    fits = fit_kmeans(points, CLUSTER_FEATURE_COLUMNS, cluster_counts)
    centres_by_k = {k: fit.centres for k, fit in fits.items() if len(fit.centres) == k}
    ranking_tasks = [
        partial(
            rank_clusters, assign_clusters(points, CLUSTER_FEATURE_COLUMNS, centres)
        )
        for centres in centres_by_k.values()
    ]
    label_type = "struct<cluster_no: int, risk_score: double, is_high_risk: int>"
    labelled_df = points.withColumn(
        "verdicts", F.create_map().cast(f"map<int, {label_type}>")
    )
    for (k, centres), clusters in zip(
        centres_by_k.items(), run_concurrently(points.sparkSession, ranking_tasks)
    ):
        labels_by_k = F.map_concat(
            "verdicts", F.create_map(F.lit(k), F.struct(*_CLUSTER_LABEL_COLUMNS))
        )
        joined_df = _join_cluster_labels(
            assign_clusters(labelled_df, CLUSTER_FEATURE_COLUMNS, centres), clusters
        )
        labelled_df = joined_df.select(*points.columns, labels_by_k.alias("verdicts"))
    return labelled_df, list(centres_by_k)


def prepare_cluster_points(rfm: DataFrame) -> DataFrame:
    """Preprocess an RFM table with no missing values, add cluster features and checkpoint it."""
    return checkpoint_to_storage(
        with_cluster_features(preprocess_rfm(rfm, may_have_gaps=False))
    )


def segment_customers(
    rfm: DataFrame,
    num_clusters: int = DEFAULT_CLUSTER_COUNT,
    num_starts: int = 10,
    seed: int = DEFAULT_SEED,
) -> Segmentation:
    """Run k-means on an RFM table with no missing values and label its customers."""
    points = prepare_cluster_points(rfm)
    fits = fit_kmeans(points, CLUSTER_FEATURE_COLUMNS, [num_clusters], num_starts, seed)
    return segment_by_centres(points, fits[num_clusters].centres if fits else ())


def _join_cluster_labels(assigned: DataFrame, clusters: DataFrame) -> DataFrame:
    # Safe to broadcast: one row per cluster, regardless of the number of customers.
    return assigned.join(
        F.broadcast(clusters.select(*_CLUSTER_LABEL_COLUMNS)), "cluster_no", "left"
    )


def _deterministic_mean(column: str) -> Column:
    """Return a mean that is independent of row order and exact when all values are equal.

    Min-max scaling the cluster means would amplify any floating-point noise to the full range.
    """
    mean = money_sum(column) / F.count(column)
    return F.when(F.min(column) == F.max(column), F.min(column)).otherwise(mean)

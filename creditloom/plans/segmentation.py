"""Recency, frequency and monetary (RFM) customer segmentation and proxy risk labelling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.execution import checkpoint_to_storage, create_local_dataframe
from creditloom.operators import charts, customers, kmeans, segments
from creditloom.operators.segments import (
    CLUSTER_FEATURE_COLUMNS,
    DEFAULT_CENTRES,
    DEFAULT_CLUSTER_COUNT,
)
from creditloom.plans.inputs import customer_activity, build_rfm
from creditloom.sources import storage
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import RISK_LABELS
from creditloom.sources.tables import read_table

SWEPT_SEGMENT_COUNTS = (2, 3, 4, 5, 6)
_TAMED_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "monetary_abs")
_GRID_CELLS = {"recency_bin": "recency", "frequency_bin": "frequency"}


def clean_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics, with outliers capped for long-tailed metrics."""
    return segments.preprocess_rfm(
        build_rfm(customer_activity(spark, data_dir)), may_have_gaps=False
    )


def rfm_cluster_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's standardized RFM features for clustering."""
    return segments.with_cluster_features(clean_rfm(spark, data_dir)).select(
        "customer_id", *CLUSTER_FEATURE_COLUMNS
    )


def build_proxy_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = DEFAULT_CLUSTER_COUNT,
) -> DataFrame:
    """Cluster the customers into segments and label the least engaged segment as high risk."""
    activity = customer_activity(spark, data_dir)
    output = OutputFolder.for_job(spark, "build_proxy_labels", output_dir)
    return publish_proxy_labels(activity, output, clusters)


def publish_proxy_labels(
    activity: DataFrame, output: OutputFolder, clusters: int
) -> DataFrame:
    """Label the customers in a materialized activity table and write the results as CSV."""
    segmentation = segments.segment_customers(build_rfm(activity, output), clusters)
    clustered = segmentation.customers.select(
        *_TAMED_COLUMNS, "cluster_no", "risk_score", "is_high_risk"
    )
    labels = clustered.select("customer_id", "is_high_risk")
    output.csv(
        clustered_customers=clustered,
        risk_labels=labels,
        cluster_statistics=segmentation.clusters,
        modeling_dataset=customers.with_labels(
            customers.customer_aggregates(activity), labels
        ),
    )
    return clustered


def refit_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centres_dir: str | None = None,
) -> DataFrame:
    """Refit k-means on current customers, warm-starting from known centres for stable cluster IDs.

    The final centres are saved; pass the output folder as ``centres_dir`` to start from them.
    """
    initial_centres = _read_centres(spark, centres_dir)
    points = checkpoint_to_storage(rfm_cluster_inputs(spark, data_dir))
    (fit,) = kmeans.run_lloyd(points, CLUSTER_FEATURE_COLUMNS, [initial_centres])
    output = OutputFolder.for_job(spark, "refit_segments", output_dir)
    output.report("centres", axes=CLUSTER_FEATURE_COLUMNS, centres=fit.means.tolist())
    assignments = kmeans.assign_clusters(
        points, CLUSTER_FEATURE_COLUMNS, fit.means
    ).drop(*CLUSTER_FEATURE_COLUMNS)
    return assignments.withColumn("rounds", F.lit(fit.iterations))


def rank_frozen_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    centres_dir: str | None = None,
) -> DataFrame:
    """Profile and rank the segments defined by fixed centres, and write every customer's label."""
    centres = _read_centres(spark, centres_dir)
    points = segments.with_cluster_features(clean_rfm(spark, data_dir))
    segmentation = segments.segment_by_centres(points, centres)
    output = OutputFolder.for_job(spark, "rank_frozen_segments", output_dir)
    output.csv(
        risk_labels=segmentation.customers.select(
            "customer_id", "cluster_no", "is_high_risk"
        )
    )
    return segmentation.clusters


def segment_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k = 2 to 6 and return cluster sizes and squared errors to help choose k."""
    points = checkpoint_to_storage(
        rfm_cluster_inputs(spark, data_dir).select(*CLUSTER_FEATURE_COLUMNS)
    )
    return create_local_dataframe(
        spark,
        [
            (k, i, *fit.centres[i], fit.sizes[i], fit.squared_errors[i])
            for k, fit in kmeans.fit_kmeans(
                points, CLUSTER_FEATURE_COLUMNS, SWEPT_SEGMENT_COUNTS
            ).items()
            if len(fit.centres) == k
            for i in range(k)
        ],
        "k int, cluster_no int, centre_recency double, centre_frequency double, "
        "centre_monetary double, customer_count bigint, squared_error double",
    )


def proxy_label_sensitivity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cluster_counts: Sequence[int] = SWEPT_SEGMENT_COUNTS,
) -> DataFrame:
    """Label every customer for several values of k to measure label sensitivity to cluster count.

    The labels for each k are written to a separate folder that training accepts as ``labels_dir``.
    A report gives the share labelled high risk and the share that differs from the k = 3 baseline.
    """
    points = segments.prepare_cluster_points(
        build_rfm(customer_activity(spark, data_dir))
    )
    ks_with_baseline = sorted({*cluster_counts, DEFAULT_CLUSTER_COUNT})
    labelled_df, fitted_ks = segments.label_for_each_k(points, ks_with_baseline)
    requested_labels = F.map_filter("verdicts", lambda k, _: k.isin(*cluster_counts))
    high_risk_flags = F.map_values(requested_labels)["is_high_risk"]
    labels = checkpoint_to_storage(
        labelled_df.select(
            "customer_id",
            F.explode(requested_labels).alias("k", "verdict"),
            F.size(F.array_remove(high_risk_flags, 0)).alias("flagged_count"),
            F.col("verdicts")[DEFAULT_CLUSTER_COUNT]["is_high_risk"].alias(
                "usual_label"
            ),
        ).select("k", "customer_id", "verdict.*", "flagged_count", "usual_label")
    )
    is_changed = (F.col("is_high_risk") != F.col("usual_label")).cast("int")
    share_aggs = F.avg("is_high_risk").alias("flagged_share"), F.avg(is_changed).alias(
        "changed_share"
    )
    label_tables = {
        f"clusters_{k}/risk_labels": labels.filter(F.col("k") == k).select(
            *RISK_LABELS.columns
        )
        for k in fitted_ks
        if k in cluster_counts
    }
    output = OutputFolder.for_job(spark, "proxy_label_sensitivity", output_dir)
    output.csv(label_sensitivity=labels.groupBy("k").agg(*share_aggs), **label_tables)
    return labels.drop("usual_label")


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin customer histograms of recency, frequency and log spend."""
    bin_specs = [(metric, 50) for metric in ("recency", "frequency", "log_monetary")]
    histograms = charts.histograms(
        _load_rfm_with_log_spend(spark, data_dir), bin_specs
    ).drop("bin_count")
    return histograms.withColumnsRenamed(
        {"column_name": "metric", "row_count": "customer_count"}
    )


def rfm_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and mean log spend for each recency-frequency grid cell."""
    return (
        charts.with_grid_cells(_load_rfm_with_log_spend(spark, data_dir), _GRID_CELLS)
        .groupBy(*_GRID_CELLS)
        .agg(
            F.count("*").alias("customer_count"),
            F.avg("log_monetary").alias("mean_log_monetary"),
        )
    )


def proxy_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and proxy high-risk share for each recency-frequency grid cell."""
    segmentation = segments.segment_customers(
        build_rfm(customer_activity(spark, data_dir))
    )
    return (
        charts.with_grid_cells(segmentation.customers, _GRID_CELLS)
        .groupBy(*_GRID_CELLS)
        .agg(
            F.count("*").alias("customer_count"),
            F.avg("is_high_risk").alias("high_risk_share"),
        )
    )


def proxy_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the proxy label by computing each segment's bad rate from the known labels."""
    known_labels = read_table(spark, data_dir, RISK_LABELS).select(
        "customer_id", F.col("is_high_risk").alias("known_label")
    )
    segmentation = segments.segment_customers(
        build_rfm(customer_activity(spark, data_dir))
    )
    return (
        segmentation.customers.join(known_labels, "customer_id", "left")
        .groupBy("cluster_no", "risk_score", F.col("is_high_risk").alias("proxy_label"))
        .agg(
            F.count("*").alias("customer_count"),
            F.count("known_label").alias("labelled_count"),
            F.avg("known_label").alias("bad_rate"),
        )
    )


def _load_rfm_with_log_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rfm(spark, data_dir).withColumn(
        "log_monetary", F.log1p("monetary_abs")
    )


def _read_centres(spark: SparkSession, centres_dir: str | None) -> Sequence:
    if centres_dir is None:
        return DEFAULT_CENTRES
    return storage.read_json(spark, storage.join_path(centres_dir, "centres.json"))[
        "centres"
    ]

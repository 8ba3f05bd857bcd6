"""End-to-end pipeline: aggregation, proxy labelling, champion training and credit decisions."""

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import MissingInputError
from creditloom.execution import create_local_dataframe
from creditloom.functions.features import MODEL_FEATURES
from creditloom.models.learners import FOREST_DEPTH, Learner, default_learners
from creditloom.models.store import load_models
from creditloom.operators import customers, scoring
from creditloom.operators.segments import DEFAULT_CLUSTER_COUNT
from creditloom.operators.training import ROWS_PER_TASK, prepare_training_set
from creditloom.plans.customers import publish_aggregates
from creditloom.plans.segmentation import publish_proxy_labels
from creditloom.plans.training import CHAMPION_FOLDER, publish_model_selection
from creditloom.sources import storage
from creditloom.sources.outputs import OutputFolder
from creditloom.sources.schemas import ACTIVITY, RISK_LABELS, TRANSACTIONS, TableSpec
from creditloom.sources.tables import read_table, read_transactions, table_version

logger = logging.getLogger(__name__)

FEATURES = TableSpec(
    "customer_features",
    {"customer_id": "string", **dict.fromkeys(MODEL_FEATURES, "double")},
)
DECISIONS = TableSpec(
    "decisions",
    {
        "customer_id": "string",
        "avg_amount": "double",
        "proxy_label": "int",
        "model_name": "string",
        "risk_probability": "double",
        "category": "string",
        "credit_limit": "double",
        "interest_rate": "double",
        "expected_loss": "double",
    },
)
RECEIPT = "_finished.json"


def transactions_to_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learners: Sequence[Learner] | None = None,
    clusters: int = DEFAULT_CLUSTER_COUNT,
    forest_depth: int = FOREST_DEPTH,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute a credit decision for every customer, using only raw transactions as input.

    Each stage writes a directory that downstream stages read; only the first scans the
    transactions. Rerunning with the same ``output_dir`` reuses completed stages whose input files
    and parameters are unchanged. The result is empty if no model can be fitted.
    """
    learners = default_learners(forest_depth) if learners is None else tuple(learners)
    output = OutputFolder.for_job(spark, "transactions_to_decisions", output_dir)
    runner = _StageRunner(output, table_version(spark, data_dir, TRANSACTIONS))
    aggregates_dir = runner.stage("aggregates", _run_aggregation_stage, str(data_dir))
    labels_dir = runner.stage("labels", _run_labelling_stage, aggregates_dir, clusters)
    features_dir = runner.stage("features", _run_feature_stage, aggregates_dir)
    training_dir = runner.stage(
        "training",
        _run_training_stage,
        features_dir,
        labels_dir,
        learners,
        rows_per_task,
    )
    decisions_dir = runner.stage(
        "decisions", _run_decision_stage, features_dir, labels_dir, training_dir
    )
    return read_table(spark, decisions_dir, DECISIONS)


class _StageRunner:
    """Runs stages in order, skipping those completed by an earlier run.

    On success, a stage writes a completion marker with its parameters and the previous stage's run
    ID (or the source version, for the first stage). An interrupted stage has no valid marker, and a
    change to a stage's input or parameters invalidates its marker, so both cases trigger a rerun.
    """

    def __init__(self, output: OutputFolder, source_version: str) -> None:
        self._output = output
        self._built_on = source_version

    def stage(self, name: str, stage_fn: Callable[..., object], *inputs: object) -> str:
        """Run ``stage_fn`` unless the stage is up to date, and return the stage's output path."""
        spark = self._output.spark
        marker_path = self._output.path(name, RECEIPT)
        try:
            marker = storage.read_json(spark, marker_path)
        except (MissingInputError, json.JSONDecodeError):
            marker = {}
        fingerprint = {"built_on": self._built_on, "inputs": repr(inputs)}
        if fingerprint.items() <= marker.items():
            logger.info("Stage %s is already finished.", name)
        else:
            if marker:
                storage.write_json(spark, marker_path, {})
            stage_fn(OutputFolder(spark, self._output.path(name)), *inputs)
            marker = {**fingerprint, "run": uuid.uuid4().hex}
            storage.write_json(spark, marker_path, marker)
        self._built_on = marker["run"]
        return self._output.path(name)


def _run_aggregation_stage(output: OutputFolder, data_dir: str) -> None:
    transactions = read_transactions(output.spark, data_dir)
    activity = output.parquet(ACTIVITY.name, customers.summarize_activity(transactions))
    publish_aggregates(activity, output)


def _run_labelling_stage(
    output: OutputFolder, aggregates_dir: str, clusters: int
) -> None:
    publish_proxy_labels(
        read_table(output.spark, aggregates_dir, ACTIVITY), output, clusters
    )


def _run_feature_stage(output: OutputFolder, aggregates_dir: str) -> None:
    activity = read_table(output.spark, aggregates_dir, ACTIVITY)
    output.parquet(FEATURES.name, customers.model_features(activity))


def _run_training_stage(
    output: OutputFolder,
    features_dir: str,
    labels_dir: str,
    learners: Sequence[Learner],
    rows_per_task: int,
) -> None:
    features = read_table(output.spark, features_dir, FEATURES)
    labels = read_table(output.spark, labels_dir, RISK_LABELS)
    publish_model_selection(
        prepare_training_set(features, labels), output, learners, rows_per_task
    )


def _run_decision_stage(
    output: OutputFolder, features_dir: str, labels_dir: str, training_dir: str
) -> None:
    spark = output.spark
    features = read_table(spark, features_dir, FEATURES)
    labels = read_table(spark, labels_dir, RISK_LABELS)
    champions = load_models(spark, storage.join_path(training_dir, CHAMPION_FOLDER))
    if champions:
        decisions = (
            scoring.with_credit_decisions(features, champions[0])
            .join(
                labels.withColumnRenamed("is_high_risk", "proxy_label"),
                "customer_id",
                "left",
            )
            .withColumn("model_name", F.lit(champions[0].name))
        )
    else:
        decisions = create_local_dataframe(spark, [], DECISIONS.ddl)
    output.parquet(DECISIONS.name, decisions.select(*DECISIONS.columns))

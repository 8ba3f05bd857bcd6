"""Model promotion: replace the serving model only when a challenger outperforms it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.models.learners import FOREST_DEPTH, Learner, default_learners
from creditloom.models.registry import ModelRegistry
from creditloom.models.store import load_serving_model
from creditloom.operators import evaluation, training
from creditloom.operators.sampling import TEST
from creditloom.operators.scoring import score_with_models
from creditloom.operators.training import LABEL_COLUMN, ROWS_PER_TASK
from creditloom.plans.inputs import load_training_set
from creditloom.sources.outputs import OutputFolder

REGISTRY_FOLDER = "registry"


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    champion_dir: str | None = None,
    labels_dir: str | None = None,
    learners: Sequence[Learner] | None = None,
    forest_depth: int = FOREST_DEPTH,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Retrain, and promote the best new model if its holdout ROC-AUC beats the incumbent's.

    Every evaluated model is added as a new version to the output folder's registry, alongside
    versions from earlier runs. Returns each labelled customer's risk probability from the
    incumbent, the challenger, and the model that the registry serves after this run.
    """
    incumbent = load_serving_model(spark, data_dir, champion_dir)
    dataset = load_training_set(spark, data_dir, labels_dir)
    learners = default_learners(forest_depth) if learners is None else learners
    selection = training.select_model(dataset, learners, rows_per_task)
    challenger = selection.champion
    metrics = _metrics_by_model(selection.leaderboard)
    incumbent_scores = score_with_models(
        dataset.split.side(TEST), [incumbent], keep=[LABEL_COLUMN]
    )
    incumbent_metrics = _metrics_by_model(evaluation.evaluate(incumbent_scores)).get(
        incumbent.name, {}
    )
    aucs = {
        "incumbent_auc": incumbent_metrics.get("roc_auc"),
        "challenger_auc": metrics[challenger.name]["roc_auc"] if challenger else None,
    }
    promoted = (
        None not in aucs.values() and aucs["challenger_auc"] > aucs["incumbent_auc"]
    )

    output = OutputFolder.for_job(spark, "retrain_and_promote", output_dir)
    registry = ModelRegistry(spark, output.path(REGISTRY_FOLDER))
    serving_version = registry.register(
        incumbent, source=str(champion_dir or data_dir), metrics=incumbent_metrics
    )
    for candidate in selection.trained:
        metadata = {
            "parameters": candidate.parameters,
            "metrics": metrics[candidate.model.name],
        }
        version = registry.register(candidate.model, **metadata)
        if promoted and candidate.model is challenger:
            serving_version = version
    challenger_name = challenger.name if challenger else None
    registry.put_in_service(
        serving_version, promoted=promoted, challenger=challenger_name, **aucs
    )

    labelled_df = dataset.split.rows
    challenger_probability = (
        challenger.probability(labelled_df) if challenger else F.lit(None)
    )
    return labelled_df.select(
        "customer_id",
        LABEL_COLUMN,
        "data_split",
        incumbent.probability(labelled_df).alias("incumbent_probability"),
        F.lit(challenger_name).cast("string").alias("challenger_name"),
        challenger_probability.cast("double").alias("challenger_probability"),
        *(F.lit(auc).cast("double").alias(name) for name, auc in aucs.items()),
        F.lit(promoted).alias("promoted"),
        registry.load_in_service().probability(labelled_df).alias("served_probability"),
    )


def _metrics_by_model(metrics_df: DataFrame) -> dict[str, dict[str, float]]:
    columns = (*evaluation.CONFUSION_COUNT_COLUMNS, *evaluation.METRIC_COLUMNS)
    return {
        row.model_name: {name: row[name] for name in columns}
        for row in metrics_df.collect()
    }

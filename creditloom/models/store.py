"""Save and load models as two Parquet tables: ``saved_models`` and ``saved_trees``."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from creditloom.errors import MissingInputError, ModelTooLargeError
from creditloom.execution import create_local_dataframe
from creditloom.functions.features import MODEL_FEATURES
from creditloom.models.kernels import Tree
from creditloom.models.risk_model import LOGISTIC, RiskModel
from creditloom.sources.schemas import SAVED_MODELS, SAVED_TREES
from creditloom.sources.storage import join_path
from creditloom.sources.tables import read_table, write_parquet

MODEL_IN_SERVICE = "forest"
# Models are serialized to every executor, so their size is checked first. A node takes 48 bytes.
MAX_MODELS = 1_000
MAX_TREE_NODES = 4_000_000


def load_serving_model(
    spark: SparkSession, data_dir: str, champion_dir: str | None = None
) -> RiskModel:
    """Load the champion from ``champion_dir`` if given, otherwise the forest from ``data_dir``."""
    if champion_dir:
        return load_champion(spark, champion_dir)
    return load_model(spark, data_dir, MODEL_IN_SERVICE)


def load_champion(spark: SparkSession, folder: str) -> RiskModel:
    """Load the only model in ``folder``, regardless of its name."""
    models = load_models(spark, folder)
    if len(models) != 1:
        raise MissingInputError(f"{folder} should hold one model, not {len(models)}.")
    return models[0]


def load_model(spark: SparkSession, folder: str, name: str) -> RiskModel:
    """Load the model called ``name`` without reading the trees of other models."""
    return _attach_trees(
        spark, folder, [get_model_by_name(load_model_metadata(spark, folder), name)]
    )[0]


def get_model_by_name(models: Sequence[RiskModel], name: str) -> RiskModel:
    """Return the model called ``name`` from ``models``."""
    for model in models:
        if model.name == name:
            return model
    raise MissingInputError(f"There is no saved model called {name}.")


def load_models(spark: SparkSession, folder: str) -> list[RiskModel]:
    """Load all models in ``folder``, sorted by name."""
    return _attach_trees(spark, folder, load_model_metadata(spark, folder))


def load_model_metadata(spark: SparkSession, folder: str) -> list[RiskModel]:
    """Load all models in ``folder`` without their trees, which is enough to build their inputs."""
    required_cols = [name for name in SAVED_MODELS.columns if name != "fill_values"]
    rows = (
        read_table(spark, folder, SAVED_MODELS, required_cols)
        .limit(MAX_MODELS + 1)
        .collect()
    )
    if len(rows) > MAX_MODELS:
        raise ModelTooLargeError(f"{folder} holds more than {MAX_MODELS} models.")
    return sorted(map(_model_from_row, rows), key=lambda model: model.name)


def save_models(spark: SparkSession, folder: str, models: Sequence[RiskModel]) -> None:
    """Save ``models`` with their scalers and feature order, overwriting any existing models."""
    trees = [(model.name, *tree) for model in models for tree in model.trees]
    metadata_rows = [
        (
            model.name,
            model.kind,
            model.feature_names,
            model.scaler_mean,
            model.scaler_scale,
            model.coefficients,
            model.intercept,
            model.fill_values,
        )
        for model in models
    ]
    # Write the metadata last so that a model is never listed before its trees exist.
    for table, rows in (
        (SAVED_TREES, [(tree_id, *tree) for tree_id, tree in enumerate(trees)]),
        (SAVED_MODELS, metadata_rows),
    ):
        df = create_local_dataframe(spark, rows, table.ddl)
        write_parquet(df, join_path(folder, f"{table.name}.parquet"))


def check_tree_node_limit(count: int) -> None:
    """Fail fast before collecting trees that are too large to send to executors."""
    if count > MAX_TREE_NODES:
        raise ModelTooLargeError(
            f"{count} tree nodes exceed the limit of {MAX_TREE_NODES}."
        )


def _model_from_row(row: Row) -> RiskModel:
    return RiskModel(
        name=row.model_name,
        kind=row.model_kind,
        feature_names=tuple(row.feature_names) or MODEL_FEATURES,
        scaler_mean=tuple(row.scaler_mean),
        scaler_scale=tuple(row.scaler_scale),
        coefficients=tuple(row.coefficients),
        intercept=row.intercept,
        fill_values=tuple(row.asDict().get("fill_values") or ()),
    )


def _attach_trees(
    spark: SparkSession, folder: str, models: list[RiskModel]
) -> list[RiskModel]:
    tree_model_names = [model.name for model in models if model.kind != LOGISTIC]
    if not tree_model_names:
        return models
    trees_by_model = _collect_trees(
        read_table(spark, folder, SAVED_TREES).filter(
            F.col("model_name").isin(tree_model_names)
        )
    )
    for name in tree_model_names:
        if not trees_by_model[name]:
            raise MissingInputError(f"There are no trees of model {name} in {folder}.")
    return [replace(model, trees=tuple(trees_by_model[model.name])) for model in models]


def _collect_trees(trees_df: DataFrame) -> dict[str, list[Tree]]:
    check_tree_node_limit(trees_df.agg(F.sum(F.size("cover"))).first()[0] or 0)
    trees = defaultdict(list)
    for row in sorted(trees_df.collect(), key=lambda row: row.tree_id):
        trees[row.model_name].append(
            Tree(*(np.array(row[field]) for field in Tree._fields))
        )
    return trees

"""File-based model registry with numbered versions and a log of promotions to serving."""

import re
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from creditloom.errors import MissingInputError
from creditloom.models.risk_model import RiskModel
from creditloom.models.store import load_champion, save_models
from creditloom.sources import storage


class ModelVersion(NamedTuple):
    """A model name and its version number, which starts at 1 for each name."""

    name: str
    number: int


@dataclass(frozen=True)
class ModelRegistry:
    """Append-only store of model versions and promotion decisions. Assumes a single writer."""

    spark: SparkSession
    folder: str

    def path_of(self, version: ModelVersion) -> str:
        """Return the version's directory, which scoring jobs accept as ``champion_dir``."""
        return storage.join_path(
            self._versions_folder(version.name), f"{version.number:06d}"
        )

    def register(self, model: RiskModel, **run_metadata: Any) -> ModelVersion:
        """Save a model as the next version under its name, along with its run metadata."""
        version = ModelVersion(
            model.name, self._last_number(self._versions_folder(model.name)) + 1
        )
        version_dir = self.path_of(version)
        save_models(self.spark, version_dir, [model])
        storage.write_json(
            self.spark, storage.join_path(version_dir, "run.json"), run_metadata
        )
        return version

    def put_in_service(self, version: ModelVersion, **rationale: Any) -> None:
        """Promote ``version`` to serving by logging the decision and its rationale."""
        path = self._decision_path(self._last_number(self._decisions_folder) + 1)
        storage.write_json(
            self.spark, path, {"in_service": version._asdict(), **rationale}
        )

    def load_in_service(self) -> RiskModel:
        """Load the most recently promoted model."""
        if not (number := self._last_number(self._decisions_folder)):
            raise MissingInputError(
                f"No model of {self.folder} has been put in service."
            )
        decision = storage.read_json(self.spark, self._decision_path(number))
        return load_champion(
            self.spark, self.path_of(ModelVersion(**decision["in_service"]))
        )

    @property
    def _decisions_folder(self) -> str:
        return storage.join_path(self.folder, "decisions")

    def _decision_path(self, number: int) -> str:
        return storage.join_path(self._decisions_folder, f"{number:06d}.json")

    def _versions_folder(self, name: str) -> str:
        return storage.join_path(
            self.folder, "models", re.sub(r"\W", "_", name.lower())
        )

    def _last_number(self, folder: str) -> int:
        stems = (
            name.removesuffix(".json")
            for name in storage.list_names(self.spark, folder)
        )
        return max((int(stem) for stem in stems if stem.isdecimal()), default=0)

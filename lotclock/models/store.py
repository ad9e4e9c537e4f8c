"""Model persistence and a registry that tracks the serving version."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import SparkSession

from lotclock.errors import ModelError
from lotclock.models.ensemble import Node, TreeEnsemble
from lotclock.storage import files

logger = logging.getLogger(__name__)

MODEL_FILE = "model.json"


@dataclass(frozen=True)
class Model:
    """A tree ensemble and its metadata. Externally supplied models contain only the trees."""

    ensemble: TreeEnsemble
    vocabularies: Mapping[str, Sequence[str]] = field(default_factory=dict)
    settings: Mapping[str, Any] = field(default_factory=dict)
    n_records: int | None = None
    mean_days: float | None = None
    importances: Mapping[str, float] = field(default_factory=dict)
    metrics: Mapping[str, Mapping[str, float | None]] = field(default_factory=dict)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to the directory ``path``, overwriting any existing model.

    Trees and vocabularies share one file, so an interrupted write cannot mix parts of two models.
    """
    trees = [
        {node_no: node._asdict() for node_no, node in tree.items()}
        for tree in model.ensemble.trees
    ]
    ensemble = {"features": model.ensemble.features, "trees": trees}
    files.write_json(
        spark, f"{path}/{MODEL_FILE}", {**vars(model), "ensemble": ensemble}
    )
    logger.info("saved a model of %d trees to %s", len(trees), path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a self-contained model from the directory ``path``."""
    payload = files.read_json(spark, f"{path}/{MODEL_FILE}")
    if payload is None:
        raise ModelError(f"no model found at {path}")
    ensemble = payload.pop("ensemble")
    trees = (
        {int(node_no): Node(**node) for node_no, node in tree.items()}
        for tree in ensemble["trees"]
    )
    return Model(TreeEnsemble(tuple(trees), tuple(ensemble["features"])), **payload)


class ModelRegistry:
    """A versioned model store with a pointer to the serving version.

    The pointer is updated atomically and only to a fully saved version, so a job failure cannot
    leave a partial model serving. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, model: Model) -> int:
        """Save a model as the next version and return its version number."""
        existing_versions = files.list_partitions(self.spark, self.path, "version")
        version = max(map(int, existing_versions), default=0) + 1
        save_model(self.spark, model, f"{self.path}/version={version}")
        return version

    def load(self, version: int) -> Model:
        """Load the given model version."""
        return load_model(self.spark, f"{self.path}/version={version}")

    def promote(self, version: int) -> None:
        """Promote a saved version to serving. Pass an older version to roll back."""
        self.load(version)
        files.write_json(self.spark, f"{self.path}/serving.json", {"version": version})
        logger.info("version %d of %s now serves", version, self.path)

    def serving_version(self) -> int | None:
        """Return the serving version, or ``None`` if no version has been promoted."""
        pointer = files.read_json(self.spark, f"{self.path}/serving.json")
        return None if pointer is None else pointer["version"]

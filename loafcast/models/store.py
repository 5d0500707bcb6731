"""Persistence for fitted models, their encoding dictionaries and the best hyperparameters."""

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loafcast.models.boosting import Booster
from loafcast.models.ensemble import Ensemble
from loafcast.models.grid import TreeSettings
from loafcast.operators.dictionaries import new_entries
from loafcast.session import (
    map_concurrently,
    materialize,
    run_concurrently,
    create_small_df,
)
from loafcast.sources.inputs import PARAMETERS_SCHEMA, SCHEMAS, read_input
from loafcast.sources.tables import Table

_DICTIONARIES_SCHEMA = "dimension string, label string, code int"
_MANIFEST_SCHEMA = (
    "model string, version string, has_trees boolean, features array<string>, training_rows bigint, "
    f"mean_label double, {PARAMETERS_SCHEMA}"
)
STORE_SCHEMA = f"{SCHEMAS['stored_parameters']}, search_id bigint, candidate_no int, mean_mae double"


@dataclass(frozen=True)
class Models:
    """Fitted models keyed by name, with the dictionaries used to encode their training data."""

    boosters: Mapping[str, Booster]
    dictionaries: DataFrame

    def knowing(self, sales: DataFrame) -> Self:
        """Return a copy whose dictionaries include new codes for the unseen labels in `sales`."""
        extended = self.dictionaries.unionByName(new_entries(self.dictionaries, sales))
        return replace(self, dictionaries=materialize(extended))


class ModelStore:
    """A versioned directory of saved models.

    Each save writes a new version directory and updates the manifest last, so readers always load
    models and dictionaries from the same version.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.manifest = Table(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)

    def exists(self) -> bool:
        """Return whether the store contains a completed save."""
        return self.manifest.exists()

    def save(self, models: Models) -> None:
        """Save the models as a new version and make it the current one."""
        version = uuid.uuid4().hex
        write_tasks = [
            partial(
                models.dictionaries.write.parquet,
                f"{self.folder}/{version}/dictionaries",
            )
        ]
        entries = []
        for name, booster in models.boosters.items():
            if booster.trees is not None:
                write_tasks.append(
                    partial(booster.trees.save, f"{self.folder}/{version}/{name}")
                )
            entries.append(
                {
                    "model": name,
                    "version": version,
                    "has_trees": booster.trees is not None,
                    "features": booster.features,
                    "training_rows": booster.training_rows,
                    "mean_label": booster.mean_label,
                    **asdict(booster.settings),
                }
            )
        run_concurrently(self.spark, *write_tasks)
        self.manifest.replace(create_small_df(self.spark, entries, _MANIFEST_SCHEMA))

    def load(self) -> Models:
        """Load the current version of the models."""
        entries = self._entries()

        def load_booster(entry: Row) -> Booster:
            trees = (
                Ensemble.load(f"{self.folder}/{entry.version}/{entry.model}")
                if entry.has_trees
                else None
            )
            settings = TreeSettings.from_row(entry)
            return Booster(
                tuple(entry.features),
                settings,
                trees,
                entry.training_rows,
                entry.mean_label,
            )

        boosters = dict(
            zip(
                [entry.model for entry in entries],
                map_concurrently(self.spark, load_booster, entries),
            )
        )
        dictionaries_path = f"{self.folder}/{entries[0].version}/dictionaries"
        return Models(
            boosters,
            self.spark.read.schema(_DICTIONARIES_SCHEMA).parquet(dictionaries_path),
        )

    def nodes(self, model_name: str) -> list[Row]:
        """Return a saved model's tree nodes in MLlib's storage format, with the tree ID in `tree`."""
        entry = next(entry for entry in self._entries() if entry.model == model_name)
        if not entry.has_trees:
            return []
        model_data = self.spark.read.parquet(
            f"{self.folder}/{entry.version}/{model_name}/data"
        )
        return model_data.select(F.col("treeID").alias("tree"), "nodeData.*").collect()

    def _entries(self) -> list[Row]:
        entries = self.manifest.read().collect()
        if not entries:
            raise FileNotFoundError(f"No models have been saved in {self.folder}.")
        return entries


class ParameterStore:
    """An append-only table of the best parameters from each hyperparameter search."""

    def __init__(self, spark: SparkSession, folder: str, data_dir: str):
        """Open the store in `folder`. A new store is seeded with the parameters in `data_dir`, if any."""
        self._table = Table(spark, f"{folder}/parameters", STORE_SCHEMA)
        if not self._table.exists():
            seed_params = read_input(
                spark, data_dir, "stored_parameters", optional=True
            ).distinct()
            self._table.replace(
                self.read().unionByName(seed_params, allowMissingColumns=True)
            )

    def read(self) -> DataFrame:
        """Return all stored parameters."""
        return self._table.read()

    def add(self, best_params: DataFrame) -> None:
        """Append the best parameters, skipping any `search_id` that is already stored."""
        existing = self.read()
        self._table.append(
            best_params.join(existing, "search_id", "left_anti").select(
                *existing.columns
            )
        )

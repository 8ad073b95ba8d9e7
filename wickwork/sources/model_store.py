"""Storage for trained forecasters, organized by window length and training data version."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wickwork.models.linear import LinearForecaster
from wickwork.models.recurrent import RecurrentForecaster
from wickwork.sources import files
from wickwork.sources.prepared import PreparedDataset
from wickwork.sources.versions import VersionStore

Forecaster = LinearForecaster | RecurrentForecaster

_FORECASTERS_BY_FAMILY = {
    model_cls.family: model_cls for model_cls in (LinearForecaster, RecurrentForecaster)
}


@dataclass(frozen=True)
class ModelStore:
    """Versioned models stored under ``root``. Each training run on a prepared dataset adds a new version."""

    spark: SparkSession
    root: str

    def versions(self, dataset: PreparedDataset) -> VersionStore:
        """Return the version store for models trained on ``dataset``."""
        return VersionStore(
            self.spark, f"{self.root}/seq{dataset.params.length}_{dataset.version}"
        )

    def newest_data_version(self) -> str:
        """Return the version of the dataset used to train the latest model."""
        version_pairs = [
            (model_version, folder.rpartition("/")[2].partition("_")[2])
            for folder in files.glob_paths(self.spark, self.root, "seq*")
            for model_version in VersionStore(self.spark, folder).folders()
        ]
        if not version_pairs:
            raise FileNotFoundError(
                f"There is no saved model in {self.root}; run the training first."
            )
        return max(version_pairs)[1]

    def save(
        self,
        model: Forecaster,
        dataset: PreparedDataset,
        history: DataFrame | None = None,
        **notes: Any,
    ) -> str:
        """Save a model and its optional loss history, and return the new version."""
        store = self.versions(dataset)
        version = store.next_name()
        with store.create(version, family=model.family, **notes) as folder:
            model.save(self.spark, folder)
            if history is not None:
                history.write.parquet(f"{folder}/history")
        return version

    def load(self, dataset: PreparedDataset, version: str | None = None) -> Forecaster:
        """Load the given model version (default: latest) for ``dataset``."""
        store = self.versions(dataset)
        version, folder = store.locate(version)
        return _FORECASTERS_BY_FAMILY[store.notes(version)["family"]].load(
            self.spark, folder
        )

    def history(
        self, dataset: PreparedDataset, version: str | None = None
    ) -> DataFrame:
        """Read the per-epoch loss history of a saved model."""
        return self.spark.read.parquet(
            f"{self.versions(dataset).locate(version)[1]}/history"
        )

"""Feature snapshots: full copies of the feature table, versioned by UTC timestamp."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wickwork.operators.indicators import filter_labelled_rows
from wickwork.sources.versions import VersionStore


class FeatureSnapshots(VersionStore):
    """Feature snapshots stored under ``root``. The latest is determined by version name, not write order."""

    def write(
        self, features: DataFrame, version: str | None = None, **notes: Any
    ) -> str:
        """Write a snapshot and return its version, which defaults to the current UTC time."""
        version = version or self.next_name()
        with self.create(
            version, schema=features.schema.jsonValue(), **notes
        ) as folder:
            features.write.parquet(folder)
        return version

    def read(self, version: str | None = None) -> DataFrame:
        """Read the given snapshot version, defaulting to the latest."""
        version, folder = self.locate(version)
        return self.spark.read.schema(
            StructType.fromJson(self.notes(version)["schema"])
        ).parquet(folder)

    def read_labelled(self, version: str | None = None) -> DataFrame:
        """Read only the labelled rows of a snapshot."""
        return filter_labelled_rows(self.read(version))

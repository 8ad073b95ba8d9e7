"""Parameters and metrics of every training run, stored as a report that supports schema evolution."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.candles import SERIES
from wickwork.sources.versions import VersionStore

METRICS = ("loss", "mae", "rmse", "r2")


def build_report_rows(
    metrics: DataFrame,
    run_ts: datetime,
    model_version: str,
    data_version: str,
    params: Mapping[str, Any],
) -> DataFrame:
    """Convert one run's per-series metrics to the report schema."""
    return metrics.select(
        F.lit(run_ts).alias("run_ts"),
        *SERIES,
        F.lit(model_version).alias("model_version"),
        F.lit(data_version).alias("data_version"),
        F.lit(repr(dict(params))).alias("params"),
        *METRICS,
    )


class ModelReport(VersionStore):
    """The model report stored under ``root``, with one directory per run."""

    def append(self, run_name: str, df: DataFrame) -> None:
        """Append a run's rows, unless the run is already in the report."""
        if run_name not in self.folders():
            with self.create(run_name) as folder:
                df.write.parquet(folder)

    def read(self) -> DataFrame:
        """Read all runs with a merged schema. Columns missing from a run are null."""
        folders = self.folders().values()
        if not folders:
            raise FileNotFoundError(f"There is no model report in {self.root}.")
        return self.spark.read.option("mergeSchema", True).parquet(*folders)

"""The workspace folder where jobs store their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.candle_store import CandleStore
from wickwork.sources.feature_csv import FeatureExports
from wickwork.sources.model_report import ModelReport
from wickwork.sources.model_store import ModelStore
from wickwork.sources.prepared import PreparedDatasetStore
from wickwork.sources.snapshots import FeatureSnapshots
from wickwork.sources.versions import VersionStore


class Workspace:
    """The pipeline's stores under one ``root`` path, from candles to the model report."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.candles = CandleStore(spark, f"{self.root}/candles")
        self.snapshots = FeatureSnapshots(spark, f"{self.root}/snapshots")
        self.exports = FeatureExports(spark, f"{self.root}/exports")
        self.prepared = PreparedDatasetStore(spark, f"{self.root}/prepared")
        self.models = ModelStore(spark, f"{self.root}/models")
        self.report = ModelReport(spark, f"{self.root}/model_report")

    def publish(self, table_name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version of ``table_name`` and return the stored rows."""
        version_store = VersionStore(self.spark, f"{self.root}/{table_name}")
        with version_store.create(version_store.next_name()) as folder:
            df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def published(self, table_name: str) -> DataFrame:
        """Read the latest version of a published table."""
        return self.spark.read.parquet(
            VersionStore(self.spark, f"{self.root}/{table_name}").locate()[1]
        )

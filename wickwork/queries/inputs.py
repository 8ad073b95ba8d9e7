"""Input loaders and workspace helpers shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.operators.candles import clean_bars
from wickwork.operators.indicators import build_feature_table
from wickwork.operators.sequences import (
    Sequences,
    build_sequences,
    fit_scaler,
    with_scaler,
)
from wickwork.plans.workspace import Workspace
from wickwork.session import new_work_folder
from wickwork.sources.tables import read_table


def load_stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Load and clean the bars from the ``candles`` table."""
    return clean_bars(read_table(spark, folder, "candles"))


def load_training_windows(spark: SparkSession, folder: str) -> Sequences:
    """Build training windows from the features of the stored bars."""
    return build_sequences(
        build_feature_table(load_stored_bars(spark, folder)), presorted=True
    )


def load_scaled_windows(spark: SparkSession, folder: str) -> Sequences:
    """Load the training windows and attach a label scaler fitted per series."""
    sequences = load_training_windows(spark, folder)
    return with_scaler(sequences, fit_scaler(sequences.windows))


def create_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace in the shared folder."""
    return Workspace(spark, new_work_folder(spark, "workspace"))


def create_workspace_with_snapshot(spark: SparkSession, folder: str) -> Workspace:
    """Create a workspace containing a feature snapshot of the stored bars."""
    workspace = create_workspace(spark)
    workspace.snapshots.write(build_feature_table(load_stored_bars(spark, folder)))
    return workspace

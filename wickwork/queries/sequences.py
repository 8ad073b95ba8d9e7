"""Queries for labelling, scaling and profiling training windows, and for evaluating predefined models."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators import metrics, sequences, tensors
from wickwork.operators.candles import SERIES
from wickwork.plans.prepare import prepare
from wickwork.queries.features import feature_table
from wickwork.queries.inputs import (
    create_workspace,
    load_scaled_windows,
    load_training_windows,
    create_workspace_with_snapshot,
)
from wickwork.session import materialize
from wickwork.sources.model_report import build_report_rows
from wickwork.sources.tables import read_table
from wickwork.sources.versions import VERSION_FORMAT

WINDOW_KEY = (*SERIES, "end_ts")
BASELINE_RUN = datetime(2025, 7, 1, tzinfo=UTC)


def recency_model(matrices: np.ndarray) -> np.ndarray:
    """Score windows with an example model: average rows with weight i, then sum features with weight 1/j."""
    _, seq_len, n_features = matrices.shape
    row_weights = np.arange(1, seq_len + 1)
    feature_positions = np.arange(1, n_features + 1)
    return (
        matrices.reshape(len(matrices), -1)
        @ np.outer(row_weights / row_weights.sum(), 1 / feature_positions).ravel()
    )


def sequence_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid 288-bar window with its label and split assignment."""
    return load_training_windows(spark, folder).windows.select(
        *WINDOW_KEY, "start_ts", "window_no", "split", "y_raw"
    )


def window_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first, last and mean row of each scaled window. Use ``tensors.with_matrices`` for all rows."""
    return tensors.with_summaries(
        load_training_windows(spark, folder).select(*WINDOW_KEY)
    ).drop("end_pos")


def window_drop_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bars, labels and windows retained per series after preprocessing."""
    return sequences.audit_dropped_windows(
        materialize(feature_table(spark, folder)), presorted=True
    )


def target_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a label scaler for each series on its training split."""
    return sequences.fit_scaler(load_training_windows(spark, folder).windows)


def target_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 50-bin histogram of the raw label per series and split."""
    return sequences.label_histogram(load_training_windows(spark, folder).windows)


def dataset_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the size, range, mean and invalid values of the inputs and labels per series and split."""
    return tensors.profile_dataset(load_scaled_windows(spark, folder))


def sequence_prepare_job(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare a dataset from the stored bars and read it back with the mean of each window's feature matrix."""
    dataset = prepare(create_workspace_with_snapshot(spark, folder))
    columns = (*WINDOW_KEY, "split", "y_raw", "y")
    return tensors.with_cell_stats(dataset.sequences.select(*columns)).select(
        *columns, "x_mean"
    )


def batch_predict(
    spark: SparkSession, folder: str, model: tensors.SequenceModel = recency_model
) -> DataFrame:
    """Run batch inference on the test windows and return both scaled predictions and predicted prices."""
    test_sequences = load_scaled_windows(spark, folder).where(
        (F.col("split") == "test") & F.col("scale").isNotNull()
    )
    return metrics.with_prices(tensors.predict(test_sequences, model)).select(
        *WINDOW_KEY, "y_raw", "y_pred", "predicted_close"
    )


def price_scale_metrics(
    spark: SparkSession, folder: str, model: tensors.SequenceModel = recency_model
) -> DataFrame:
    """Compute the model's test error metrics per series, in price units and as percentages."""
    return metrics.price_metrics(batch_predict(spark, folder, model))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics in scaled units for the naive (no-change) baseline, per series and split."""
    return metrics.no_change_metrics(load_scaled_windows(spark, folder).windows)


def model_report_append(
    spark: SparkSession, folder: str, run_ts: datetime = BASELINE_RUN
) -> DataFrame:
    """Append the naive baseline's test metrics to the previous runs and return the model report."""
    report = create_workspace(spark).report
    previous_runs_df = read_table(spark, folder, "model_reports")
    report.append("imported", previous_runs_df)
    seq_len = sequences.WindowParams().length
    version = run_ts.strftime(VERSION_FORMAT)
    test_metrics_df = regression_metrics(spark, folder).where(F.col("split") == "test")
    report.append(
        version,
        build_report_rows(
            test_metrics_df,
            run_ts,
            f"baseline_seq{seq_len}",
            version,
            {"seq_len": seq_len},
        ),
    )
    return report.read().select(*previous_runs_df.columns)

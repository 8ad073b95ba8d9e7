"""The end-to-end forecasting pipeline, and inference with a saved model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.times import add_seconds
from wickwork.models.network import LstmNetwork
from wickwork.models.training import TrainParams
from wickwork.operators.candles import SERIES
from wickwork.operators.metrics import with_prices
from wickwork.operators.sequences import WindowParams, build_latest_windows
from wickwork.plans.extract import extract
from wickwork.plans.prepare import prepare
from wickwork.plans.train import train
from wickwork.plans.transform import transform_store
from wickwork.plans.workspace import Workspace


@dataclass(frozen=True)
class ForecastParams:
    """Parameters for a pipeline run. If ``network`` is None, all series share a linear model."""

    windows: WindowParams = WindowParams()
    training: TrainParams = TrainParams()
    network: LstmNetwork | None = None


def run_forecast(
    root: str, fetched: DataFrame, params: ForecastParams = ForecastParams()
) -> DataFrame:
    """Extract, transform, prepare, train and report in the workspace at ``root``, returning one row per series.

    Each stage records its inputs and is skipped if they are unchanged. To resume an
    interrupted run, call this again.
    """
    workspace = Workspace(fetched.sparkSession, root)
    extraction = extract(workspace, fetched)
    prepared = prepare(workspace, params.windows, transform_store(workspace))
    metrics = train(workspace, params.training, params.network, prepared.version)

    split_counts = prepared.sequences.windows.groupBy(*SERIES).agg(
        *(
            F.count_if(F.col("split") == split).alias(f"n_{split}")
            for split in ("train", "test")
        )
    )
    return (
        extraction.series.join(split_counts, list(SERIES), "left")
        .join(
            metrics.select(*SERIES, F.lit(True).alias("trained"), "mae", "rmse", "r2"),
            list(SERIES),
            "left",
        )
        .fillna({"n_train": 0, "n_test": 0, "trained": False})
    )


def forecast_latest(workspace: Workspace, data_version: str | None = None) -> DataFrame:
    """Forecast the close price of each trained series from the most recent bars in the latest snapshot.

    Uses the model and scaler of the prepared dataset ``data_version``, or by default of the last saved model.
    """
    prepared = workspace.prepared.read(
        data_version or workspace.models.newest_data_version()
    )
    model = workspace.models.load(prepared)
    min_windows = (
        workspace.models.versions(prepared)
        .notes()
        .get("settings", {})
        .get("min_windows", 0)
    )
    scaler = prepared.scaler.where(F.col("n_train") + F.col("n_test") >= min_windows)
    predictions = model.score(
        build_latest_windows(workspace.snapshots.read(), prepared.params.length)
    )
    horizon_s = F.col("size_s").cast("bigint") * prepared.params.horizon
    return with_prices(predictions.join(scaler, list(SERIES))).select(
        *SERIES,
        "end_ts",
        add_seconds("end_ts", horizon_s).alias("target_ts"),
        "last_close",
        "mean",
        "scale",
        "y_pred",
        "predicted_close",
    )

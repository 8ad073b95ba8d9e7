"""A robust linear forecaster shared across all series.

One pass over the windows computes the gradient of the Huber loss at the current weights, and a quadratic
upper bound that is tangent to the loss there. Any step that lowers the bound also lowers the true loss, so
several epochs are computed speculatively and the next pass evaluates their exact losses and gradients.
They are accepted while validation loss improves; an epoch that counts against early stopping patience
always starts from a fresh gradient. The result is independent of the window count and partitioning.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from wickwork.models.training import TrainParams, huber_losses
from wickwork.operators.sequences import FEATURES, Sequences
from wickwork.operators.tensors import (
    SUMMARIES,
    WindowBatch,
    as_matrix,
    map_windows,
    with_columns,
    with_summaries,
)
from wickwork.session import materialize
from wickwork.sources import files

# Relative tolerance: variances below this fraction of their scale are rounding noise from constant or collinear inputs.
_EPSILON = 1e-12
_EPOCHS_PER_PASS = 10
_WINDOWS_PER_EPOCH = 2**15
# With up to this many partitions, partial sums are combined on the driver to avoid a shuffle.
_DIRECT_SUMS = 32
_SUMMARIES_COLUMN = "_summaries"


@dataclass(frozen=True)
class LinearForecaster:
    """A linear model with an intercept and 32 coefficients for each entry of ``SUMMARIES`` that it uses."""

    family: ClassVar[str] = "linear"
    intercept: float
    coefficients: dict[str, list[float]]

    def score(self, sequences: Sequences) -> DataFrame:
        """Return the windows with a ``y_pred`` prediction column."""
        return map_windows(
            sequences, lambda batch: [self.predict(batch)], "y_pred DOUBLE"
        )

    def predict(self, batch: WindowBatch) -> np.ndarray:
        """Return the prediction for each window in a batch."""
        return self.predict_from(batch.summaries)

    def predict_from(self, summaries: dict[str, np.ndarray]) -> np.ndarray:
        """Return the prediction for each window, given one matrix per name in ``SUMMARIES``."""
        terms = (
            summaries[name] @ weights for name, weights in self.coefficients.items()
        )
        return sum(terms, np.full(len(summaries[SUMMARIES[0]]), self.intercept))

    def save(self, spark: SparkSession, directory: str) -> None:
        """Save the model to ``directory``."""
        files.write_text(spark, f"{directory}/weights.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> LinearForecaster:
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(files.read_text(spark, f"{directory}/weights.json")))


class Epoch(NamedTuple):
    """The weights after an epoch, and their mean training and validation Huber losses."""

    weights: np.ndarray
    train_loss: float
    val_loss: float


@dataclass
class LinearFit:
    """One training run and its loss history."""

    params: TrainParams
    n_fit: int
    n_val: int
    epochs: list[Epoch] = field(default_factory=list)

    @property
    def epoch_time(self) -> float:
        """Gradient flow time per epoch, equivalent on average to mini-batch descent over a fixed number of windows."""
        return self.params.learning_rate * _WINDOWS_PER_EPOCH / self.params.batch_size

    @property
    def best_epoch(self) -> int:
        """The earliest epoch (1-based) with the lowest validation loss."""
        return 1 + int(np.argmin([epoch.val_loss for epoch in self.epochs]))

    @property
    def finished(self) -> bool:
        """Whether the run has reached ``max_epochs`` or triggered early stopping."""
        n_epochs = len(self.epochs)
        return n_epochs > 0 and (
            n_epochs >= self.params.max_epochs
            or n_epochs - self.best_epoch >= self.params.patience
        )

    @property
    def model(self) -> LinearForecaster:
        """The model from the best epoch. It predicts 0 if there were no training windows."""
        if not self.epochs:
            return LinearForecaster(0.0, {})
        return _build_forecaster(self.epochs[self.best_epoch - 1].weights, SUMMARIES)

    def extend(self, epochs: Sequence[Epoch]) -> int:
        """Append the first speculative epoch, then the rest while validation loss improves. Return the number added."""
        for n_added, epoch in enumerate(epochs):
            if self.finished or (
                n_added
                and not epoch.val_loss < self.epochs[self.best_epoch - 1].val_loss
            ):
                return n_added
            self.epochs.append(epoch)
        return len(epochs)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the loss history, with one row per completed epoch."""
        rows = [
            (
                epoch_no,
                self.n_fit,
                self.n_val,
                epoch.train_loss,
                epoch.val_loss,
                epoch_no == self.best_epoch,
            )
            for epoch_no, epoch in enumerate(self.epochs, start=1)
        ]
        schema = "epoch INT, n_fit BIGINT, n_val BIGINT, train_loss DOUBLE, val_loss DOUBLE, is_best BOOLEAN"
        return spark.createDataFrame(rows, schema)


class HuberFit(NamedTuple):
    """A model fitted to convergence, with its training window count and mean training loss."""

    model: LinearForecaster
    n_train: int
    train_loss: float


class _QuadraticBound(NamedTuple):
    """A quadratic upper bound on the mean training loss, tangent to it at ``weights``."""

    weights: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray

    def descend(self, times: Sequence[float]) -> np.ndarray:
        """Return the weights after gradient descent on the bound for each of ``times`` (step count * step size)."""
        standardizer = self._standardizer()
        eigvals, directions = np.linalg.eigh(
            standardizer.T @ self.curvature @ standardizer
        )
        is_nonzero = eigvals > eigvals[-1] * _EPSILON
        eigvals = eigvals[is_nonzero]
        directions = standardizer @ directions[:, is_nonzero]
        progress = -np.expm1(-np.outer(times, eigvals))
        return (
            self.weights
            - (progress * (self.gradient @ directions) / eigvals) @ directions.T
        )

    def _standardizer(self) -> np.ndarray:
        """Return the matrix that maps weights on standardized inputs, where descent is much faster, to raw weights."""
        moments = self.curvature / self.curvature[0, 0]
        mean = moments[0, 1:]
        mean_square = moments.diagonal()[1:]
        variance = mean_square - mean * mean
        inv_std = np.where(variance > mean_square * _EPSILON, variance, np.inf) ** -0.5
        result = np.diag([1, *inv_std])
        result[0, 1:] = -mean * inv_std
        return result


class _PathEvaluation(NamedTuple):
    """The losses and quadratic bounds at each point of an optimization path."""

    n_fit: int
    n_val: int
    epochs: list[Epoch]
    bounds: list[_QuadraticBound]


def precompute_summaries(sequences: Sequences) -> Sequences:
    """Materialize the window summaries so that fitting and :func:`score_models` do not need the feature rows."""
    return replace(sequences, windows=materialize(_summarized_windows(sequences)))


def _summarized_windows(sequences: Sequences) -> DataFrame:
    if _SUMMARIES_COLUMN in sequences.windows.columns:
        return sequences.windows
    return (
        with_summaries(sequences)
        .withColumn(_SUMMARIES_COLUMN, F.concat(*SUMMARIES))
        .drop(*SUMMARIES)
    )


def score_models(sequences: Sequences, models: Sequence[LinearForecaster]) -> DataFrame:
    """Score all models in one pass, returning one row per window and model with ``model_no`` and ``y_pred``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            summaries = dict(
                zip(
                    SUMMARIES,
                    np.hsplit(as_matrix(batch[_SUMMARIES_COLUMN]), len(SUMMARIES)),
                )
            )
            scores = np.column_stack(
                [model.predict_from(summaries) for model in models]
            )
            yield from with_columns(
                pa.table(batch).drop_columns(_SUMMARIES_COLUMN), {"scores": scores}
            ).to_batches()

    windows = _summarized_windows(sequences)
    fields = [
        *windows.drop(_SUMMARIES_COLUMN).schema,
        StructField("scores", ArrayType(DoubleType())),
    ]
    scored = windows.mapInArrow(score_partition, StructType(fields).toNullable())
    return scored.select("*", F.posexplode("scores").alias("model_no", "y_pred")).drop(
        "scores"
    )


def fit_with_early_stopping(
    sequences: Sequences, *param_sets: TrainParams
) -> list[LinearFit]:
    """Train one model per parameter set on windows split by ``role``. All runs share each pass over the data."""
    train_val = replace(
        sequences, windows=sequences.windows.where(F.col("role") != "test")
    )
    examples = _prepare_examples(train_val, SUMMARIES, F.col("role") == "fit")
    (initial_eval,) = _evaluate_paths(examples, [_zero_weights(SUMMARIES)])
    fits = [
        LinearFit(params, initial_eval.n_fit, initial_eval.n_val)
        for params in param_sets
    ]
    epoch_offsets = np.arange(1, _EPOCHS_PER_PASS + 1)
    active = [(fit, initial_eval.bounds[0]) for fit in fits if fit.n_fit]
    while active:
        paths = _evaluate_paths(
            examples,
            [bound.descend(fit.epoch_time * epoch_offsets) for fit, bound in active],
        )
        updated = [
            (fit, path.bounds[fit.extend(path.epochs) - 1])
            for (fit, _), path in zip(active, paths)
        ]
        active = [(fit, bound) for fit, bound in updated if not fit.finished]
    return fits


def fit_to_convergence(
    sequences: Sequences, inputs: Sequence[str] = SUMMARIES, tolerance: float = 1e-5
) -> HuberFit:
    """Minimize the mean Huber loss of ``y`` over all the given windows, without regularization."""
    examples = _prepare_examples(sequences, inputs, F.lit(True))
    weights = _zero_weights(inputs)
    previous_loss = math.inf
    while True:
        (evaluation,) = _evaluate_paths(examples, [weights], tight=True)
        loss = evaluation.epochs[0].train_loss
        if not (evaluation.n_fit and previous_loss - loss > tolerance * loss):
            return HuberFit(
                _build_forecaster(weights[0], inputs), evaluation.n_fit, loss
            )
        weights = evaluation.bounds[0].descend([math.inf])
        previous_loss = loss


def _zero_weights(inputs: Sequence[str]) -> np.ndarray:
    return np.zeros((1, 1 + len(inputs) * len(FEATURES)))


def _build_forecaster(weights: np.ndarray, inputs: Sequence[str]) -> LinearForecaster:
    coefficients = weights[1:].reshape(len(inputs), -1)
    return LinearForecaster(float(weights[0]), dict(zip(inputs, coefficients.tolist())))


def _prepare_examples(
    sequences: Sequences, inputs: Sequence[str], is_train: Column
) -> DataFrame:
    if inputs == SUMMARIES and _SUMMARIES_COLUMN in sequences.windows.columns:
        return sequences.windows.select(
            F.col(_SUMMARIES_COLUMN).alias("x"), "y", is_train.alias("fitted")
        )
    summaries = with_summaries(sequences.select("y", is_train.alias("fitted")))
    return materialize(summaries.select(F.concat(*inputs).alias("x"), "y", "fitted"))


def _evaluate_paths(
    examples: DataFrame, paths: list[np.ndarray], tight: bool = False
) -> list[_PathEvaluation]:
    """Evaluate optimization paths of equal length in one pass, by computing and combining per-partition sums.

    The default least squares curvature bounds the loss everywhere. With ``tight``, the iteratively
    reweighted least squares (IRLS) curvature is used instead, which is valid only at a path's last point.
    """
    n_steps, n_weights = paths[0].shape
    shapes = {"counts": 2, "train_loss": n_steps, "val_loss": n_steps}
    shapes |= {"gradient": (n_steps, n_weights), "curvature": (n_weights, n_weights)}
    sums_dtype = np.dtype([(name, np.float64, shape) for name, shape in shapes.items()])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        path_sums = np.zeros(len(paths), sums_dtype)
        for batch in filter(len, batches):
            x = np.column_stack([np.ones(len(batch)), as_matrix(batch["x"])])
            y = batch["y"].to_numpy()
            is_train = batch["fitted"].to_numpy(zero_copy_only=False)
            for sums, path in zip(path_sums, paths):
                _accumulate_window_sums(
                    sums, x, x @ path.T - y[:, None], is_train, tight
                )
        flat_sums = path_sums.view(np.float64)
        yield pa.record_batch({"slot": np.arange(len(flat_sums)), "value": flat_sums})

    partial_sums = examples.mapInArrow(
        compute_partial_sums, "slot BIGINT, value DOUBLE"
    )
    if examples.rdd.getNumPartitions() > _DIRECT_SUMS:
        partial_sums = partial_sums.groupBy("slot").sum("value")
    slots, values = (column.to_numpy() for column in partial_sums.toArrow().columns)
    totals = np.zeros(len(paths), sums_dtype)
    np.add.at(totals.view(np.float64), slots, values)
    return [_evaluation_from_sums(sums, path) for sums, path in zip(totals, paths)]


def _accumulate_window_sums(
    sums: np.void, x: np.ndarray, errors: np.ndarray, is_train: np.ndarray, tight: bool
) -> None:
    losses, x = huber_losses(errors), x[is_train]
    weighted_x = (
        x / np.sqrt(np.maximum(np.abs(errors[is_train, -1:]), 1)) if tight else x
    )
    sums["counts"] += [is_train.sum(), (~is_train).sum()]
    sums["train_loss"] += losses[is_train].sum(axis=0)
    sums["val_loss"] += losses[~is_train].sum(axis=0)
    sums["gradient"] += np.clip(errors[is_train], -1, 1).T @ x
    sums["curvature"] += weighted_x.T @ weighted_x


def _evaluation_from_sums(sums: np.void, path: np.ndarray) -> _PathEvaluation:
    n_fit, n_val = map(int, sums["counts"])
    train_loss, gradient, curvature = (
        sums[name] / max(n_fit, 1) for name in ("train_loss", "gradient", "curvature")
    )
    epochs = list(
        map(
            Epoch,
            path,
            train_loss.tolist(),
            (sums["val_loss"] / max(n_val, 1)).tolist(),
        )
    )
    return _PathEvaluation(
        n_fit,
        n_val,
        epochs,
        [_QuadraticBound(*point, curvature) for point in zip(path, gradient)],
    )

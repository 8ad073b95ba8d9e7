"""Scaled window matrices. Spark cogroups windows and their feature rows by block; NumPy scales them."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import wickwork
from wickwork.operators.blocks import BLOCK, explode_block_ids
from wickwork.operators.candles import SERIES
from wickwork.operators.joins import lookup_table
from wickwork.operators.sequences import (
    FEATURES,
    FIXED_DIVISORS,
    RANGE_SCALED,
    STANDARDIZED,
    Sequences,
)

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(wickwork)

# A model maps float32 matrices of shape (windows, length, 32) to one number per window.
SequenceModel = Callable[[np.ndarray], np.ndarray]

SUMMARIES = ("x_first", "x_last", "x_mean")

WINDOWS_PER_BLOCK = 2_048
_WINDOWS_PER_MATRIX_BLOCK = 256

_RANGE_SCALED_SLICE = slice(0, len(RANGE_SCALED))
_STANDARDIZED_SLICE = slice(
    _RANGE_SCALED_SLICE.stop, _RANGE_SCALED_SLICE.stop + len(STANDARDIZED)
)

_ROW_DTYPE = np.dtype([("pos", "<i8"), ("x", "<f4", len(FEATURES))])


class _Stats(NamedTuple):
    """Statistics for every sliding window of ``size`` rows, with one array row per start position."""

    size: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    squares: np.ndarray

    def at(self, starts: np.ndarray | slice) -> _Stats:
        return _Stats(self.size, *(values[starts] for values in self[1:]))

    def then(self, other: _Stats) -> _Stats:
        """Merge each window's statistics with the following window's in ``other`` (Chan, Golub and LeVeque, 1979)."""
        right = other.at(slice(self.size, None))
        left = self.at(slice(len(right.low)))
        size = left.size + right.size
        delta = right.mean - left.mean
        return _Stats(
            size,
            np.minimum(left.low, right.low),
            np.maximum(left.high, right.high),
            left.mean + delta * (right.size / size),
            left.squares
            + right.squares
            + delta * delta * (left.size * right.size / size),
        )


def _sliding_stats(values: np.ndarray, length: int) -> _Stats:
    """Compute statistics for all windows of ``length`` rows in about log2(length) passes, by repeated doubling."""
    stats = row_stats = _Stats(1, values, values, values, np.zeros_like(values))
    for bit in f"{length:b}"[1:]:
        stats = stats.then(stats)
        if bit == "1":
            stats = stats.then(row_stats)
    return stats


class WindowBatch:
    """A batch of windows over shared feature rows. Values are scaled as ``(value - offset) * scale``."""

    def __init__(self, rows: pa.Table, end_positions: np.ndarray, length: int):
        positions, row_indices = np.unique(rows["pos"].to_numpy(), return_index=True)
        self.values = as_matrix(rows["x"].combine_chunks())[row_indices].astype(
            np.float64
        )
        self.starts = np.searchsorted(positions, end_positions) - (length - 1)
        self.length = length

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def stats(self) -> _Stats:
        """Unscaled statistics of each window and feature."""
        return _sliding_stats(self.values, self.length).at(self.starts)

    @cached_property
    def _scaling(self) -> tuple[np.ndarray, np.ndarray]:
        stats = self.stats
        offset = np.zeros_like(stats.low)
        divisor = stats.high - stats.low
        offset[:, _RANGE_SCALED_SLICE] = stats.low[:, _RANGE_SCALED_SLICE]
        offset[:, _STANDARDIZED_SLICE] = stats.mean[:, _STANDARDIZED_SLICE]
        divisor[:, _STANDARDIZED_SLICE] = np.sqrt(
            stats.squares[:, _STANDARDIZED_SLICE] / self.length
        )
        divisor[:, _STANDARDIZED_SLICE.stop :] = list(FIXED_DIVISORS.values())
        return offset, np.divide(
            1, divisor, out=np.zeros_like(divisor), where=divisor > 0
        )

    def scaled(self, values: np.ndarray) -> np.ndarray:
        """Scale one row of values per window, such as ``stats.mean``, using that window's scaling parameters."""
        offset, scale = self._scaling
        return (values - offset) * scale

    @cached_property
    def summaries(self) -> dict[str, np.ndarray]:
        """The first, last and mean row of each scaled window, keyed by the names in ``SUMMARIES``."""
        rows = (
            self.values[self.starts],
            self.values[self.starts + self.length - 1],
            self.stats.mean,
        )
        return {
            name: self.scaled(values).astype(np.float32)
            for name, values in zip(SUMMARIES, rows)
        }

    def matrices(self, indices: np.ndarray) -> np.ndarray:
        """Return the full scaled matrices of the windows at ``indices``, oldest row first."""
        offset, scale = self._scaling
        result = np.empty((len(indices), self.length, len(FEATURES)), np.float32)
        for matrix, window_idx, start in zip(result, indices, self.starts[indices]):
            matrix[:] = (
                self.values[start : start + self.length] - offset[window_idx]
            ) * scale[window_idx]
        return result

    def score(
        self,
        model: SequenceModel,
        indices: np.ndarray | None = None,
        batch_size: int = 128,
    ) -> np.ndarray:
        """Score the windows at ``indices`` (all by default), building ``batch_size`` matrices at a time."""
        indices = np.arange(len(self)) if indices is None else indices
        scores = np.empty(len(indices))
        for start in range(0, len(indices), batch_size):
            batch_slice = slice(start, start + batch_size)
            scores[batch_slice] = np.reshape(
                model(self.matrices(indices[batch_slice])), len(indices[batch_slice])
            )
        return scores


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a 2D NumPy array."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array, with one level of list nesting per extra dimension."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(
        offsets, as_arrow(values.reshape(-1, *values.shape[2:]))
    )


def with_columns(table: pa.Table, columns: dict[str, np.ndarray]) -> pa.Table:
    """Append columns to an Arrow table from Spark, casting timestamps to UTC as Spark requires on return."""
    utc_type = pa.timestamp("us", "UTC")
    fields = [
        field.with_type(utc_type) if pa.types.is_timestamp(field.type) else field
        for field in table.schema
    ]
    table = table.cast(pa.schema(fields))
    for name, values in columns.items():
        table = table.append_column(name, as_arrow(values))
    return table


def _pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Losslessly compress each batch into one binary value per block.

    Adjacent bars share the leading bytes of most features. Byte shuffling makes those bytes
    contiguous so that they compress well; in row-major order they barely compress.
    """
    for batch in filter(len, batches):
        rows = np.empty(len(batch), _ROW_DTYPE)
        rows["pos"], rows["x"] = batch["pos"].to_numpy(), as_matrix(batch["x"])
        row_block_ids = batch[BLOCK].to_numpy()
        sort_indices = row_block_ids.argsort(kind="stable")
        block_ids, starts = np.unique(row_block_ids[sort_indices], return_index=True)
        chunks = np.split(
            rows[sort_indices].view(np.uint8).reshape(len(rows), -1), starts[1:]
        )
        yield pa.record_batch(
            {
                BLOCK: block_ids,
                "packed": [zlib.compress(chunk.T.tobytes(), 1) for chunk in chunks],
            }
        )


def _unpack_rows(packed: pa.ChunkedArray) -> pa.Table:
    chunks = (
        np.frombuffer(zlib.decompress(chunk), np.uint8) for chunk in packed.to_pylist()
    )
    rows = np.frombuffer(
        b"".join(
            chunk.reshape(_ROW_DTYPE.itemsize, -1).T.tobytes() for chunk in chunks
        ),
        _ROW_DTYPE,
    )
    return pa.table({name: as_arrow(rows[name]) for name in _ROW_DTYPE.names})


def map_windows(
    sequences: Sequences,
    func: Callable[[WindowBatch], list[np.ndarray]],
    new_columns_ddl: str,
    windows_per_block: int = WINDOWS_PER_BLOCK,
) -> DataFrame:
    """Add the columns declared in ``new_columns_ddl`` to the windows. ``func`` must return them in that order.

    A task holds at most ``windows_per_block`` windows at a time. Rows of blocks whose windows
    were all filtered out are dropped before the shuffle.
    """
    length = sequences.length
    new_fields = StructType.fromDDL(new_columns_ddl)
    windows = sequences.windows.withColumn(
        BLOCK, F.expr(f"end_pos div {windows_per_block}")
    )
    rows = sequences.rows.select(
        "pos", "x", explode_block_ids("pos", windows_per_block, length - 1).alias(BLOCK)
    )
    if sequences.filtered:
        rows = rows.join(
            lookup_table(windows.select(BLOCK).distinct()), BLOCK, "left_semi"
        )
    rows = rows.mapInArrow(_pack_rows, f"{BLOCK} BIGINT, packed BINARY")

    def process_block(block_windows: pa.Table, block_rows: pa.Table) -> pa.Table:
        columns = func(
            WindowBatch(
                _unpack_rows(block_rows["packed"]),
                block_windows["end_pos"].to_numpy(),
                length,
            )
        )
        return with_columns(
            block_windows, dict(zip(new_fields.names, columns, strict=True))
        )

    schema = StructType([*windows.schema, *new_fields]).toNullable()
    return (
        windows.groupBy(BLOCK)
        .cogroup(rows.groupBy(BLOCK))
        .applyInArrow(process_block, schema)
        .drop(BLOCK)
    )


def with_matrices(sequences: Sequences) -> DataFrame:
    """Add each window's full scaled matrix as ``x``. This takes 36 KB per window of 288 bars."""
    return map_windows(
        sequences,
        lambda batch: [batch.matrices(np.arange(len(batch)))],
        "x ARRAY<ARRAY<FLOAT>>",
        _WINDOWS_PER_MATRIX_BLOCK,
    )


def with_summaries(sequences: Sequences) -> DataFrame:
    """Add the first, last and mean row of each window's scaled matrix."""
    new_columns_ddl = ", ".join(f"{name} ARRAY<FLOAT>" for name in SUMMARIES)
    return map_windows(
        sequences, lambda batch: list(batch.summaries.values()), new_columns_ddl
    )


def with_cell_stats(sequences: Sequences) -> DataFrame:
    """Add the minimum, maximum and mean of each window's scaled matrix."""

    def compute_cell_stats(batch: WindowBatch) -> list[np.ndarray]:
        mins, maxs, means = (
            batch.scaled(values)
            for values in (batch.stats.low, batch.stats.high, batch.stats.mean)
        )
        return [mins.min(axis=1), maxs.max(axis=1), means.mean(axis=1)]

    return map_windows(
        sequences, compute_cell_stats, "x_min DOUBLE, x_max DOUBLE, x_mean DOUBLE"
    )


def predict(
    sequences: Sequences, model: SequenceModel, batch_size: int = 128
) -> DataFrame:
    """Add the model's prediction for each window's matrix as ``y_pred``. The model must be picklable."""
    return map_windows(
        sequences,
        lambda batch: [batch.score(model, batch_size=batch_size)],
        "y_pred DOUBLE",
    )


def profile_dataset(sequences: Sequences, zero_tol: float = 1e-5) -> DataFrame:
    """Compute counts, range, mean and NaN/infinity flags of inputs ``x`` and labels ``y`` per series and split."""
    n_cells = sequences.length * len(FEATURES)
    window_stats = with_cell_stats(
        sequences.where(F.col("y").isNotNull()).select(*SERIES, "split", "y")
    ).selectExpr(
        *SERIES,
        "split",
        f"""stack(2, 'x', {n_cells}L, x_min, x_max, x_mean, 'y', 1L, double(y), double(y), double(y))
            AS (tensor, cells, low, high, mean)""",
    )
    agg_exprs = {
        "min_value": F.min("low"),
        "max_value": F.max("high"),
        "mean_value": F.avg("mean"),
    }
    return window_stats.groupBy(*SERIES, "split", "tensor").agg(
        F.count("*").alias("n_windows"),
        F.sum("cells").alias("n_values"),
        *(
            F.when(F.abs(value) < zero_tol, 0.0).otherwise(value).alias(name)
            for name, value in agg_exprs.items()
        ),
        F.bool_or(F.isnan("low")).alias("has_nan"),
        F.bool_or((F.col("low") == -np.inf) | (F.col("high") == np.inf)).alias(
            "has_inf"
        ),
    )

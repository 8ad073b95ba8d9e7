"""Scalable sorting, ranking and running aggregates for groups of any size.

``Window.partitionBy(key)`` sends a whole group to one task. This module instead range-partitions the rows
into balanced slices, regardless of key skew, and carries one summary row from each slice to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.session import materialize_with_metrics

POS = "_pos"
_PARTITION = "_partition"
_SLICE = "_slice"
_IS_SLICE_END = "_ends_slice"

# Largest n for which Spark applies a top-n window limit on the map side.
_MAP_SIDE_LIMIT = 1_000
_TOP_N_GROUPS = 256
_LITERAL_PARTITIONS = 64


@dataclass(frozen=True)
class SortedRows:
    """Checkpointed rows, sorted by group keys and then ordering columns, with a 0-based index in ``POS``."""

    sliced: DataFrame
    keys: tuple[str, ...]
    count: int
    n_slices: int

    @property
    def rows(self) -> DataFrame:
        """The rows with their ``POS`` index, without the internal slice columns."""
        return self.sliced.drop(_SLICE, _IS_SLICE_END)

    def with_columns(self, columns: dict[str, Column]) -> SortedRows:
        """Add or replace columns, preserving row order."""
        return replace(self, sliced=self.sliced.withColumns(columns))

    def running(
        self, aggregate: Callable[[str], Column], **values: Column
    ) -> DataFrame:
        """Add the running ``F.sum``, ``F.min`` or ``F.max`` of each value within its group. Rows stay sorted."""
        rows = self.sliced.withColumns(values)
        if self.n_slices > 1:
            # Only the last group of a slice can continue into the next. Its running aggregate is prepended
            # to that slice as a row with a null position; the last slice's goes to an extra partition.
            carry_window = Window.partitionBy(*self.keys, _IS_SLICE_END).orderBy(_SLICE)
            carry_rows = (
                rows.where(_IS_SLICE_END)
                .groupBy(*self.keys, _IS_SLICE_END, (F.col(_SLICE) + 1).alias(_SLICE))
                .agg(*(aggregate(name).alias(name) for name in values))
                .withColumns(
                    {name: aggregate(name).over(carry_window) for name in values}
                )
            )
            rows = rows.unionByName(carry_rows, allowMissingColumns=True)
        running_window = (
            Window.partitionBy(_SLICE, *self.keys)
            .orderBy(POS)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            rows.repartitionById(self.n_slices + 1, _SLICE)
            .withColumns(
                {name: aggregate(name).over(running_window) for name in values}
            )
            .where(F.col(POS).isNotNull())
            .drop(_SLICE, _IS_SLICE_END)
        )


def sort_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> SortedRows:
    """Sort globally by ``keys`` and ``order`` and number the rows."""
    return number_rows(rows.sort(*keys, *order), keys)


def number_rows(rows: DataFrame, keys: Sequence[str]) -> SortedRows:
    """Number rows that are already sorted within and across partitions, without a shuffle."""
    rows = rows.withColumns(
        {_PARTITION: F.spark_partition_id(), POS: F.monotonically_increasing_id()}
    )
    metrics = F.count("*"), F.min(POS), F.min(_PARTITION), F.max(_PARTITION)
    materialized, (count, first_id, min_partition, max_partition) = (
        materialize_with_metrics(rows, *metrics)
    )
    key_hash = F.xxhash64(F.lit(0), *keys)
    # One row per partition: partition id, row count, first row id and the key hash of its last row.
    stats = [(min_partition or 0, count, first_id or 0, 0)]
    if min_partition != max_partition:
        stats = sorted(
            materialized.groupBy(_PARTITION)
            .agg(F.count("*"), F.min(POS), F.max_by(key_hash, POS))
            .collect()
        )

    partition_ids, sizes, first_ids, last_groups = map(
        np.array, zip(*stats, strict=True)
    )
    metadata = {
        _SLICE: np.arange(len(sizes)),
        "_shift": sizes.cumsum() - sizes - first_ids,
        "_last_group": last_groups,
    }
    numbered = _with_partition_values(
        materialized, partition_ids, metadata
    ).withColumns(
        {
            POS: F.col(POS) + F.col("_shift"),
            _SLICE: F.col(_SLICE).cast("int"),
            _IS_SLICE_END: key_hash == F.col("_last_group"),
        }
    )
    return SortedRows(
        numbered.drop(_PARTITION, "_shift", "_last_group"),
        tuple(keys),
        count,
        len(stats),
    )


def _with_partition_values(
    rows: DataFrame, partition_ids: np.ndarray, metadata: dict[str, np.ndarray]
) -> DataFrame:
    """Add per-partition values as literals, or with a broadcast join if there are many, to bound the plan size."""
    if partition_ids[-1] >= _LITERAL_PARTITIONS:
        lookup = rows.sparkSession.createDataFrame(
            pa.table({_PARTITION: partition_ids, **metadata})
        )
        return rows.join(F.broadcast(lookup), _PARTITION, "left")
    indices = partition_ids.searchsorted(np.arange(partition_ids[-1] + 1))
    literals = {
        name: ", ".join(f"{value}L" for value in values[indices])
        for name, values in metadata.items()
    }
    return rows.withColumns(
        {
            name: F.expr(f"array({values})[{_PARTITION}]")
            for name, values in literals.items()
        }
    )


def rank_within(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    size: Column | int = 1,
) -> DataFrame:
    """Add a 0-based row number within each group as the column ``name``. The result is sorted.

    ``size`` is the row weight: each row spans that many consecutive numbers and is assigned the first.
    """
    cumulative = sort_rows(rows, keys, order).running(F.sum, **{name: F.lit(size)})
    return cumulative.withColumn(name, F.col(name) - size).drop(POS)


def top_n(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in the column ``name``.

    Each task keeps its local top ``n``. These are merged in two stages, the first on a salted key,
    so that a group spread over many tasks does not overload the task that computes its final ranking.
    """
    if n > _MAP_SIDE_LIMIT:
        ranked = rank_within(rows, keys, order, name).where(F.col(name) < n)
        return ranked.withColumn(name, (F.col(name) + 1).cast("int"))

    def limit_per_group(candidates: DataFrame, *group_keys: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        return candidates.withColumn(name, rank).where(F.col(name) <= n)

    partial_top_n = limit_per_group(
        rows.withColumn("_heat", F.spark_partition_id() % _TOP_N_GROUPS), *keys, "_heat"
    )
    return limit_per_group(partial_top_n.drop("_heat", name), *keys)


def prefilter_top_n(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Drop rows whose dense rank within their group and input partition exceeds ``n``, before any shuffle."""
    if n > _MAP_SIDE_LIMIT:
        return rows
    rank = F.dense_rank().over(Window.partitionBy(*keys, "_task").orderBy(*order))
    ranked = rows.withColumn("_task", F.spark_partition_id()).withColumn("_place", rank)
    return ranked.where(F.col("_place") <= n).drop("_task", "_place")


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the largest ``order_by``. Uses map-side aggregation."""
    return _one_per_key(rows, keys, F.max_by, order_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str = "seq"
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the smallest ``order_by``. Uses map-side aggregation."""
    return _one_per_key(rows, keys, F.min_by, order_by)


def _one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[..., Column],
    order_by: Column | str,
) -> DataFrame:
    """Select one row per key, aggregating each column separately so that unused ones can be pruned.

    Rows that tie on ``order_by`` must therefore be exact duplicates.
    """
    agg_exprs = (
        aggregate(name, order_by).alias(name)
        for name in rows.columns
        if name not in keys
    )
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)

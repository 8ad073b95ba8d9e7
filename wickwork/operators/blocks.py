"""Row-based window functions over series of any length, computed in overlapping blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.operators.joins import lookup_table
from wickwork.operators.ordering import POS, SortedRows, sort_rows
from wickwork.session import materialize

BLOCK = "_block"
_TASK = "_task"

# Spark buffers a window partition of up to this many rows in a plain in-memory array.
BLOCK_ROWS = 4_096
# The number of partial states reduced per group at each level of `OverlappingBlocks.states_before`.
FAN_IN = 128
_MIN_TASK_ROWS = 1_024


def explode_block_ids(position: str, size: int, before: int, after: int = 0) -> Column:
    """Explode to the ID of each block of ``size`` rows whose window frames include the row at ``position``."""
    first = f"greatest({position} - {after}, 0) div {size}"
    last = f"({position} + {before}) div {size}"
    return F.explode(F.expr(f"sequence({first}, {last})"))


@dataclass(frozen=True)
class OverlappingBlocks:
    """Sorted rows split into equal-sized blocks, each padded with copies of the rows ``before`` and ``after`` it.

    The overlap is measured in rows, so time gaps do not affect it.
    """

    source: SortedRows
    before: int = 0
    after: int = 0
    max_rows: int = BLOCK_ROWS

    @cached_property
    def tasks(self) -> int:
        """The task count: at least one per source slice, and a multiple of the core count if there are enough rows."""
        cores = self.source.sliced.sparkSession.sparkContext.defaultParallelism
        max_tasks = cores * math.ceil(self.source.n_slices / cores)
        return max(
            self.source.n_slices,
            min(max_tasks, 1 + math.ceil(self.source.count / _MIN_TASK_ROWS)),
        )

    @property
    def size(self) -> int:
        """Rows per block, excluding overlap: rows per task, capped to fit ``max_rows``, but always above the overlap."""
        overlap = self.before + self.after + 1
        return max(
            min(math.ceil(self.source.count / self.tasks), self.max_rows - overlap),
            overlap,
        )

    @property
    def count(self) -> int:
        """The number of blocks."""
        return max(math.ceil(self.source.count / self.size), 1)

    @cached_property
    def window(self) -> WindowSpec:
        """The window spec for one group within one block, ordered by position."""
        return Window.partitionBy(_TASK, BLOCK, *self.source.keys).orderBy(POS)

    def owning(self, wanted: Column, back: int = 0) -> DataFrame:
        """Return the distinct ``BLOCK`` IDs of the rows matching ``wanted`` and the ``back`` rows preceding each."""
        return (
            self.source.rows.where(wanted)
            .select(explode_block_ids(POS, self.size, 0, back).alias(BLOCK))
            .distinct()
        )

    def compute(
        self,
        projections: Sequence[dict[str, Column]],
        seeds: DataFrame | None = None,
        block_ids: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``projections`` in order over :attr:`window`, then drop the overlap so each row appears once.

        ``seeds`` are extra rows that sort first in their ``BLOCK`` and summarize all preceding rows.
        Each task processes a contiguous range of blocks, which preserves the source order within and
        across partitions. If ``block_ids`` is given, only those blocks are computed, spread across the tasks.
        """
        rows = self.source.rows.withColumn(
            BLOCK, explode_block_ids(POS, self.size, self.before, self.after)
        )
        if seeds is not None:
            rows = rows.unionByName(seeds, allowMissingColumns=True)
        rows = self._to_tasks(rows, block_ids).sortWithinPartitions(
            _TASK, BLOCK, *self.source.keys, POS
        )
        for projection in projections:
            rows = rows.withColumns(projection)
        return rows.where(f"{POS} div {self.size} = {BLOCK}").drop(_TASK, BLOCK)

    def states_before(self, state: Column, merge_expr: str) -> DataFrame:
        """For each group and ``BLOCK``, aggregate the ``state`` of all rows preceding the block and its overlap.

        ``state`` is a struct that describes one row and sorts in row order, or null to skip the row.
        ``merge_expr`` is an associative SQL lambda that merges the states of two adjacent row ranges.
        """
        keys = self.source.keys
        rows = self.source.rows.withColumn(
            BLOCK, F.expr(f"({POS} + {self.before}) div {self.size}")
        )
        states = _reduce_group_states(
            self._to_tasks(rows).groupBy(_TASK, *keys, BLOCK), state, merge_expr
        ).drop(_TASK)
        return _scan(states, keys, self.count, merge_expr).where(
            F.col("state").isNotNull()
        )

    def _to_tasks(
        self, rows: DataFrame, block_ids: DataFrame | None = None
    ) -> DataFrame:
        if block_ids is not None:
            blocks = sort_rows(block_ids, [], [BLOCK])
            task_ids = blocks.rows.selectExpr(
                BLOCK,
                f"int({POS} * {self.tasks} div {max(blocks.count, 1)}) AS {_TASK}",
            )
            return rows.join(lookup_table(task_ids), BLOCK).repartitionById(
                self.tasks, _TASK
            )
        task_id = F.expr(f"int({BLOCK} * {self.tasks} div {self.count})")
        return (
            rows.where(f"{BLOCK} < {self.count}")
            .withColumn(_TASK, task_id)
            .repartitionById(self.tasks, _TASK)
        )


def _reduce_states(rows: DataFrame, merge_expr: str) -> DataFrame:
    """Reduce the ``parts`` array to a single ``state``. ``explode`` ensures the reduction is evaluated only once."""
    reduce_expr = f"explode(array(aggregate(slice(parts, 2, size(parts)), get(parts, 0), {merge_expr})))"
    return rows.withColumn("state", F.expr(reduce_expr)).drop("parts")


def _reduce_group_states(
    grouped: GroupedData, state: Column | str, merge_expr: str
) -> DataFrame:
    return _reduce_states(
        grouped.agg(F.sort_array(F.collect_list(state)).alias("parts")), merge_expr
    )


def _scan(
    states: DataFrame, keys: Sequence[str], n_blocks: int, merge_expr: str
) -> DataFrame:
    """Compute an exclusive prefix scan of the block states, using a tree with ``FAN_IN`` rows per group."""
    states = states.withColumn("_parent", F.expr(f"{BLOCK} div {FAN_IN}"))
    if n_blocks > FAN_IN:
        states = materialize(states)
        parents = _reduce_group_states(
            states.groupBy(*keys, F.col("_parent").alias(BLOCK)), "state", merge_expr
        )
        # Union each parent's prefix state with its children as a row with a null block ID, which sorts first.
        prefixes = _scan(
            parents, keys, math.ceil(n_blocks / FAN_IN), merge_expr
        ).withColumnRenamed(BLOCK, "_parent")
        states = states.unionByName(prefixes, allowMissingColumns=True)
    sibling_window = (
        Window.partitionBy(*keys, "_parent")
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_states = states.select(
        *keys, BLOCK, F.collect_list("state").over(sibling_window).alias("parts")
    )
    return _reduce_states(preceding_states.where(f"{BLOCK} IS NOT NULL"), merge_expr)

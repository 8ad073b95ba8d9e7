"""Join utilities that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wickwork.operators.ordering import POS, sort_rows
from wickwork.session import materialize_with_metrics

BROADCAST_BYTES = 64 * 2**20

_RANGE_CHUNK_SIZE = 4_096


def lookup_table(table: DataFrame) -> DataFrame:
    """Materialize a table with one row per join key, and broadcast it if its estimated size is small enough.

    Larger tables use a sort-merge join. Checkpointing gives the table its own exchange, which
    adaptive query execution (AQE) needs in order to split skewed partitions.
    """
    row_bytes = sum(
        (_extra_bytes(field) for field in table.schema),
        F.lit(8 * (len(table.columns) + 1)),
    )
    table, [total_bytes] = materialize_with_metrics(
        table, F.zeroifnull(F.sum(row_bytes))
    )
    return F.broadcast(table) if total_bytes <= BROADCAST_BYTES else table.hint("merge")


def shuffled_table(table: DataFrame) -> DataFrame:
    """Prepare a table that grows with the data for a shuffle join, without extra jobs or checkpoints.

    Spark would otherwise run the join in the same stage as the final aggregation, and could not split the
    other side's skewed partitions. Passing the rows through a generator gives the join its own exchange.
    """
    return table.select(F.inline(F.array(F.struct("*"))))


def _extra_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return 0


def value_range(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals, enabling predicate pushdown for filters on them."""
    data_type = rows.schema[column].dataType
    is_timestamp = isinstance(data_type, TimestampType)
    value = F.unix_micros(column) if is_timestamp else F.col(column)
    bounds = [F.lit(b) for b in rows.agg(F.min(value), F.max(value)).collect()[0]]
    lower, upper = (
        F.timestamp_micros(b.cast("bigint")) if is_timestamp else b.cast(data_type)
        for b in bounds
    )
    return lower, upper


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def merge_columns(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Full outer join the tables in one shuffle. They must have one row per key and disjoint non-key columns."""
    rows = union_all(tables).dropna(subset=list(keys))
    return rows.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in rows.columns if name not in keys)
    )


def expand_range(rows: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last`` inclusive, stored in column ``name``.

    Ranges are chunked and repartitioned so that a large range is spread across tasks.
    """
    chunks = (
        rows.where(first <= last)
        .withColumn("_last", last)
        .withColumn(
            "_first",
            F.explode(F.sequence(first, last, F.lit(_RANGE_CHUNK_SIZE).cast("bigint"))),
        )
        .repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    chunk_values = F.sequence(
        "_first", F.least("_last", F.col("_first") + (_RANGE_CHUNK_SIZE - 1))
    )
    return chunks.withColumn(name, F.explode(chunk_values)).drop("_first", "_last")


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    probe_time: Column,
    event_time: Column,
    forward: bool = False,
    tie: str = "seq",
) -> DataFrame:
    """Join each probe row to the latest event with the same key at or before its time, as the struct ``match``.

    With ``forward``, match the earliest event at or after that time instead. Times must be integers. The
    event column ``tie`` breaks ties between events with the same time. Unmatched probes get a null ``match``.

    Probes and events are sorted together and the latest event is forward-filled, so the work is
    linear in both inputs and no range join is needed.
    """
    event_struct = F.struct(*(name for name in events.columns if name not in on))
    if forward:
        probe_time = F.bitwise_not(probe_time)
        event_time = F.bitwise_not(event_time)
    deduplicated_events = (
        events.dropna(subset=list(on))
        .groupBy(*on, event_time.alias("_at"))
        .agg((F.min_by if forward else F.max_by)(event_struct, tie).alias("match"))
    )
    # Events have a null `_probe`, so they sort first. The hash spreads probes with the same time across partitions.
    timeline = probes.withColumns(
        {"_at": probe_time, "_probe": F.xxhash64(*probes.columns)}
    ).unionByName(deduplicated_events, allowMissingColumns=True)
    is_event = F.col("_probe").isNull()
    return (
        sort_rows(timeline, on, ["_at", "_probe"])
        .running(
            F.max, match=F.when(is_event, F.struct(POS, F.col("match").alias("event")))
        )
        .where(~is_event)
        .select(*probes.columns, F.col("match.event").alias("match"))
    )

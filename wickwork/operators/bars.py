"""Aggregate ticks into bars and roll bars up to longer periods. Periods are aligned to the Unix epoch."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null
from wickwork.functions.times import DAY, MINUTE, period_start
from wickwork.operators.candles import OHLCV, SERIES
from wickwork.operators.joins import union_all

# The bar sizes that the broker offers, in seconds.
BAR_SIZES = (
    1,
    5,
    10,
    15,
    30,
    60,
    120,
    300,
    600,
    900,
    1800,
    3600,
    7200,
    14400,
    28800,
    43200,
    86400,
    604800,
    2592000,
)

_MAX_DIRECT_BAR_SECONDS = 5 * MINUTE
_TICKS_PER_TASK = 200_000

# A partial aggregate of a bar. Each stores its first and last tick, so partial bars can be merged in any order.
_TICK_TYPE = "STRUCT<ts: TIMESTAMP, seq: BIGINT, price: DOUBLE>"
PARTIAL_BAR_SCHEMA = f"symbol STRING, ts TIMESTAMP, first {_TICK_TYPE}, last {_TICK_TYPE}, high DOUBLE, low DOUBLE, volume DOUBLE, n_ticks BIGINT"


def filter_priced_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the ticks with a finite price. Duplicates are not removed."""
    return ticks.where(finite_or_null("price").isNotNull())


def aggregate_partial_bars(ticks: DataFrame, size_s: int) -> DataFrame:
    """Aggregate ticks into partial bars of ``size_s`` seconds, matching ``PARTIAL_BAR_SCHEMA``.

    Long bars are merged from partial bars of at most a minute, so no task gets a high-volume symbol's whole day.
    """
    if size_s <= _MAX_DIRECT_BAR_SECONDS:
        return _aggregate_partial_bars(
            ticks, size_s, size_s, _shuffle_partition_count(ticks)
        ).drop("span")
    return merge_parts(
        aggregate_partial_bars(ticks, math.gcd(size_s, MINUTE)),
        ["symbol", period_start("ts", size_s).alias("ts")],
    )


def _shuffle_partition_count(ticks: DataFrame) -> int | None:
    """Return a multiple of the core count that bounds the ticks per partition, or None to let Spark choose.

    Spark sizes shuffle partitions by compressed bytes, but the bars built from a tick take many times that in memory.
    """
    if ticks.isStreaming or (n_ticks := ticks.count()) <= _TICKS_PER_TASK:
        return None
    cores = ticks.sparkSession.sparkContext.defaultParallelism
    return cores * math.ceil(n_ticks / (_TICKS_PER_TASK * cores))


def _repartition_by_span(
    rows: DataFrame, span_s: int, n_partitions: int | None
) -> DataFrame:
    """Repartition by symbol and ``span``, the start of each row's period of ``span_s`` seconds."""
    rows = rows.withColumn("span", period_start("ts", span_s))
    return (
        rows.repartition(n_partitions, "symbol", "span")
        if n_partitions
        else rows.repartition("symbol", "span")
    )


def _aggregate_partial_bars(
    ticks: DataFrame, size_s: int, span_s: int, n_partitions: int | None
) -> DataFrame:
    """Deduplicate ticks and aggregate them into partial bars with a single shuffle by symbol and ``span``."""
    quantity = F.coalesce(finite_or_null("qty"), F.lit(0.0)).alias("volume")
    priced_ticks = filter_priced_ticks(ticks).select(
        "seq", "symbol", "ts", "price", quantity
    )
    deduped = _repartition_by_span(priced_ticks, span_s, n_partitions).distinct()
    tick = F.struct("ts", "seq", "price")
    price = F.col("price")
    partial_bars = deduped.withColumns(
        {"first": tick, "last": tick, "high": price, "low": price, "n_ticks": F.lit(1)}
    )
    return merge_parts(
        partial_bars, ["symbol", "span", period_start("ts", size_s).alias("ts")]
    )


def merge_parts(
    parts: DataFrame, keys: Sequence[Column | str] = ("symbol", "ts")
) -> DataFrame:
    """Merge partial bars that share the same ``keys``."""
    return parts.groupBy(*keys).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("n_ticks").alias("n_ticks"),
    )


def finalize_bars(
    parts: DataFrame, keys: Sequence[str] = ("symbol", "ts")
) -> DataFrame:
    """Convert fully merged partial bars to OHLCV bars."""
    open_close_columns = {"open": F.col("first.price"), "close": F.col("last.price")}
    return parts.withColumns(open_close_columns).select(*keys, *OHLCV, "n_ticks")


def tick_bars(ticks: DataFrame, size_s: int) -> DataFrame:
    """Build bars of ``size_s`` seconds for every symbol. A period without ticks has no bar."""
    return finalize_bars(aggregate_partial_bars(ticks, size_s))


def multi_size_bars(ticks: DataFrame, sizes: Sequence[int] = BAR_SIZES) -> DataFrame:
    """Build bars for each of ``sizes``, given in seconds.

    Ticks are shuffled once, by symbol and minute, to build one-second bars and from them every
    size that divides a minute. Only minute bars are shuffled again, by symbol and day, for multiples
    of a minute. In both shuffles, more ticks increase the number of partitions rather than their size.
    """
    if min(sizes) <= 0:
        raise ValueError("Every bar size must be positive.")

    def resample(bars: DataFrame, targets: list[int], *extra_keys: str) -> DataFrame:
        exploded = bars.withColumn(
            "size_s", F.explode(F.lit(targets).cast("array<int>"))
        )
        grouped = exploded.groupBy(
            *SERIES, *extra_keys, period_start("ts", F.col("size_s")).alias("ts")
        )
        return grouped.agg(*_rollup_aggregates(), F.sum("n_ticks").alias("n_ticks"))

    n_partitions = _shuffle_partition_count(ticks)
    second_bars = finalize_bars(
        _aggregate_partial_bars(ticks, 1, MINUTE, n_partitions),
        ["symbol", "span", "ts"],
    )
    minute_bars = _repartition_by_span(
        resample(second_bars, [MINUTE], "span"), DAY, n_partitions
    )
    minute_multiples = [size for size in sizes if MINUTE % size and size % MINUTE == 0]
    tiers = [
        (second_bars, [size for size in sizes if MINUTE % size == 0], "span"),
        (minute_bars, [size for size in minute_multiples if DAY % size == 0], "span"),
        (minute_bars, [size for size in minute_multiples if DAY % size]),
        (second_bars, [size for size in sizes if MINUTE % size and size % MINUTE]),
    ]
    return union_all(
        resample(bars, targets, *extra_keys)
        for bars, targets, *extra_keys in tiers
        if targets
    ).drop("span")


def roll_up(bars: DataFrame, target_sizes: Sequence[int]) -> DataFrame:
    """Roll each series up to every target size that is a larger multiple of its own bar size.

    Nulls are ignored. ``complete`` indicates whether the period has all of its bars.
    """
    size, target = F.col("size_s"), F.col("target_s")
    return (
        bars.withColumn("target_s", F.explode(F.lit(list(target_sizes))))
        .where((size > 0) & (target > size) & (F.try_mod(target, size) == 0))
        .groupBy(*SERIES, "target_s", period_start("ts", target).alias("ts"))
        .agg(*_rollup_aggregates(), F.count("*").alias("n_bars"))
        .withColumn("complete", F.col("n_bars") * size == target)
    )


def _rollup_aggregates() -> list[Column]:
    """Return the OHLCV aggregate expressions that combine several bars into one."""

    def ts_if_not_null(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), F.col("ts"))

    return [
        F.min_by("open", ts_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", ts_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
    ]

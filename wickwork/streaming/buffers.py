"""A bounded buffer of live bars per series.

A message replaces the buffered bar with the same start time. Otherwise its bar is inserted, first
evicting the oldest bar if the buffer is full, even when the new bar is older than the evicted one.
Messages need not be replayed one by one, because a buffer of ``n`` bars always ends up with:

* the ``n - 1`` latest bars ever seen, since none of them can be the oldest of ``n``; and
* one extra bar. This is the most recently received of the other bars, provided it arrived after all
  the latest bars were first inserted. Otherwise it was evicted, and the next latest bar takes the slot.

A batch therefore reduces to aggregations and two top-n queries, regardless of the message count per series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.times import MICROS_PER_SECOND
from wickwork.operators.candles import OHLCV, SERIES, parse_live_candles, top_n_bars
from wickwork.operators.catalog import symbol_lookup
from wickwork.operators.joins import lookup_table, union_all
from wickwork.operators.ordering import top_n
from wickwork.streaming.job import OrderedState, StreamJob

_BAR_COLUMNS = ("start_s", "ts", "seq", "origin", *OHLCV)
_SCHEMA = """
    symbol STRING, size_s INT,
    bars ARRAY<STRUCT<
        start_s DOUBLE, ts TIMESTAMP, seq BIGINT, origin STRING,
        open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE>>"""


def apply_messages(
    buffered_bars: DataFrame, live_bars: DataFrame, capacity: int
) -> DataFrame:
    """Apply ``live_bars`` to ``buffered_bars`` in ``seq`` order and return the ``bars`` array of each series."""
    arrival_seq = F.col("arrival")
    bars = (
        union_all([buffered_bars, live_bars.withColumn("arrival", F.col("seq"))])
        .groupBy(*SERIES, "start_s")
        .agg(
            F.when(F.count(arrival_seq) == F.count("*"), F.min(arrival_seq)).alias(
                "entered"
            ),
            F.max(arrival_seq).alias("sent"),
            F.max_by(F.struct(*_BAR_COLUMNS), F.struct(arrival_seq)).alias("bar"),
        )
    )
    candidates = union_all(
        top_n(bars, SERIES, order, capacity, "place")
        for order in ([F.desc("start_s")], [F.desc("sent"), "start_s"])
    )
    newest_first = F.sort_array(
        F.collect_set(F.struct("start_s", "entered", "sent", "bar")), asc=False
    )
    last_sent = F.array_max(
        F.transform("others", lambda other: F.struct(other["sent"], other["bar"]))
    )
    is_retained = last_sent["sent"].isNotNull() & (
        F.struct(last_sent["sent"]) > F.struct(F.array_max("newest.entered"))
    )
    extra_bar = F.when(is_retained, last_sent["bar"]).otherwise(F.get("others.bar", 0))
    return (
        candidates.groupBy(*SERIES)
        .agg(
            F.slice(newest_first, 1, capacity - 1).alias("newest"),
            F.slice(newest_first, capacity, capacity + 1).alias("others"),
        )
        .select(
            *SERIES,
            F.array_compact(F.array_append("newest.bar", extra_bar)).alias("bars"),
        )
    )


def candle_buffers(
    messages: DataFrame,
    assets: DataFrame,
    folder: str,
    capacity: int = 10,
    history: DataFrame | None = None,
) -> StreamJob:
    """Buffer up to ``capacity`` live bars per series.

    If ``history`` (raw candle rows) is given, each buffer is seeded with the latest stored bars that had
    started by the time its first message arrived. Seeding happens once per series, even across restarts.
    """
    if capacity < 1:
        raise ValueError("A buffer must have room for at least one bar.")
    live_bars = (
        parse_live_candles(messages)
        .dropna(subset=["size_s", "from_s"])
        .join(symbol_lookup(assets), "active_id")
    )
    buffers = OrderedState(
        _with_buffer_columns(live_bars, F.col("from_s"), "live"),
        folder,
        _SCHEMA,
        SERIES,
    )

    def update_state(batch: DataFrame, current_state: DataFrame) -> DataFrame:
        buffered = current_state.select(*SERIES, F.inline("bars"))
        if history is not None:
            batch_series = batch.groupBy(*SERIES).agg(
                F.min_by("recv_ts", "seq").alias("first_recv_ts")
            )
            new_series = lookup_table(
                batch_series.join(current_state, list(SERIES), "left_anti")
            )
            if not new_series.isEmpty():
                buffered = buffered.unionByName(
                    _seed_buffers(history, new_series, capacity),
                    allowMissingColumns=True,
                )
        return apply_messages(buffered, batch, capacity)

    return buffers.job(
        update_state,
        lambda: buffers.read().select(*SERIES, F.inline("bars")).drop("start_s"),
    )


def _seed_buffers(
    history: DataFrame, new_series: DataFrame, capacity: int
) -> DataFrame:
    started = history.join(new_series, list(SERIES)).where(
        F.col("ts") <= F.col("first_recv_ts")
    )
    return _with_buffer_columns(
        top_n_bars(started, capacity).drop("place"),
        F.unix_micros("ts") / MICROS_PER_SECOND,
        "stored",
    )


def _with_buffer_columns(bars: DataFrame, start_s: Column, origin: str) -> DataFrame:
    return bars.withColumns(
        {"start_s": start_s.cast("double"), "origin": F.lit(origin)}
    )

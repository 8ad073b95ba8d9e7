"""Streaming candle jobs: ingest fetched candles, aggregate ticks into bars, and compute indicators on closed bars."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.times import (
    MINUTE,
    epoch_time,
    has_closed,
    period_start,
    add_seconds,
)
from wickwork.operators import indicators
from wickwork.operators.bars import (
    PARTIAL_BAR_SCHEMA,
    aggregate_partial_bars,
    finalize_bars,
    merge_parts,
    filter_priced_ticks,
)
from wickwork.operators.candles import (
    OHLCV,
    parse_multi_size_candles,
    get_closed_bars,
    parse_live_candles,
)
from wickwork.operators.catalog import symbol_lookup
from wickwork.operators.joins import lookup_table, union_all
from wickwork.operators.ordering import POS, first_per_key, sort_rows, top_n
from wickwork.session import materialize
from wickwork.sources.candle_store import CandleStore
from wickwork.sources.keyed_tables import InsertOnlyTable, UpsertTable
from wickwork.streaming.job import (
    OrderedState,
    StreamJob,
    build_deduplicated_upsert_job,
    keep_latest_per_key,
    set_aside,
)


def ingest_candles(fetches: DataFrame, store: CandleStore, folder: str) -> StreamJob:
    """Add the first closed version of every fetched bar to the store, regardless of its age."""
    return StreamJob(
        fetches,
        lambda batch, _: store.add(get_closed_bars(batch), "fetched"),
        store.read,
        folder,
    )


def latest_candles(messages: DataFrame, assets: DataFrame, folder: str) -> StreamJob:
    """Keep the latest live candle for each known asset, regardless of candle size."""
    candles = parse_live_candles(messages).join(symbol_lookup(assets), "active_id")
    return keep_latest_per_key(
        candles.select("symbol", "seq", "size_s", "ts", *OHLCV), ["symbol"], folder
    )


def unpack_all_sizes(messages: DataFrame, assets: DataFrame, folder: str) -> StreamJob:
    """Append one bar per size for each multi-size candle message of a known asset."""
    keys = ["seq", "size_s"]
    candles = parse_multi_size_candles(messages).join(
        symbol_lookup(assets), "active_id"
    )
    bars = candles.select(*keys, "symbol", "ts", *OHLCV, "at_ms", "ask", "bid")
    table = InsertOnlyTable(messages.sparkSession, f"{folder}/bars", bars.schema, keys)
    return StreamJob(
        bars, lambda batch, _: table.insert(batch.distinct()), table.read, folder
    )


def _late_tick_deadline(size_s: int, grace_s: int) -> Column:
    """Return the latest allowed arrival time for ticks in the bar containing ``ts``."""
    return add_seconds(period_start("ts", size_s), size_s + grace_s)


def live_bars(
    ticks: DataFrame, folder: str, size_s: int = MINUTE, grace_s: int = 600
) -> StreamJob:
    """Aggregate unordered ticks into bars, including open bars. Late ticks are dropped and counted in ``late_ticks``.

    A tick is late if it arrives more than ``grace_s`` after its bar ends. This depends only on the tick
    itself, whereas a watermark would also depend on batch boundaries and other symbols' timestamps.
    """
    table = UpsertTable(
        ticks.sparkSession,
        f"{folder}/bars",
        PARTIAL_BAR_SCHEMA,
        ["symbol", "ts"],
        merge=merge_parts,
    )
    is_late = F.col("recv_ts") > _late_tick_deadline(size_s, grace_s)

    def compute_updates(batch: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        return aggregate_partial_bars(batch.where(~is_late), size_s), {
            "late_ticks": batch.where(is_late).select("seq").distinct().count()
        }

    return build_deduplicated_upsert_job(
        filter_priced_ticks(ticks),
        table,
        compute_updates,
        lambda: finalize_bars(table.read()),
        folder,
    )


def closed_bars(
    ticks: DataFrame, folder: str, size_s: int = MINUTE, grace_s: int = 600
) -> StreamJob:
    """Append each of the :func:`live_bars` exactly once, when final, for consumers that cannot handle updates.

    A bar closes once a tick for the same symbol arrives after the bar's deadline, so symbols advance
    independently. An on-time tick whose file arrives after its bar closed is quarantined as ``out_of_order``.
    """
    spark = ticks.sparkSession
    ticks = filter_priced_ticks(ticks)
    deadline = _late_tick_deadline(size_s, grace_s)
    state_schema = (
        f"symbol STRING, clock TIMESTAMP, forming ARRAY<STRUCT<{PARTIAL_BAR_SCHEMA}>>"
    )
    state = UpsertTable(spark, f"{folder}/state", state_schema, ["symbol"])
    bar_schema = finalize_bars(state.read().select(F.inline("forming"))).schema
    table = InsertOnlyTable(
        spark, f"{folder}/bars", bar_schema, ["symbol", "ts"], clock="ts"
    )
    quarantine = InsertOnlyTable(spark, f"{folder}/out_of_order", ticks.schema, ["seq"])
    is_late = F.col("recv_ts") > deadline
    is_closed = (F.col("clock") > deadline).eqNullSafe(True)

    def compute_updates(batch: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        current_state = materialize(state.read_keys_of(batch))
        on_time_ticks = batch.where(~is_late).join(
            lookup_table(current_state.drop("forming")), "symbol", "left"
        )
        counts = {
            "late_ticks": batch.where(is_late).select("seq").distinct().count(),
            "out_of_order": set_aside(quarantine, on_time_ticks.where(is_closed)),
        }
        arrival_times = union_all(
            [
                current_state.drop("forming"),
                batch.select("symbol", F.col("recv_ts").alias("clock")),
            ]
        )
        latest_arrivals = lookup_table(
            arrival_times.groupBy("symbol").agg(F.max("clock").alias("clock"))
        )
        partial_bars = merge_parts(
            aggregate_partial_bars(on_time_ticks.where(~is_closed), size_s).union(
                current_state.select(F.inline("forming"))
            )
        )
        bars = materialize(partial_bars.join(latest_arrivals, "symbol"))
        table.insert(finalize_bars(bars.where(is_closed)))
        open_bars = bars.where(~is_closed).select(
            "symbol", F.struct(*partial_bars.columns).alias("part")
        )
        by_symbol = union_all([latest_arrivals, open_bars]).groupBy("symbol")
        return (
            by_symbol.agg(
                F.max("clock").alias("clock"), F.collect_list("part").alias("forming")
            ),
            counts,
        )

    return replace(
        build_deduplicated_upsert_job(
            ticks, state, compute_updates, table.read, folder
        ),
        set_aside=quarantine,
    )


def closed_live_bars(messages: DataFrame) -> DataFrame:
    """Return live candles that had closed on arrival and have a non-null asset ID and close price."""
    return (
        parse_live_candles(messages)
        .where(has_closed("from_s", "size_s", "recv_ts"))
        .dropna(subset=["active_id", "close"])
    )


def filter_strictly_increasing(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return rows whose ``time_col`` exceeds that of every earlier row with the same key, in ``seq`` order."""
    deduplicated = sort_rows(first_per_key(df, [*keys, time_col]), keys, ["seq"])
    return (
        deduplicated.running(F.max, _newest=F.col(time_col))
        .where(F.col(time_col) == F.col("_newest"))
        .drop("_newest", POS)
    )


def live_indicators(
    messages: DataFrame,
    folder: str,
    span: int = 20,
    rsi_span: int = indicators.RSI_SPAN,
) -> StreamJob:
    """Append each closed live bar that is newer than all previous bars in its series, with its SMA, EMA and RSI.

    The state holds the last few bars of each series. Each micro-batch extends them using the batch operators,
    so streaming and batch indicators match and a high-volume series is distributed across many tasks.
    """
    keys = ["active_id", "size_s"]
    sma = f"sma_{span}"
    ema = f"ema_{span}"
    rsi = f"rsi_{rsi_span}"
    series_schema = "active_id BIGINT, size_s INT"
    bar_schema = f"from_s BIGINT, close DOUBLE, {ema} DOUBLE"
    spark = messages.sparkSession
    output = InsertOnlyTable(
        spark,
        f"{folder}/indicators",
        f"{series_schema}, {bar_schema}, {sma} DOUBLE, {rsi} DOUBLE",
        [*keys, "from_s"],
        clock="from_s",
    )
    state_schema = f"{series_schema}, bars ARRAY<STRUCT<seq BIGINT, {bar_schema}>>"
    closed_candles = closed_live_bars(messages).select(*keys, "seq", "from_s", "close")
    state = OrderedState(closed_candles, folder, state_schema, keys)
    indicator_specs = (
        indicators.simple_averages([span]),
        indicators.exponential_averages([span]),
        indicators.relative_strength(rsi_span),
    )

    def update_state(batch: DataFrame, current_state: DataFrame) -> DataFrame:
        candidates = union_all([batch, current_state.select(*keys, F.inline("bars"))])
        accepted = filter_strictly_increasing(candidates, keys, "from_s").withColumn(
            "is_new", F.col(ema).isNull()
        )
        bars = materialize(
            indicators.add_indicators(
                accepted, *indicator_specs, keys=keys, presorted=True
            )
        )
        output.insert(bars.where("is_new"))
        latest_bars = top_n(
            bars,
            keys,
            [F.desc("from_s")],
            max(spec.before for spec in indicator_specs),
            "place",
        )
        return latest_bars.groupBy(*keys).agg(
            F.collect_list(F.struct("seq", "from_s", "close", ema)).alias("bars")
        )

    columns = (*keys, epoch_time("from_s").alias("ts"), "close", sma, ema, rsi)
    return state.job(update_state, lambda: output.read().select(*columns))

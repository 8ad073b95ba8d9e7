"""Streaming forecasts made as live bars close, joined with the actual closes that follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.candles import BAR_KEY, OHLCV, SERIES, clean_bars, top_n_bars
from wickwork.operators.catalog import symbol_lookup
from wickwork.operators.indicators import (
    FEATURE_INDICATORS,
    PRICE_SPANS,
    Indicator,
    add_indicators_to_sorted,
)
from wickwork.operators.joins import lookup_table, union_all
from wickwork.operators.metrics import with_prices
from wickwork.operators.ordering import POS, sort_rows
from wickwork.operators.sequences import Sequences, WindowParams, feature_vector
from wickwork.operators.tensors import SequenceModel, predict
from wickwork.session import materialize, materialize_with_metrics
from wickwork.sources.keyed_tables import InsertOnlyTable, UpsertTable
from wickwork.streaming.candles import closed_live_bars, filter_strictly_increasing
from wickwork.streaming.job import OrderedState, StreamJob

_KEY_COLUMNS = (*SERIES, "end_ts")
_KEY_SCHEMA = "symbol STRING, size_s INT, end_ts TIMESTAMP"
_VALUE_COLUMNS = (*OHLCV, *(f"ema_{span}" for span in PRICE_SPANS))
_STATE_COLUMN_TYPES = {
    "ts": "TIMESTAMP",
    "seq": "BIGINT",
    "n_bars": "BIGINT",
    "x": "ARRAY<FLOAT>",
} | dict.fromkeys(_VALUE_COLUMNS, "DOUBLE")


def live_forecasts(
    messages: DataFrame,
    assets: DataFrame,
    history: DataFrame,
    folder: str,
    model: SequenceModel,
    scaler: DataFrame,
    params: WindowParams = WindowParams(),
) -> StreamJob:
    """Record the ``model``'s forecast for the window ending at each live bar, and the actual close once known.

    Each series combines its stored ``history`` with live bars, which override stored bars at the same timestamp.
    ``y_pred`` is null if the window is incomplete or has an invalid value. ``predicted_close`` is null in
    those cases and when the series has no ``scaler`` row. The state holds one window of bars per series,
    so the cost of a batch does not grow over time.
    """
    spark = messages.sparkSession
    scaler_lookup = lookup_table(scaler.select(*SERIES, "mean", "scale"))
    forecast_schema = f"{_KEY_SCHEMA}, last_close DOUBLE, n_bars BIGINT, y_pred DOUBLE, predicted_close DOUBLE"
    forecasts = InsertOnlyTable(
        spark, f"{folder}/forecasts", forecast_schema, _KEY_COLUMNS, clock="end_ts"
    )
    actuals = UpsertTable(
        spark, f"{folder}/actuals", f"{_KEY_SCHEMA}, actual_close DOUBLE", _KEY_COLUMNS
    )
    live_bars = (
        closed_live_bars(messages)
        .dropna(subset=["ts"])
        .join(symbol_lookup(assets), "active_id")
    )
    bar_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _STATE_COLUMN_TYPES.items()
    )
    state_schema = (
        f"symbol STRING, size_s INT, bars ARRAY<STRUCT<place INT, {bar_schema}>>"
    )
    state = OrderedState(
        live_bars.select(*BAR_KEY, "seq", *OHLCV), folder, state_schema, SERIES
    )
    buffer_size = max(params.length, params.horizon, 1 + max(PRICE_SPANS))

    def update_state(batch: DataFrame, current_state: DataFrame) -> DataFrame:
        bars = _extend_series(
            current_state.select(*SERIES, F.inline("bars")),
            batch,
            history,
            params.horizon,
            buffer_size,
        )
        windows = _select_live_bars(bars).withColumnsRenamed(
            {"ts": "end_ts", "close": "last_close", "pos": "end_pos"}
        )
        is_complete = (
            F.least("n_bars", F.col("end_pos") - F.col("last_bad")) >= params.length
        )
        new_windows = windows.where("place IS NULL").select(
            *_KEY_COLUMNS,
            "end_pos",
            "last_close",
            "n_bars",
            is_complete.alias("is_whole"),
        )
        features = bars.select("pos", "x").dropna()
        scored = predict(
            Sequences(features, new_windows, params.length).where("is_whole"), model
        )
        forecasts.insert(
            with_prices(
                union_all([scored, new_windows.where("NOT is_whole")]).join(
                    scaler_lookup, list(SERIES), "left"
                )
            )
        )
        actuals.upsert(windows.where(F.zeroifnull("place") <= params.horizon))

        # The oldest bar is outside every window frame, so it only needs to carry the forward-filled close.
        close = F.when(F.col("place") == buffer_size, F.col("known_close")).otherwise(
            F.col("close")
        )
        latest_bars = bars.where(
            F.col("next_place").between(1, buffer_size)
        ).withColumn("place", F.col("next_place").cast("int"))
        bars_array = F.collect_list(F.struct("place", *_STATE_COLUMN_TYPES)).alias(
            "bars"
        )
        return latest_bars.withColumn("close", close).groupBy(*SERIES).agg(bars_array)

    return state.job(
        update_state,
        lambda: forecasts.read().join(actuals.read(), list(_KEY_COLUMNS), "left"),
    )


def _select_live_bars(bars: DataFrame) -> DataFrame:
    """Select the live bars, adding ``last_bad``: the position of the last invalid bar at or before each one."""
    projected = bars.select(
        *BAR_KEY,
        "pos",
        "seq",
        "place",
        "n_bars",
        "close",
        "actual_close",
        F.isnull("x").alias("bad"),
    )
    sorted_bars = sort_rows(projected.where("bad OR seq IS NOT NULL"), SERIES, ["ts"])
    with_last_bad = sorted_bars.running(
        F.max, last_bad=F.when(F.col("bad"), F.col("pos"))
    )
    return materialize(with_last_bad.dropna(subset=["seq"]))


def _extend_series(
    buffered_bars: DataFrame,
    batch: DataFrame,
    history: DataFrame,
    horizon: int,
    buffer_size: int,
) -> DataFrame:
    """Extend the buffered bars with live and historical bars, adding positions and features.

    The result has the buffered bars and at least the last ``buffer_size`` bars up to each accepted live bar.
    Other stored bars contribute to the averages and ``n_bars`` but do not need their own features.
    ``next_place`` is the rank counting back from the latest live bar in the series.
    """
    accepted = materialize(
        filter_strictly_increasing(
            union_all([batch, buffered_bars.where("place = 1")]), SERIES, "ts"
        )
    )
    last_buffered_ts = F.max(F.when(F.col("place") == 1, F.col("ts"))).alias(
        "held_until"
    )
    time_bounds, (all_have_state, cutoff_micros) = materialize_with_metrics(
        accepted.groupBy(*SERIES).agg(
            last_buffered_ts, F.max("ts").alias("live_until")
        ),
        F.count("held_until") == F.count("*"),
        F.min(F.unix_micros("held_until")),
    )
    if all_have_state:
        history = history.where(F.col("ts") > F.timestamp_micros(F.lit(cutoff_micros)))
    stored_bars = history.join(lookup_table(time_bounds), list(SERIES)).where(
        "held_until IS NULL OR ts > held_until"
    )
    new_bars = accepted.where("place IS NULL")
    backfill_bars = clean_bars(stored_bars.where("ts <= live_until")).join(
        new_bars, list(BAR_KEY), "left_anti"
    )
    lookahead_bars = top_n_bars(
        stored_bars.where("ts > live_until"), horizon, newest=False
    ).drop("place")

    close_indicator = Indicator(
        lambda window: [
            {
                "actual_close": F.lead("close", horizon).over(window),
                "known_close": F.last("close", True).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            }
        ],
        after=horizon,
        whole_history=True,
    )
    combined_bars = union_all(
        [
            buffered_bars,
            new_bars,
            backfill_bars,
            lookahead_bars.withColumn("is_ahead", F.lit(True)),
        ]
    )
    sorted_bars = sort_rows(combined_bars, SERIES, ["ts"])
    pos = F.col(POS)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*SERIES)
    series_offsets = sorted_bars.rows.groupBy(join_key.alias("series")).agg(
        F.max(F.coalesce("n_bars", F.lit(1)) - pos).alias("shift"),
        F.max(F.when(F.col("is_ahead").isNull(), pos)).alias("newest"),
    )
    is_buffered_or_new = F.col("place").isNotNull() | F.col("seq").isNotNull()
    bars = add_indicators_to_sorted(
        sorted_bars,
        *FEATURE_INDICATORS,
        close_indicator,
        wanted=is_buffered_or_new,
        back=buffer_size - 1,
    ).select(
        *BAR_KEY,
        *_VALUE_COLUMNS,
        "seq",
        "place",
        "x",
        "actual_close",
        "known_close",
        pos.alias("pos"),
        # Spark builds the vector much more slowly inside a conditional, so restore buffered bars' vectors afterwards.
        feature_vector().alias("new_x"),
    )
    return (
        materialize(bars)
        .withColumn("series", join_key)
        .join(lookup_table(series_offsets), "series")
        .withColumns(
            {
                "x": F.expr("if(place IS NULL, new_x, x)"),
                "n_bars": F.expr("pos + shift"),
                "next_place": F.expr("newest - pos + 1"),
            }
        )
    )

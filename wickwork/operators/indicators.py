"""Technical indicators over candle series, and the feature table that combines them.

Window frames are row-based, not time-based. They include the current bar and are shorter at the start of a series.
A bar with a null value still counts toward the frame size but is ignored by the aggregate.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.functions.times import utc_date, utc_hour, utc_minute
from wickwork.operators import ema
from wickwork.operators.blocks import BLOCK_ROWS, OverlappingBlocks
from wickwork.operators.candles import SERIES
from wickwork.operators.ordering import POS, SortedRows, number_rows, sort_rows

# Window sizes for the feature table, in bars.
PRICE_SPANS = (5, 10, 20, 50, 100, 200)
VOLUME_SPANS = (5, 20)
LEVEL_SPAN = 20
RSI_SPAN = 14
VOLATILITY_SPAN = 10

AVERAGES = tuple(f"{kind}_{span}" for span in PRICE_SPANS for kind in ("sma", "ema"))
LEVELS = ("resistance", "support", "dist_resistance", "dist_support")
LABEL = "next_close"
DERIVED = (
    "buy_pressure",
    "sell_pressure",
    *AVERAGES,
    *LEVELS,
    "close_diff",
    "rsi_14",
    "vol_mean_5",
    "vol_mean_20",
    LABEL,
    "hour",
    "minute",
    "weekday",
    "ret",
    "volatility",
)

_SHORT_FRAME = 10
_MAX_TILES = 5

Layers = list[dict[str, Column]]


@dataclass(frozen=True)
class Indicator:
    """An indicator's window expressions, with its lookback (``before``) and lookahead (``after``) in bars.

    Each layer can reference earlier layers. Columns prefixed with ``_`` are dropped from the result.
    ``whole_history`` requests an unbounded lookback for the last close and the EMAs in ``ema_spans``.
    """

    layers: Callable[[WindowSpec], Layers]
    before: int = 0
    after: int = 0
    whole_history: bool = False
    ema_spans: tuple[int, ...] = ()


def _trailing_window(window: WindowSpec, span: int) -> WindowSpec:
    return window.rowsBetween(1 - span, 0)


def rolling_means(column: str, spans: Sequence[int], prefix: str) -> Indicator:
    """Define ``<prefix>_<span>``, the rolling mean of ``column`` over the last ``span`` bars.

    Spark re-aggregates a sliding frame for every row, so long frames are built from the partial sums of
    a few shorter frames (tiles). Unlike differencing a running sum, this loses no precision.
    """

    def build_layers(window: WindowSpec) -> Layers:
        layers: Layers = [{} for _ in range(len(spans) + 1)]
        depth: dict[int, int] = {}
        for span in sorted(spans):
            sum_col = f"_{prefix}_total_{span}"
            count_col = f"_{prefix}_count_{span}"
            tiles = [
                tile
                for tile in depth
                if span % tile == 0 and _SHORT_FRAME < span <= tile * _MAX_TILES
            ]
            if tiles:
                tile = min(tiles, key=lambda candidate: (depth[candidate], -candidate))
                depth[span] = depth[tile] + 1
                for name, tile_col in (
                    (sum_col, f"_{prefix}_total_{tile}"),
                    (count_col, f"_{prefix}_count_{tile}"),
                ):
                    lagged_tiles = (
                        F.lag(tile_col, offset, 0).over(window)
                        for offset in range(tile, span, tile)
                    )
                    layers[depth[span]][name] = sum(lagged_tiles, F.col(tile_col))
            else:
                depth[span] = 0
                layers[0][sum_col] = F.coalesce(
                    F.sum(column).over(_trailing_window(window, span)), F.lit(0.0)
                )
                layers[0][count_col] = F.count(column).over(
                    _trailing_window(window, span)
                )
            layers[-1][f"{prefix}_{span}"] = F.try_divide(sum_col, count_col)
        return [layer for layer in layers if layer]

    return Indicator(build_layers, before=max(spans) - 1)


def simple_averages(spans: Sequence[int] = PRICE_SPANS) -> Indicator:
    """Define ``sma_<span>``, the simple moving average of the close."""
    return rolling_means("close", spans, "sma")


def volume_averages(spans: Sequence[int] = VOLUME_SPANS) -> Indicator:
    """Define ``vol_mean_<span>``, the rolling mean of the volume."""
    return rolling_means("volume", spans, "vol_mean")


def exponential_averages(spans: Sequence[int] = PRICE_SPANS) -> Indicator:
    """Define ``ema_<span>``, the exponential moving average of the close with smoothing factor ``2 / (span + 1)``.

    The EMA starts at the first close. It is forward-filled over null closes while its weight continues
    to decay. If the leading bars of a series already have ``ema_<span>`` values, it resumes from those.
    """
    if min(spans) < 2:
        raise ValueError("An exponential average needs a span of at least 2 bars.")
    return Indicator(
        lambda window: ema.ema_layers(window, spans),
        whole_history=True,
        ema_spans=tuple(spans),
    )


def support_resistance(span: int = LEVEL_SPAN) -> Indicator:
    """Define rolling resistance (highest high), support (lowest low) and the distance from the close to each."""

    def build_layers(window: WindowSpec) -> Layers:
        frame = _trailing_window(window, span)
        close = F.col("close")
        return [
            {
                "resistance": F.max("high").over(frame),
                "support": F.min("low").over(frame),
            },
            {
                "dist_resistance": F.col("resistance") - close,
                "dist_support": close - F.col("support"),
            },
        ]

    return Indicator(build_layers, before=span - 1)


def relative_strength(span: int = RSI_SPAN) -> Indicator:
    """Define ``close_diff`` and ``rsi_<span>``: gains as a percentage of total absolute change, or null if flat."""

    def build_layers(window: WindowSpec) -> Layers:
        frame = _trailing_window(window, span)
        change = F.col("close_diff")
        gains = F.sum(F.greatest(change, F.lit(0.0))).over(frame)
        total_abs_change = F.sum(F.abs(change)).over(frame)
        return [
            {"close_diff": F.col("close") - F.lag("close").over(window)},
            {f"rsi_{span}": 100 * F.try_divide(gains, total_abs_change)},
        ]

    return Indicator(build_layers, before=span)


def return_volatility(span: int = VOLATILITY_SPAN) -> Indicator:
    """Define the simple return ``ret`` and its rolling sample standard deviation ``volatility``.

    The return is relative to the previous non-null close. It is 0 if the close is unchanged or either
    close is missing, and null for a change from zero.
    """

    def build_layers(window: WindowSpec) -> Layers:
        close = F.col("close")
        prev_close = F.last(close, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            {
                "ret": F.when(
                    close != prev_close, F.try_divide(close, prev_close) - 1
                ).otherwise(0.0)
            },
            {
                "volatility": F.coalesce(
                    F.stddev_samp("ret").over(_trailing_window(window, span)),
                    F.lit(0.0),
                )
            },
        ]

    return Indicator(build_layers, before=span - 1, whole_history=True)


def next_close() -> Indicator:
    """Define the label column, which holds the close of the next bar."""
    return Indicator(lambda window: [{LABEL: F.lead("close").over(window)}], after=1)


def pressure() -> Indicator:
    """Define ``buy_pressure`` (high minus close) and ``sell_pressure`` (close minus low)."""
    return Indicator(
        lambda _: [
            {
                "buy_pressure": F.expr("high - close"),
                "sell_pressure": F.expr("close - low"),
            }
        ]
    )


def calendar() -> Indicator:
    """Define the UTC ``hour``, ``minute`` and ``weekday`` features; Monday is 0."""
    return Indicator(
        lambda _: [
            {
                "hour": utc_hour("ts"),
                "minute": utc_minute("ts"),
                "weekday": F.weekday(utc_date("ts")),
            }
        ]
    )


def add_indicators(
    bars: DataFrame,
    *indicators: Indicator,
    keys: Sequence[str] = SERIES,
    presorted: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add indicator columns to cleaned bars and return them sorted by ``keys`` and ``ts``.

    Set ``presorted`` to keep the order of bars already sorted within and across partitions. All
    indicators share one shuffle into blocks and one window pass per layer.
    """
    sorted_bars = (
        number_rows(bars, keys) if presorted else sort_rows(bars, keys, ["ts"])
    )
    return add_indicators_to_sorted(
        sorted_bars, *indicators, block_rows=block_rows
    ).drop(POS)


def add_indicators_to_sorted(
    bars: SortedRows,
    *indicators: Indicator,
    block_rows: int = BLOCK_ROWS,
    wanted: Column | None = None,
    back: int = 0,
) -> DataFrame:
    """Add indicators like :func:`add_indicators` to already sorted and numbered bars, keeping the position column.

    If ``wanted`` is given, only blocks containing a matching bar or one of the ``back`` bars before it are
    returned. Bars in pruned blocks still contribute to the indicators of the remaining blocks.
    """
    ema_span_groups = [
        indicator.ema_spans for indicator in indicators if indicator.ema_spans
    ]
    if len(ema_span_groups) > 1:
        raise ValueError("Give all exponential spans to one exponential_averages().")
    spans = ema_span_groups[0] if ema_span_groups else ()
    blocks = OverlappingBlocks(
        bars.with_columns({ema.KNOWN_LAGS: ema.known_lags(bars.sliced, spans)}),
        before=max(indicator.before for indicator in indicators),
        after=max(indicator.after for indicator in indicators),
        max_rows=min(block_rows, ema.max_block_rows(spans)),
    )
    if spans and blocks.before + blocks.size + blocks.after > ema.max_block_rows(spans):
        raise ValueError(
            f"Add frames of {blocks.before + 1} bars and the span {min(spans)} in separate calls."
        )

    layer_groups = [indicator.layers(blocks.window) for indicator in indicators]
    merged_layers = [
        dict(ChainMap(*layers)) for layers in zip_longest(*layer_groups, fillvalue={})
    ]
    seeds = (
        ema.seed_rows(blocks, spans)
        if any(indicator.whole_history for indicator in indicators)
        else None
    )
    added_cols = [
        name
        for group in layer_groups
        for layer in group
        for name in layer
        if not name.startswith("_")
    ]
    target_blocks = None if wanted is None else blocks.owning(wanted, back)
    return blocks.compute(merged_layers, seeds, target_blocks).select(
        *dict.fromkeys([*bars.rows.columns, *added_cols])
    )


FEATURE_INDICATORS = (
    pressure(),
    simple_averages(),
    exponential_averages(),
    support_resistance(),
    relative_strength(),
    volume_averages(),
    next_close(),
    calendar(),
    return_volatility(),
)


def build_feature_table(
    bars: DataFrame, keys: Sequence[str] = SERIES, presorted: bool = False
) -> DataFrame:
    """Return each bar with its 28 technical, calendar and label columns, sorted as in :func:`add_indicators`."""
    base_cols = [name for name in bars.columns if name not in DERIVED]
    return add_indicators(
        bars, *FEATURE_INDICATORS, keys=keys, presorted=presorted
    ).select(*base_cols, *DERIVED)


def filter_labelled_rows(features: DataFrame) -> DataFrame:
    """Return the feature rows with a non-null label."""
    if LABEL not in features.columns:
        raise ValueError(
            f"The feature table has no label column {LABEL!r}; run the transformation first."
        )
    return features.where(F.col(LABEL).isNotNull())


def feature_quantiles(
    features: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute the non-null count and approximate percentiles (0.05% rank error) per series and feature."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], accuracy=2_000
    )
    return (
        features.unpivot(list(SERIES), list(columns), "feature", "value")
        .where(F.col("value").isNotNull())
        .groupBy(*SERIES, "feature")
        .agg(
            F.count("*").alias("n"),
            *(estimates[i].alias(f"p{pct:02d}") for i, pct in enumerate(percentiles)),
        )
    )

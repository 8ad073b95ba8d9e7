"""Distributed exponential moving averages (EMAs) that avoid processing a whole series in one task.

Define ``lag`` as the EMA minus the close. When the close moves by ``change``, ``k`` bars after the
previous close, the recurrence is ``lag = m * (previous lag - change)``, where ``m = d / (d + a)``,
``d = (1 - a)^k`` and ``a`` is the smoothing factor. The update is affine, which has two consequences:

* A segment of bars reduces to ``last lag = decay * first lag + drift``, and segments merge
  associatively. The initial state of every block can therefore be derived from one summary per block.
* Within a block, the lag is a weighted running sum of the changes, computed with a window function.

Computing the lag also keeps the EMA of a constant series exactly equal to its close.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.operators.blocks import BLOCK, BLOCK_ROWS, OverlappingBlocks
from wickwork.operators.ordering import POS

# Array column with the precomputed lag for each span, on rows where it is available.
KNOWN_LAGS = "_known_lags"

# Weights within a block range from exp(-650) to 1, which a double holds at full precision.
_WEIGHT_RANGE = 650


def _smoothing_factor(span: int) -> float:
    return 2 / (span + 1)


def max_block_rows(spans: Sequence[int]) -> int:
    """Return the maximum rows per block for which the running sums for ``spans`` keep full precision."""
    return min(
        [
            BLOCK_ROWS,
            *(
                int(_WEIGHT_RANGE / -math.log1p(-_smoothing_factor(span)))
                for span in spans
            ),
        ]
    )


def _decay_weight_sql(span: int, gap_sql: str) -> str:
    """Build the SQL for ``m``, the weight of the previous EMA when a close arrives ``gap_sql`` bars later."""
    decay = f"{1 - _smoothing_factor(span)!r}D"
    return f"if({gap_sql} = 1, {decay}, pow(1D + {_smoothing_factor(span)!r}D * pow({decay}, -({gap_sql})), -1D))"


def known_lags(bars: DataFrame, spans: Sequence[int]) -> Column:
    """Derive ``KNOWN_LAGS`` from previously computed ``ema_<span>`` columns, or null if they are missing."""
    ema_cols = [f"ema_{span}" for span in spans]
    if not ema_cols or not set(ema_cols) <= set(bars.columns):
        return F.lit(None).cast("array<double>")
    lags = [F.col(name) - F.col("close") for name in ema_cols]
    return F.when(lags[0].isNotNull(), F.array(*lags))


def seed_rows(blocks: OverlappingBlocks, spans: Sequence[int]) -> DataFrame:
    """Return the seed row for each series and block: the last preceding bar with a non-null close, and its lags."""
    bar_state = {
        "first_pos": POS,
        "first_close": "close",
        "last_pos": POS,
        "last_close": "close",
    }
    merged_state = {
        "first_pos": "a.first_pos",
        "first_close": "a.first_close",
        "last_pos": "b.last_pos",
        "last_close": "b.last_close",
    }
    for i, span in enumerate(spans):
        decay, drift = f"decay_{span}", f"drift_{span}"
        carry_weight = (
            f"b.{decay} * {_decay_weight_sql(span, 'b.first_pos - a.last_pos')}"
        )
        bar_state[decay] = f"if({KNOWN_LAGS} IS NULL, 1D, 0D)"
        bar_state[drift] = f"coalesce({KNOWN_LAGS}[{i}], 0D)"
        merged_state[decay] = f"{carry_weight} * a.{decay}"
        merged_state[drift] = (
            f"{carry_weight} * (a.{drift} - (b.first_close - a.last_close)) + b.{drift}"
        )

    state = F.expr(f"CASE WHEN close IS NOT NULL THEN {_struct_sql(bar_state)} END")
    return blocks.states_before(
        state, f"(a, b) -> {_struct_sql(merged_state)}"
    ).selectExpr(
        *blocks.source.keys,
        BLOCK,
        f"state.last_pos AS {POS}",
        "state.last_close AS close",
        f"cast(array({', '.join(f'state.drift_{span}' for span in spans)}) AS array<double>) AS {KNOWN_LAGS}",
    )


def _struct_sql(fields: dict[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def ema_layers(window: WindowSpec, spans: Sequence[int]) -> list[dict[str, Column]]:
    """Build the layers of window expressions that compute ``ema_<span>`` for blocks starting with their seed row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    context = {
        "_last_close": F.last("close", ignorenulls=True).over(preceding_window),
        "_last_pos": F.expr(f"max(if(close IS NULL, NULL, {POS}))").over(
            preceding_window
        ),
        "_seed_pos": F.expr(f"max(if({KNOWN_LAGS} IS NULL, NULL, {POS}))").over(
            preceding_window
        ),
        "_seed": F.last(KNOWN_LAGS, ignorenulls=True).over(running_window),
    }
    gap_sql = f"if(close IS NULL OR {KNOWN_LAGS} IS NOT NULL, NULL, double({POS} - _last_pos))"
    # The seed can be arbitrarily far back, so its gap is applied in the first impulse rather than in the weights.
    inner_gap_sql = f"if(_last_pos = _seed_pos, NULL, {gap_sql})"
    weights = {
        "_gap": F.expr(gap_sql),
        "_change": F.expr("close - _last_close"),
        "_lags_before": F.expr("if(_last_pos = _seed_pos, _seed, NULL)"),
    }
    averages = {}
    for i, span in enumerate(spans):
        weight_col = f"_weight_{span}"
        log_decay = F.expr(
            f"sum(coalesce(ln({_decay_weight_sql(span, inner_gap_sql)}), 0D))"
        ).over(running_window)
        weights[weight_col] = F.exp(-_WEIGHT_RANGE - log_decay)
        impulse_sql = f"{_decay_weight_sql(span, '_gap')} * (coalesce(_lags_before[{i}], 0D) - _change)"
        weighted_sum = F.expr(f"sum({impulse_sql} * {weight_col})").over(running_window)
        lag = F.coalesce(
            F.try_divide(weighted_sum, weight_col), F.expr(f"_seed[{i}]"), F.lit(0.0)
        )
        averages[f"ema_{span}"] = F.coalesce("close", "_last_close") + lag
    return [context, weights, averages]

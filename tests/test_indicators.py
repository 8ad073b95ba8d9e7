"""Tests for indicators against hand-calculated results, and against pandas across many small blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_candles, make_df, random_walk, collect_dicts, values
from wickwork.operators import blocks, indicators
from wickwork.operators.candles import clean_bars


def make_bars_df(spark, *series):
    return clean_bars(
        make_df(spark, "candles", [row for rows in series for row in rows])
    )


def pandas_features(bars_pdf: pd.DataFrame) -> dict[str, pd.Series]:
    def get_trailing_windows(column, span):
        return [
            column.iloc[max(end - span, 0) : end] for end in range(1, len(column) + 1)
        ]

    close_diff = bars_pdf["close"].diff()
    returns = (
        bars_pdf["close"]
        .ffill()
        .pct_change(fill_method=None)
        .fillna(0)
        .replace([np.inf, -np.inf], np.nan)
    )
    return {
        **{
            f"sma_{span}": [
                window.mean()
                for window in get_trailing_windows(bars_pdf["close"], span)
            ]
            for span in indicators.PRICE_SPANS
        },
        **{
            f"ema_{span}": bars_pdf["close"].ewm(span=span, adjust=False).mean()
            for span in indicators.PRICE_SPANS
        },
        "resistance": [
            window.max() for window in get_trailing_windows(bars_pdf["high"], 20)
        ],
        "vol_mean_20": [
            window.mean() for window in get_trailing_windows(bars_pdf["volume"], 20)
        ],
        "rsi_14": [
            100 * window[window > 0].sum() / (window.abs().sum() or np.nan)
            for window in get_trailing_windows(close_diff, 14)
        ],
        "ret": returns,
        "volatility": [
            window.std() if window.count() > 1 else 0
            for window in get_trailing_windows(returns, 10)
        ],
        "next_close": bars_pdf["close"].shift(-1),
    }


def test_indicators_match_hand_calculated_values(spark):
    series = [
        make_candles([10, 13, 8, 10], "moves"),
        make_candles([5, 5, 5], "flat"),
        make_candles([0, 0, 2], "zero"),
    ]
    features_pdf = pd.DataFrame(
        collect_dicts(
            indicators.build_feature_table(make_bars_df(spark, *series)), "ts"
        )
    ).set_index("symbol")
    expected = {
        ("moves", "sma_5"): [10, 11.5, 10.333333, 10.25],
        ("moves", "ema_5"): [10, 11, 10, 10],
        ("moves", "close_diff"): [np.nan, 3, -5, 2],
        ("moves", "rsi_14"): [np.nan, 100, 37.5, 50],
        ("moves", "ret"): [0, 0.3, -0.384615, 0.25],
        ("moves", "volatility"): [0, 0.212132, 0.343178, 0.312832],
        ("moves", "next_close"): [13, 8, 10, np.nan],
        ("moves", "hour"): [12] * 4,
        ("moves", "minute"): [0, 1, 2, 3],
        ("moves", "weekday"): [0] * 4,
        ("flat", "rsi_14"): [np.nan] * 3,
        ("zero", "ret"): [0, 0, np.nan],
    }
    for key, expected_values in expected.items():
        np.testing.assert_allclose(
            features_pdf.loc[key], expected_values, atol=1e-6, err_msg=str(key)
        )


@pytest.mark.parametrize("block_rows", [402, 4096])
def test_indicators_match_pandas_on_long_series_with_nulls_and_outlier(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    closes = random_walk(4200)
    closes[:3] = [None] * 3
    closes[500:2400] = [None] * 1900
    closes[2600:3000:7] = [None] * len(closes[2600:3000:7])
    closes[3100] = 1e40
    series = [
        make_candles(random_walk(150, seed=1), "A"),
        make_candles(closes, "B"),
        make_candles([None] * 250, "C"),
    ]
    features_df = indicators.add_indicators(
        make_bars_df(spark, *series),
        *indicators.FEATURE_INDICATORS,
        block_rows=block_rows,
    )
    for symbol, bars_pdf in pd.DataFrame(collect_dicts(features_df)).groupby("symbol"):
        for name, expected in pandas_features(bars_pdf).items():
            np.testing.assert_allclose(
                bars_pdf[name],
                expected,
                rtol=1e-9,
                atol=1e-12,
                err_msg=f"{symbol} {name}",
            )


def test_ema_of_constant_series_is_exact(spark):
    ema_df = indicators.add_indicators(
        make_bars_df(spark, make_candles([0.1] * 2000)),
        indicators.exponential_averages([2, 200]),
    )
    assert set(values(ema_df, "ema_2")) == set(values(ema_df, "ema_200")) == {0.1}


def test_rejects_invalid_or_incompatible_spans(spark):
    with pytest.raises(ValueError, match="at least 2"):
        indicators.exponential_averages([1])
    with pytest.raises(ValueError, match="separate calls"):
        indicators.add_indicators(
            make_bars_df(spark, make_candles([1])),
            indicators.exponential_averages([2]),
            indicators.simple_averages([1000]),
        )

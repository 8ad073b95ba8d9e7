"""Tests for windows, labels and scaled matrices against hand-calculated results and a NumPy reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_candles, make_df, random_walk, collect_dicts, values
from wickwork.operators import tensors
from wickwork.operators.candles import clean_bars
from wickwork.operators.indicators import build_feature_table
from wickwork.operators.sequences import (
    FEATURES,
    WindowParams,
    build_sequences,
    fit_scaler,
    build_latest_windows,
    with_scaler,
)
from wickwork.session import materialize


def make_features_df(spark, candles):
    return materialize(
        build_feature_table(clean_bars(make_df(spark, "candles", candles)))
    )


def reference_scale_features(rows):
    matrix = np.array(
        [[row[name] for name in FEATURES] for row in rows], np.float32
    ).astype(float)
    minmax_cols = matrix[:, :23]
    zscore_cols = matrix[:, 23:28]
    fixed_scale_cols = matrix[:, 28:]
    return np.hstack(
        [
            (minmax_cols - minmax_cols.min(axis=0))
            / np.where(
                np.ptp(minmax_cols, axis=0) > 0, np.ptp(minmax_cols, axis=0), np.inf
            ),
            (zscore_cols - zscore_cols.mean(axis=0))
            / np.where(
                np.ptp(zscore_cols, axis=0) > 0, zscore_cols.std(axis=0), np.inf
            ),
            fixed_scale_cols / [1, 23, 59, 6],
        ]
    )


@pytest.fixture(scope="module")
def rising(spark):
    return make_features_df(spark, make_candles(range(1, 11)))


def test_windows_labels_and_scaler(rising):
    sequences = build_sequences(rising, WindowParams(length=3))
    windows = collect_dicts(
        with_scaler(sequences, fit_scaler(sequences.windows)).windows, "window_no"
    )
    assert [(row["last_close"], row["y_raw"]) for row in windows] == [
        (4, 6),
        (5, 7),
        (6, 8),
        (7, 9),
        (8, 10),
    ]
    assert [row["split"] for row in windows] == ["train"] * 4 + ["test"]
    assert windows[0]["start_ts"] == at(60)
    assert [windows[-1][name] for name in ("mean", "scale", "y")] == pytest.approx(
        [7.5, 1.118034, 2.236068]
    )


def test_horizon_of_one_uses_next_close_as_label(rising):
    windows = collect_dicts(
        build_sequences(rising, WindowParams(length=3, horizon=1)).windows, "window_no"
    )
    assert [(row["last_close"], row["y_raw"]) for row in windows] == [
        (close, close + 1) for close in range(4, 10)
    ]


def test_latest_windows_require_all_features_but_no_label(rising):
    assert values(build_latest_windows(rising, 9).windows, "last_close") == [10]
    assert build_latest_windows(rising, 10).windows.count() == 0


def test_build_sequences_rejects_missing_label_column(rising):
    with pytest.raises(ValueError, match="next_close"):
        build_sequences(rising.drop("next_close"))


@pytest.mark.parametrize("length", [1, 13])
def test_matrices_and_predictions_match_numpy_reference(spark, length):
    closes = random_walk(600)
    closes[100] = None
    constant_volume_candles = [
        {**row, "volume": 0.1} for row in make_candles(random_walk(60, seed=1), "XYZ")
    ]
    features_df = make_features_df(
        spark, make_candles(closes) + constant_volume_candles
    )
    labelled_rows = collect_dicts(
        features_df.dropna(subset=["next_close"]), "symbol", "ts"
    )
    index_by_key = {
        (row["symbol"], row["ts"]): index for index, row in enumerate(labelled_rows)
    }

    sequences = build_sequences(features_df, WindowParams(length))
    windows = collect_dicts(tensors.with_matrices(sequences), "end_pos")
    predictions = values(
        tensors.predict(
            sequences, lambda x: x.sum(axis=(1, 2))[:, None], batch_size=50
        ),
        "y_pred",
        "end_pos",
    )
    assert len(windows) > 600
    for window, prediction in zip(windows, predictions, strict=True):
        end = index_by_key[window["symbol"], window["end_ts"]] + 1
        expected = reference_scale_features(labelled_rows[end - length : end])
        np.testing.assert_allclose(window["x"], expected, atol=1e-5)
        assert prediction == pytest.approx(expected.sum(), rel=1e-5)


def test_row_packing_reduces_size_and_round_trips(spark):
    rows_df = build_sequences(
        make_features_df(spark, make_candles(random_walk(900)))
    ).rows.select("pos", "x")
    arrow_table = (
        rows_df.withColumn(tensors.BLOCK, F.expr("pos div 300 % 2"))
        .toArrow()
        .combine_chunks()
    )
    (packed_batch,) = tensors._pack_rows(arrow_table.to_batches())
    assert packed_batch.nbytes < 0.7 * arrow_table.nbytes
    for index, block_id in enumerate(packed_batch[tensors.BLOCK].to_pylist()):
        expected = [
            row for row in arrow_table.to_pylist() if row.pop(tensors.BLOCK) == block_id
        ]
        assert (
            tensors._unpack_rows(packed_batch["packed"][index : index + 1]).to_pylist()
            == expected
        )

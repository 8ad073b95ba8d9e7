"""Tests for dataset profiles and error metrics against hand-calculated results."""

from __future__ import annotations

import math

import pytest

from tests.builders import make_df, collect_tuples
from wickwork.operators import sequences, tensors

SERIES = {"symbol": "A", "size_s": 60}
WINDOWS_SCHEMA = """
    symbol STRING, size_s INT, split STRING, end_pos BIGINT, y FLOAT, y_raw FLOAT, last_close FLOAT,
    predicted_close DOUBLE, mean DOUBLE, scale DOUBLE"""


def windows(spark, *rows):
    return make_df(
        spark, WINDOWS_SCHEMA, [{**SERIES, "split": "test", **row} for row in rows]
    )


def test_label_histogram_puts_max_in_last_bin_and_widens_zero_width_range(spark):
    labels_df = windows(
        spark,
        *({"y_raw": label} for label in (0, 1, 4)),
        {"y_raw": 7, "split": "train"},
    )
    assert collect_tuples(
        sequences.label_histogram(labels_df, bins=4), "bin_low", "n"
    ) == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 1),
        (6.5, 0),
        (6.75, 0),
        (7, 1),
        (7.25, 0),
    ]


def test_profile_dataset_summarizes_scaled_values(spark):
    features_df = make_df(
        spark,
        "pos BIGINT, x ARRAY<FLOAT>",
        [{"pos": n, "x": [n] * 28 + [50, 23, 0, 3]} for n in (0, 1)],
    )
    profile_df = tensors.profile_dataset(
        sequences.Sequences(
            features_df, windows(spark, {"end_pos": 1, "y": 1e-6}), length=2
        )
    )
    expected_mean = (23 * 0.5 + 5 * 0 + 50 + 1 + 0 + 0.5) / 32
    assert collect_tuples(
        profile_df, "tensor", "n_values", "min_value", "max_value", "mean_value"
    ) == [
        ("x", 64, -1, 50, pytest.approx(expected_mean)),
        ("y", 1, 0, 0, 0),
    ]

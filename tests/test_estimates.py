"""Tests for the error bounds and invariants of approximate queries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.builders import collect_dicts
from tests.compare import run_sql
from tests.messy_tables import write_table
from wickwork.queries import features, features_sql, markets, sequences_sql, streams_sql

SERIES_KEY = ["symbol", "size_s"]
WINDOW_KEY = [*SERIES_KEY, "end_ts"]


@pytest.fixture(scope="module")
def windows(messy_folder):
    """Return the prepared windows inner-joined with the label scaler for their series."""
    prepared_pdf, scalers_pdf = (
        run_sql(messy_folder, sql).to_pandas()
        for sql in (sequences_sql.PREPARED_SET, sequences_sql.LABEL_SCALERS)
    )
    return prepared_pdf.merge(scalers_pdf).sort_values(WINDOW_KEY)


def table(query, spark, tables_dir):
    return query(spark, tables_dir).toArrow().to_pandas()


def test_approx_quantile_rank_error_is_within_half_percent(spark, messy_folder):
    features_pdf = run_sql(messy_folder, features_sql.FEATURE_TABLE).to_pandas()
    unpivoted_pdf = features_pdf.melt(
        SERIES_KEY, ["ret", "volatility", "rsi_14", "volume"]
    ).dropna()
    groups = unpivoted_pdf.groupby([*SERIES_KEY, "variable"])["value"]
    estimates = collect_dicts(features.approx_feature_quantiles(spark, messy_folder))
    assert len(estimates) == groups.ngroups
    for row in estimates:
        sorted_values = np.sort(
            groups.get_group((row["symbol"], row["size_s"], row["feature"]))
        )
        assert row["n"] == len(sorted_values)
        for percentile in (1, 25, 50, 75, 99):
            rank_bounds = [
                math.floor((percentile - 0.5) / 100 * row["n"]),
                math.ceil((percentile + 0.5) / 100 * row["n"]),
            ]
            low, high = sorted_values[np.clip(rank_bounds, 1, row["n"]) - 1]
            assert low - 1e-9 <= row[f"p{percentile:02d}"] <= high + 1e-9


def test_approx_trader_counts_are_within_five_percent(spark, messy_folder):
    exact_counts = run_sql(
        messy_folder,
        f"""SELECT symbol, period, count(*) AS n_deals, count(DISTINCT user_id) AS traders
        FROM (SELECT *, unnest([strftime(recv_ts, '%Y-%m-%d'), 'all']) AS period FROM ({streams_sql.LIVE_DEALS}))
        GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        {**row, "traders": pytest.approx(row["traders"], rel=0.05)}
        for row in exact_counts.to_pylist()
    ]
    assert (
        collect_dicts(
            markets.approx_active_traders(spark, messy_folder), "symbol", "period"
        )
        == expected
    )

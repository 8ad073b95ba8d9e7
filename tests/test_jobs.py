"""Tests for batch jobs: stored output, reporting, idempotency and recovery after interruption."""

from __future__ import annotations

import ast
import logging

import pytest

from tests.builders import (
    as_fetched_candles,
    at,
    make_candles,
    make_df,
    random_walk,
    collect_dicts,
    values,
)
from tests.compare import assert_same_rows
from wickwork.operators.candles import clean_bars
from wickwork.operators.indicators import build_feature_table
from wickwork.operators.sequences import WindowParams
from wickwork.plans import extract, markets, transform
from wickwork.plans.forecast import ForecastParams, forecast_latest, run_forecast


def make_bars_df(spark, candles):
    return clean_bars(make_df(spark, "candles", candles))


def test_extract_preserves_stored_bars_and_reports_dropped_rows(spark, workspace):
    extract.import_candles(
        workspace, make_df(spark, "candles", make_candles([10, None]))
    )
    revised, revised_from_null, just_closed, unfinished = as_fetched_candles(
        make_candles([11, 11, 12, 13])
    )
    rows = [
        revised,
        revised_from_null,
        {**just_closed, "fetched_at": at(180)},
        {**unfinished, "fetched_at": at(239.9)},
    ]
    for _ in range(2):
        result = extract.extract(
            workspace,
            make_df(spark, "wire_candles", [*rows, {**revised, "from_s": None}]),
        )
        assert values(workspace.candles.read(), "close", "ts") == [10, None, 12]
        assert (
            result.n_unfinished,
            result.n_no_time,
            values(result.series, "last_ts"),
        ) == (1, 1, [at(120)])
    assert (
        extract.extract(
            workspace, make_df(spark, "wire_candles", rows[-1:] * 2)
        ).n_unfinished
        == 2
    )


def test_backfill_reports_short_series_and_is_idempotent(spark, workspace):
    candles = (
        make_candles([1] * 1500, "FULL", -1499)
        + make_candles([1] * 5, "SHORT", -9)
        + make_candles([1], "LATER", 5)
    )
    for _ in range(2):
        result = extract.backfill(
            workspace, make_df(spark, "candles", candles), at(30), days=1
        )
        assert values(result.pages, "n_bars", "symbol", "page_no") == [1000, 440, 5]
        assert {
            row["symbol"]: row["n_loaded"] for row in collect_dicts(result.short_series)
        } == {"LATER": 0, "SHORT": 5}
        assert workspace.candles.read().count() == 1445


def test_incremental_feature_refresh_matches_full_recompute(spark, workspace):
    closes = random_walk(900)
    closes[560:800] = [None] * 240
    long = make_candles(closes, "LONG")
    sparse = make_candles([None, None, 3, None, 4, 5], "SPARSE")
    unchanged = make_candles(random_walk(30), "SAME")
    early = make_candles(random_walk(30), "EARLY")
    batches = [
        long[:820] + long[821:850] + sparse[:4] + unchanged + early[5:],
        long[850:] + sparse[4:] + early[:5] + make_candles([1, 2], "NEW"),
        [long[820], unchanged[0]],
    ]
    table = transform.get_incremental_feature_table(workspace)
    refreshed_dfs = [
        transform.refresh_features(table, make_bars_df(spark, batch))
        for batch in batches
    ]
    assert values(refreshed_dfs[-1], "is_new", "ts") == [False, True] + [False] * 79
    assert_same_rows(
        table.read(),
        build_feature_table(
            make_bars_df(spark, [row for batch in batches for row in batch])
        ),
    )

    previous_head = table.head()
    assert (
        transform.refresh_features(table, make_bars_df(spark, batches[-1])).count() == 0
    )
    assert table.head() == previous_head


def test_catalog_refresh_is_idempotent(spark, workspace):
    assets_df = make_df(
        spark,
        "assets",
        [
            {"symbol": "AB", "active_id": 1, "pos": 0},
            {"symbol": "OLD", "active_id": 2, "pos": 1},
        ],
    )
    forex = {"kind": "forex", "name": "AB", "active_id": 5}
    turbo = {"kind": "turbo", "name": "front.AB.C", "active_id": 6}
    for listings in ([forex, turbo], [forex, turbo], [{**turbo, "seq": 99}]):
        catalog_df = markets.refresh_catalog(
            workspace, assets_df, make_df(spark, "market_listings", listings)
        )
        assert values(catalog_df, "active_id", "symbol") == [5, 2]


def test_late_tick_renumbers_alert_hits_and_late_deletion_removes_them(
    spark, workspace
):
    assets_df = make_df(spark, "assets", [{"symbol": "A", "active_id": 1, "pos": 0}])
    alert = {
        "name": "alert",
        "recv_ts": at(0),
        "msg": '{"id": 4, "asset_id": 1, "value": 5, "activations": 2}',
    }
    deletion = {"name": "delete-alert", "recv_ts": at(1), "msg": '{"id": 4}'}
    runs = [
        ([alert], [300], [300]),
        ([alert], [300, 180], [180, 300]),
        ([alert, deletion], [300, 180], []),
    ]
    for messages, tick_seconds, expected_hit_seconds in runs:
        ticks_df = make_df(
            spark,
            "ticks",
            [
                {"symbol": "A", "ts": at(second), "price": 5.0}
                for second in tick_seconds
            ],
        )
        hits_df = markets.log_alert_hits(
            workspace, make_df(spark, "feed_messages", messages), ticks_df, assets_df
        )
        assert values(hits_df, "bar_ts", "hit_no") == list(
            map(at, expected_hit_seconds)
        )


@pytest.mark.parametrize("stage", [transform.transform_store])
def test_stage_raises_clear_error_when_input_is_missing(workspace, stage):
    with pytest.raises(FileNotFoundError, match="There is no"):
        stage(workspace)

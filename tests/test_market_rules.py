"""Boundary tests for the trading rules against hand-calculated results."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tests.builders import NOON, at, make_df, collect_dicts, values
from wickwork.functions.contract_ids import parse_contract_id
from wickwork.operators import alerts, catalog, orders, positions, quotes, settlement
from wickwork.sources.messages import parse_payloads

ASSETS = [{"symbol": "XPTUSD", "active_id": 7, "pos": 0}]


def make_messages_df(spark, name, *payloads):
    return make_df(
        spark,
        "feed_messages",
        [
            {"name": name, "recv_ts": NOON, "msg": json.dumps(payload)}
            for payload in payloads
        ],
    )


def test_parse_payloads_drops_malformed_json_and_nulls_mistyped_fields(spark):
    # Synthetic payloads, most of them intentionally malformed.
    expected_by_json = {
        ' {"id": 1, "message": "ok"} ': {"id": 1, "message": "ok"},
        '{"id": "1", "message": 5}': {"id": None, "message": None},
        '{"id": 1.0, "message": "kept"}': {"id": None, "message": "kept"},
        '{"id": 1, "id": 2, "Message": "x"}': {"id": 2, "message": None},
        '{"id": 99999999999999999999}': {"id": None, "message": None},
        json.dumps({"message": "\U0001f600 \\ud800"}): {
            "id": None,
            "message": "\U0001f600 \\ud800",
        },
        r'{"id": 9, "\ud800": 1, "message": "\ude00 \ud83d\ud83d\ude00"}': {
            "id": 9,
            "message": "\ufffd \ufffd\U0001f600",
        },
        "null": {"id": None, "message": None},
    }
    malformed_json = [
        None,
        "",
        '{"id": 1',
        '{"id": 1} x',
        '{"id": 1}]',
        '{"id": 1},2',
        "{'id': 1}",
        '{"id": NaN}',
    ]
    malformed_json.append(r'{"message": "\ud8zz"}')
    messages_df = make_df(
        spark,
        "feed_messages",
        [
            {"name": "option", "msg": text}
            for text in [*expected_by_json, *malformed_json]
        ],
    )
    assert values(parse_payloads(messages_df, "option"), "payload", "seq") == list(
        expected_by_json.values()
    )


def test_binary_expiries(spark):
    cases = {
        (29, 1): (60, 0),
        (30, 1): (120, 0),
        (599, 5): (900, 4),
        (600, 15): (1800, 5),
        (0, 9999): (45_000, 54),
    }
    requests = [
        {"product": "binary", "ts": at(second), "duration": duration}
        for second, duration in cases
    ]
    result = collect_dicts(
        orders.binary_expiries(make_df(spark, "order_requests", requests)), "seq"
    )
    assert [(row["expiry"], row["slot"]) for row in result] == [
        (at(expiry), slot) for expiry, slot in cases.values()
    ]
    assert [row["option_type"] for row in result] == ["turbo"] * 3 + ["binary"] * 2


def test_digital_expiries_and_contract_ids(spark):
    order = {"product": "digital", "active_id": 7, "direction": "Put", "duration": 5}
    requests_df = make_df(
        spark,
        "order_requests",
        [{**order, "ts": at(second)} for second in (269, 270, 290, 291)],
    )
    expiries_df = orders.digital_expiries(requests_df, make_df(spark, "assets", ASSETS))
    result = collect_dicts(
        expiries_df.withColumn("terms", parse_contract_id("contract_id")), "seq"
    )
    assert [row["spot_expiry"] for row in result] == [
        at(300),
        at(600),
        at(600),
        at(600),
    ]
    assert [row["list_expiry"] for row in result] == [
        at(300),
        at(300),
        at(300),
        at(600),
    ]
    assert result[0]["contract_id"] == "doXPTUSD202506021205PT5MPSPT"
    assert result[0]["contract_id_v2"] == "do7A20250602D120500T5MPSPT"
    assert list(result[0]["terms"].values()) == ["XPTUSD", at(300), 5, "put", None]


def test_payout_is_truncated_and_expires_after_300_seconds(spark):
    price = {"asset_id": 7, "prices": [{"strike": "SPT", "call": {"ask": 53.8}}]}
    payouts_df = quotes.spot_payouts(
        make_messages_df(spark, "client-price-generated", price)
    )
    requests = [
        {"product": "digital", "active_id": 7, "ts": at(second)}
        for second in (-0.001, 0, 300, 300.001)
    ]
    order_payouts_df = orders.payout_at_order(
        make_df(spark, "order_requests", requests), payouts_df
    )
    assert values(order_payouts_df, "payout", "seq") == [0, 85, 85, 0]


def test_session_bounds_are_exclusive(spark):
    listing_df = make_df(
        spark, "market_listings", [{"schedule": [{"open": 100, "close": 200}]}]
    )
    checks = (
        catalog.in_session("schedule", F.timestamp_seconds(F.lit(time)))
        for time in (100, 100.5, 199.5, 200)
    )
    assert list(listing_df.select(*checks).first()) == [False, True, True, False]


def test_binary_profit_by_outcome(spark):
    payloads = (
        {"id": option_id, "win": outcome, "sum": "10", "win_amount": 18.5}
        for option_id, outcome in enumerate(["win", "loose", "equal"])
    )
    settlements_df = settlement.binary_settlements(
        make_messages_df(spark, "socket-option-closed", *payloads)
    )
    assert values(settlements_df, "profit", "option_id") == [8.5, -10, 0]


def test_mark_to_market_interpolates_between_lower_and_upper_strikes(spark):
    terms = {
        "lower_strike": 100,
        "upper_strike": 200,
        "lower_id": "lo",
        "upper_id": "hi",
    }
    terms |= {
        "currency_rate": 1.0,
        "count": 2.0,
        "buy_amount": 100.0,
        "sell_amount": 0.0,
    }
    base_event = {"source": "digital-options", "status": "open", "recv_ts": NOON}
    events = [
        {**base_event, "raw_event": {**terms, "strike": strike}}
        for strike in (100, 125, 250)
    ]
    quote_snapshot = {
        "recv_ts": NOON,
        "quotes": [{"symbols": ["lo"], "bid": 60.0}, {"symbols": ["hi"], "bid": 40.0}],
    }
    valuations_df = positions.mark_to_market(
        make_df(spark, "position_events", events),
        make_df(spark, "option_quotes", [quote_snapshot]),
    )
    assert [
        (row["price"], row["profit"]) for row in collect_dicts(valuations_df, "seq")
    ] == [(60, 20), (55, 10), (50, 0)]


def test_alert_matching_avoids_join_explosion_in_flat_market(spark):
    """All 100,000 alerts are in the price range of all 100,000 bars, so a naive range join would not finish."""
    minute_expr = "timestamp_seconds(id * 60)"
    bars_df = spark.range(100_000).selectExpr(
        "'A' AS symbol", f"{minute_expr} AS bar_ts", "1D AS low", "9D AS high"
    )
    alerts_df = spark.range(100_000).selectExpr(
        "id AS alert_id",
        "'A' AS symbol",
        "double(1 + id % 9) AS value",
        "2L AS activations",
        f"{minute_expr} AS created_ts",
        "timestamp(NULL) AS deleted_ts",
    )
    delays_df = alerts.find_alert_hits(alerts_df, bars_df).selectExpr(
        "hit_no", "unix_seconds(bar_ts) - alert_id * 60 AS delay"
    )
    assert sorted(delays_df.groupBy("hit_no", "delay").count().collect()) == [
        (1, 0, 100_000),
        (2, 60, 99_999),
    ]

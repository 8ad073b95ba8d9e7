"""Tests for listings, quotes, positions and settlements against hand-calculated examples."""

from __future__ import annotations

import json
import math

from tests.builders import NOON, at, make_df, collect_tuples
from wickwork.operators import catalog, feeds, orders, positions, quotes, settlement


def make_messages_df(spark, *messages):
    rows = [
        {"feed_id": 1, "status": 2000, "name": name, "msg": json.dumps(payload)}
        for name, payload in messages
    ]
    return make_df(spark, "feed_messages", rows)


def make_option_quotes_df(spark, *books):
    quote_lists = (
        [{"symbols": symbols.split(), "ask": ask} for symbols, ask in book]
        for book in books
    )
    key = {"active_id": 1, "period_s": 60, "expiry_ms": 9}
    return make_df(
        spark, "option_quotes", [{**key, "quotes": book} for book in quote_lists]
    )


def make_strike_list_message(*strikes):
    entries = [
        {"value": value, "call": {"id": call_id}, "put": {"id": put_id}}
        for value, call_id, put_id in strikes
    ]
    return "strike-list", {
        "active_id": 1,
        "period": 60,
        "expiration": 9,
        "strike": entries,
    }


def compute_position_states(spark, *events):
    rows = [
        {"external_id": index, "status": "closed", **event}
        for index, event in enumerate(events)
    ]
    return positions.latest_position_states(make_df(spark, "position_events", rows))


def test_market_status_uses_latest_listing_as_of_timestamp(spark):
    turbo = {"kind": "turbo", "recv_ts": NOON, "enabled": True}
    listings = [
        {**turbo, "name": "front.A.x", "is_suspended": True},
        {**turbo, "name": "front.A"},
        {**turbo, "name": "front.A", "enabled": False, "recv_ts": at(1)},
        {**turbo, "name": "front.B", "enabled": None},
        {**turbo, "name": "no dot"},
        {**turbo, "kind": "cfd", "name": "C.x"},
    ]
    market_status = catalog.get_market_status(
        make_df(spark, "market_listings", listings), NOON
    )
    assert collect_tuples(market_status, "symbol", "is_open") == [
        ("A", True),
        ("B", None),
        ("C.x", False),
    ]


def test_payout_does_not_fall_back_to_older_commission(spark):
    commissions = [("turbo", 10.0), ("turbo", math.nan), ("binary", 25.0)]
    listings = [
        {"name": "front.AB.C", "kind": kind, "commission": commission}
        for kind, commission in commissions
    ]
    matrix = catalog.payout_matrix(make_df(spark, "market_listings", listings))
    assert collect_tuples(matrix, "symbol", "turbo_payout", "binary_payout") == [
        ("AB.C", None, 0.75)
    ]


def test_strike_table_drops_lists_with_invalid_entries_and_keeps_last_duplicate(spark):
    messages = make_strike_list_message(
        (731_500, "a", "b"), (731_500, "c", "d")
    ), make_strike_list_message((1, "e", "f"), (2, "g", None))
    assert collect_tuples(
        quotes.strike_table(make_messages_df(spark, *messages)),
        "strike",
        "call_id",
        "put_id",
    ) == [("0.731500", "c", "d")]


def test_strike_ladder_requires_call_and_put_in_current_book(spark):
    strikes = make_messages_df(
        spark,
        make_strike_list_message((1, "c1", "p1"), (2, "c2", "p2")),
        make_strike_list_message(),
    )
    ladder = quotes.strike_ladder(
        strikes,
        make_option_quotes_df(spark, [("p2", 50.0)], [("c1 c2", 80.0), ("p1", 0.0)]),
    )
    assert collect_tuples(ladder, "strike_micro", "call_profit", "put_profit") == [
        (1, 25, None)
    ]


def test_spot_profit_uses_last_quote_of_first_spot_contract(spark):
    book = [("aspt xSPT ySPT", 10.0), ("xSPT", 40.0), ("ySPT", None)]
    contracts = quotes.quoted_contracts(make_option_quotes_df(spark, book))
    assert collect_tuples(contracts, "contract_id", "profit") == [
        ("aspt", 900),
        ("xSPT", 150),
        ("ySPT", None),
    ]
    assert collect_tuples(
        quotes.spot_profit(make_option_quotes_df(spark, book)), "contract_id", "profit"
    ) == [("xSPT", 150)]
    assert collect_tuples(
        quotes.spot_profit(make_option_quotes_df(spark, book, [])),
        "contract_id",
        "profit",
    ) == [(None, None)]


def test_duplicate_subscriptions_count_once(spark):
    def make_request(name, **filters):
        return name, {"name": "candle-generated", "params": {"routingFilters": filters}}

    subscribe, unsubscribe = (
        make_request(name, active_id="1")
        for name in ("subscribeMessage", "unsubscribeMessage")
    )
    candle, unmatched = (
        ("candle-generated", {"active_id": asset, "size": 60 * asset})
        for asset in (1, 2)
    )
    routed = feeds.route_messages(
        make_messages_df(
            spark,
            candle,
            subscribe,
            subscribe,
            make_request(subscribe[0], size=60),
            candle,
            unmatched,
            unsubscribe,
            candle,
        )
    )
    assert collect_tuples(routed, "seq", "n_subscriptions") == [(4, 2), (7, 1)]


def test_time_to_expiry_strictly_exceeds_lead_time(spark):
    time_syncs = (
        ("timeSync", int(at(second).timestamp() * 1_000))
        for second in (29.999, 30, 600)
    )
    ladder = orders.expiry_ladder(make_messages_df(spark, *time_syncs)).where(
        "slot IN (0, 5, 15)"
    )
    assert [
        seconds_left
        for _, _, seconds_left in collect_tuples(
            ladder, "seq", "duration", "seconds_left"
        )
    ] == [
        31,
        871,
        9_871,
        90,
        870,
        9_870,
        60,
        1_200,
        10_200,
    ]


def test_missing_forex_order_fields_get_defaults(spark):
    assets = make_df(spark, "assets", [{"symbol": "E.U", "active_id": 1, "pos": 0}])
    margin_listings = [
        {"kind": "marginal-forex", "name": name, "max_leverage": len(name)}
        for name in ("E.U-op", "ExU", "e.u")
    ]
    listings = [
        *margin_listings,
        {"kind": "forex", "active_id": 1, "default_leverages": [5, 20]},
    ]
    requests = [
        {"direction": "call"},
        {"direction": "Put", "leverage": 0, "limit_price": 1.0},
        {"active_id": 2},
    ]
    requests = make_df(
        spark,
        "order_requests",
        [{"product": "forex", "active_id": 1, **order} for order in requests],
    )
    result = orders.fill_forex_defaults(
        requests, make_df(spark, "market_listings", listings), assets
    )
    assert collect_tuples(
        result, "seq", "side", "order_type", "leverage", "max_leverage"
    ) == [
        (0, "buy", "market", 20, 6),
        (1, "Put", "limit", 0, 6),
        (2, None, "market", 100, None),
    ]


def test_orders_join_positions_on_product_specific_keys(spark):
    order_keys = [("binary", 5), ("digital", 5), ("digital", 6), ("forex", 5)]
    accepted = make_df(
        spark,
        "seq INT, product STRING, order_id INT",
        [{"product": p, "order_id": i} for p, i in order_keys],
    )
    digital_event = {
        "external_id": 70,
        "source": "digital-options",
        "microservice_name": "portfolio",
        "order_ids": [5, 6],
    }
    events = make_df(
        spark,
        "position_events",
        [digital_event, {"external_id": 70, "status": "closed"}, {"external_id": 5}],
    )
    result = positions.order_positions(
        accepted,
        make_messages_df(spark, ("order", {"id": 5, "position_id": 80})),
        events,
    )
    assert collect_tuples(result, "seq", "position_id", "event_seq") == [
        (0, 5, 2),
        (1, 70, 1),
        (2, None, None),
        (3, 80, None),
    ]


def test_leaderboard_ranks_nearby_traders_and_rank_ranges(spark):
    profit_by_user = {1: 0.125, 2: 0.13, 3: -0.125, 4: math.nan, 5: 2.0}
    states = compute_position_states(
        spark,
        *(
            {"user_id": user, "invest": 0.0, "close_profit": profit}
            for user, profit in profit_by_user.items()
        ),
    )
    profiles = make_df(
        spark, "user_profiles", [{"user_id": user, "country": "BR"} for user in (2, 3)]
    )
    leaderboard = positions.leaderboard(states, profiles)
    assert collect_tuples(
        leaderboard,
        "world_rank",
        "user_id",
        "profit_cents",
        "country_rank",
        "user_above",
    ) == [
        (1, 5, 200, None, None),
        (2, 1, 13, None, 5),
        (3, 2, 13, 1, 1),
        (4, 3, -13, 2, 2),
    ]
    request_rows = [
        {
            "user_id": 3,
            "near_count": 1,
            "country": "Worldwide",
            "from_position": -5,
            "to_position": 1,
        },
        {
            "user_id": 5,
            "near_count": -1,
            "country": "BR",
            "from_position": 2,
            "to_position": 99,
        },
        {"user_id": 4, "country": "BR", "from_position": 2, "to_position": 1},
    ]
    requests = make_df(spark, "leaderboard_requests", request_rows)
    assert collect_tuples(
        positions.get_nearby_traders(leaderboard, requests),
        "seq",
        "scope",
        "rank_offset",
        "trader_id",
    ) == [
        (0, "country", 0, 3),
        (0, "world", -1, 2),
        (0, "world", 0, 3),
        (1, "world", 0, 5),
    ]
    assert collect_tuples(
        positions.rank_ranges(leaderboard, requests), "seq", "rank", "trader_id"
    ) == [(0, 1, 5), (1, 2, 3)]


def test_history_pages_include_start_time_and_break_ties_by_descending_id(spark):
    account = {"user_balance_id": 1, "instrument_type": "cfd"}
    states = compute_position_states(
        spark, *({**account, "close_ts": at(second)} for second in (-1, 0, 5, 5))
    )
    pages = positions.history_pages(states, start=NOON, page_size=2)
    assert collect_tuples(pages, "page_offset", "place", "external_id") == [
        (0, 1, 3),
        (0, 2, 2),
        (2, 1, 1),
    ]


def test_enrichment_uses_latest_value_even_if_null(spark):
    messages = make_messages_df(
        spark,
        ("overnight-fee", {"active_id": 1, "fee": 0.5}),
        ("overnight-fee", {"active_id": 1}),
        ("technical-indicators", {"active_id": 1, "indicators": []}),
        ("technical-indicators", {"indicators": [{}]}),
        (
            "users-availability",
            {
                "statuses": [
                    {"user_id": 2, "status": "on"},
                    {"user_id": 2, "status": "off"},
                ]
            },
        ),
    )
    states = compute_position_states(spark, {"active_id": 1, "user_id": 2}, {})
    enriched = positions.enrich_positions(
        states, messages, make_df(spark, "user_profiles", [])
    )
    assert collect_tuples(
        enriched, "external_id", "overnight_fee", "n_indicators", "availability"
    ) == [
        (0, None, 0, "off"),
        (1, None, None, None),
    ]


def test_digital_profit_by_close_reason(spark):
    amounts = {
        "invest": 10.0,
        "close_profit": 18.0,
        "pnl_realized": 3.0,
        "raw_event": {"buy_amount": 1.0},
    }
    events = [
        {"source": "digital-options", "close_reason": reason, **amounts}
        for reason in ("default", "expired", "x")
    ]
    reopened = [events[1], {**events[1], "external_id": 3, "status": "open"}]
    settlements = settlement.digital_settlements(
        compute_position_states(spark, *events, *reopened)
    )
    assert collect_tuples(settlements, "external_id", "profit", "profit_v1") == [
        (0, 3, 3),
        (1, 8, 2),
        (2, None, None),
    ]


def test_settlements_reconcile_within_half_cent_tolerance(spark):
    closed_options = [
        {"id": [option_id], "win": "win", "win_amount": payout, "amount": 10}
        for option_id, payout in ((1, 18.004), (2, 18.006))
    ]
    close_events = (
        (
            "socket-option-closed",
            {"id": option_id, "win": "win", "win_amount": 18, "sum": 10},
        )
        for option_id in (1, 2, 3)
    )
    reconciled = settlement.reconcile_settlements(
        make_messages_df(
            spark, ("options", {"closed_options": closed_options}), *close_events
        )
    )
    assert collect_tuples(reconciled, "option_id", "agree") == [
        (1, True),
        (2, False),
        (3, None),
    ]


def test_daily_results_settle_first_order_per_option_and_accumulate_profit(spark):
    order_specs = [
        (0, "accepted", 1),
        (0, "rejected", None),
        (43_200, "accepted", 1),
        (43_200, "accepted", 2),
    ]
    rows = [
        {
            "user_balance_id": 1,
            "ts": at(second),
            "outcome": outcome,
            "order_id": order_id,
        }
        for second, outcome, order_id in order_specs
    ]
    outcomes = make_df(
        spark,
        "seq INT, user_balance_id INT, ts TIMESTAMP, outcome STRING, order_id INT",
        rows,
    )
    profits = spark.sql(
        "SELECT * FROM VALUES (1, 8.125D), (2, -10D) AS (option_id, profit)"
    )
    daily_results = settlement.daily_results(outcomes, profits)
    assert [
        row[1:]
        for row in collect_tuples(
            daily_results, "day", "n_accepted", "n_settled", "running_cents", "win_rate"
        )
    ] == [
        (1, 1, 813, 1),
        (2, 1, -187, 0),
    ]

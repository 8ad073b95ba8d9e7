"""Accounts and positions: portfolios, history, valuation and trader leaderboards."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import to_cents, finite_or_null, floor_to
from wickwork.operators.blocks import OverlappingBlocks
from wickwork.operators.joins import (
    asof_join,
    expand_range,
    lookup_table,
    merge_columns,
    shuffled_table,
)
from wickwork.operators.ordering import POS, last_per_key, rank_within, sort_rows, top_n
from wickwork.operators.quotes import book_bids
from wickwork.session import materialize
from wickwork.sources.messages import parse_payloads

# The broker's account types, and the status code of a successful reply.
ACCOUNT_MODES = {1: "REAL", 2: "TOURNAMENT", 4: "PRACTICE"}
PRACTICE_TYPE = 4
STATUS_OK = 2000
# The country value that requests use to select the global leaderboard.
WORLDWIDE = "Worldwide"

_AMOUNTS = ("buy_amount", "sell_amount", "count", "currency_rate")
_STRIKES = ("strike", "lower_strike", "upper_strike")
_TRADER_COLUMNS = {
    "trader_id": "user_id",
    "trader_name": "user_name",
    "trader_country": "country",
    "profit_cents": "profit_cents",
}


def account_balances(profiles: DataFrame) -> DataFrame:
    """Return one row per account, flagging each user's first practice account as the default."""
    account_type = F.col("account.type")
    default_pos = F.array_position("balances.type", PRACTICE_TYPE) - 1
    return (
        profiles.withColumn("default_pos", default_pos)
        .select(
            "user_id", "default_pos", F.posexplode("balances").alias("pos", "account")
        )
        .where(F.col("account").isNotNull())
        .select(
            "user_id",
            "pos",
            F.col("account.id").alias("user_balance_id"),
            finite_or_null("account.amount").alias("amount"),
            "account.currency",
            F.coalesce(
                *(
                    F.when(account_type == code, mode)
                    for code, mode in ACCOUNT_MODES.items()
                )
            ).alias("mode"),
            (F.col("pos") == F.col("default_pos")).alias("is_default"),
        )
    )


def latest_position_states(events: DataFrame) -> DataFrame:
    """Return the latest event for each position, even if it is an update that arrived after the close."""
    amounts = {
        name: finite_or_null(name)
        for name in ("invest", "close_profit", "pnl_realized")
    }
    return last_per_key(events, ["external_id"]).withColumns(amounts)


def open_portfolio(states: DataFrame) -> DataFrame:
    """Return open positions and pending orders, with totals per account, instrument type and status."""
    group_key = F.struct("user_balance_id", "instrument_type", "status")
    active_positions = materialize(
        states.where(
            F.col("status").isin("open", "pending")
            & F.col("user_balance_id").isNotNull()
        ).select("external_id", group_key.alias("group"), "active_id", "invest")
    )
    totals = active_positions.groupBy("group").agg(
        F.count("*").alias("group_count"),
        F.coalesce(F.sum("invest"), F.lit(0.0)).alias("group_invest"),
    )
    return active_positions.join(lookup_table(totals), "group").select(
        "external_id", "group.*", "active_id", "invest", "group_count", "group_invest"
    )


def recent_options(states: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` most recently opened binary and turbo options for each account."""
    columns = (
        "external_id",
        "instrument_type",
        "status",
        "open_ts",
        "invest",
        "close_profit",
    )
    options = states.where(
        F.col("instrument_type").isin("binary-option", "turbo-option")
        & F.col("user_balance_id").isNotNull()
    ).select("user_balance_id", *columns)
    latest = top_n(
        options,
        ["user_balance_id"],
        [F.desc_nulls_last("open_ts"), F.desc("external_id")],
        limit,
        "place",
    )
    return latest.select("user_balance_id", "place", *columns)


def history_pages(
    states: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    page_size: int = 30,
) -> DataFrame:
    """Paginate positions closed from ``start`` to ``end``, per account and instrument type, newest first."""
    keys = ["user_balance_id", "instrument_type"]
    closed = (
        states.where(F.col("status") == "closed")
        .select("external_id", *keys, "close_ts")
        .dropna()
    )
    if start:
        closed = closed.where(F.col("close_ts") >= F.lit(start))
    if end:
        closed = closed.where(F.col("close_ts") <= F.lit(end))
    row_index = F.col("number")
    return rank_within(
        closed, keys, [F.desc("close_ts"), F.desc("external_id")], "number"
    ).select(
        *closed.columns,
        floor_to(row_index, page_size).alias("page_offset"),
        (row_index % page_size + 1).cast("int").alias("place"),
    )


def _trader_totals(states: DataFrame, profiles: DataFrame) -> DataFrame:
    profit_cents = to_cents(F.col("close_profit") - F.col("invest"))
    return (
        states.where(F.col("status") == "closed")
        .dropna(subset=["user_id", "invest", "close_profit"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_positions"),
            F.try_sum(profit_cents).alias("profit_cents"),
        )
        .join(profiles.select("user_id", "user_name", "country"), "user_id", "left")
    )


def leaderboard(states: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank all traders by profit on closed positions, globally and within their country."""
    ranked = sort_rows(
        _trader_totals(states, profiles), [], [F.desc("profit_cents"), "user_id"]
    )
    blocks = OverlappingBlocks(ranked, before=1, after=1)
    rank_columns = {
        "world_rank": F.col(POS) + 1,
        "user_above": F.lag("user_id").over(blocks.window),
        "user_below": F.lead("user_id").over(blocks.window),
    }
    return rank_within(
        blocks.compute([rank_columns]).drop(POS), ["country"], ["world_rank"], "ahead"
    ).select(
        "user_id",
        "user_name",
        "country",
        "n_positions",
        "profit_cents",
        "world_rank",
        F.when(F.col("country").isNotNull(), F.col("ahead") + 1).alias("country_rank"),
        "user_above",
        "user_below",
    )


def top_traders_by_country(
    states: DataFrame, profiles: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` most profitable traders per country, without computing a full ranking."""
    traders = _trader_totals(states, profiles).dropna(subset=["country"])
    return top_n(
        traders, ["country"], [F.desc("profit_cents"), "user_id"], limit, "country_rank"
    ).select(
        "country", "country_rank", "user_id", "user_name", "n_positions", "profit_cents"
    )


def get_nearby_traders(ranking: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's user and the traders ranked near them on the :func:`leaderboard`.

    The ``world`` scope covers ``near_count`` ranks on either side; the ``country`` scope covers
    ``near_country_count`` ranks within the user's country. Null or negative counts are treated as 0,
    and ranges are clamped to the leaderboard's bounds.
    """
    standings = _standings(ranking)
    user_ranks = standings.select(
        F.col("trader_id").alias("user_id"), "list", F.col("rank").alias("own_rank")
    )
    count = F.when(F.col("list.scope") == "world", F.col("near_count")).otherwise(
        F.col("near_country_count")
    )
    user_rank = F.col("own_rank")
    radius = F.greatest(count, F.lit(0))
    return _join_rank_range(
        requests.join(user_ranks, "user_id"),
        standings,
        user_rank - radius,
        user_rank + radius,
    ).select(
        "seq",
        "user_id",
        "list.scope",
        "rank",
        (F.col("rank") - user_rank).alias("rank_offset"),
        *_TRADER_COLUMNS,
    )


def rank_ranges(ranking: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the traders ranked ``from_position`` to ``to_position`` on each request's ``country`` leaderboard."""
    is_world = F.col("country") == WORLDWIDE
    country = F.col("country")
    key = _leaderboard_key(
        F.when(is_world, "world").otherwise("country"),
        F.when(is_world, "").otherwise(country),
    )
    valid_requests = requests.dropna(
        subset=["country", "from_position", "to_position"]
    ).withColumn("list", key)
    matched = _join_rank_range(
        valid_requests,
        _standings(ranking),
        F.col("from_position"),
        F.col("to_position"),
    )
    return matched.select("seq", country.alias("board"), "rank", *_TRADER_COLUMNS)


def _leaderboard_key(scope: Column, country: Column) -> Column:
    return F.struct(scope.alias("scope"), country.alias("country")).alias("list")


def _standings(ranking: DataFrame) -> DataFrame:
    """Unpivot global and country ranks into one ``rank`` per trader and leaderboard key (``list``)."""
    rank_entries = F.array(
        F.struct(
            _leaderboard_key(F.lit("world"), F.lit("")),
            F.col("world_rank").alias("rank"),
        ),
        F.struct(
            _leaderboard_key(F.lit("country"), F.col("country")),
            F.col("country_rank").alias("rank"),
        ),
    )
    trader_columns = (
        F.col(name).alias(alias) for alias, name in _TRADER_COLUMNS.items()
    )
    return materialize(
        ranking.select(*trader_columns, F.inline(rank_entries)).dropna(subset=["rank"])
    )


def _join_rank_range(
    requests: DataFrame, standings: DataFrame, min_rank: Column, max_rank: Column
) -> DataFrame:
    """Equi-join each request to ranks ``min_rank`` through ``max_rank`` of its leaderboard (``list``)."""
    with_size = requests.join(
        lookup_table(standings.groupBy("list").agg(F.max("rank").alias("n_ranks"))),
        "list",
    )
    ranks = expand_range(
        with_size, F.greatest(min_rank, F.lit(1)), F.least(max_rank, "n_ranks"), "rank"
    )
    return ranks.join(standings, ["list", "rank"])


def order_positions(
    accepted_orders: DataFrame, messages: DataFrame, events: DataFrame
) -> DataFrame:
    """Join each accepted order to its position and that position's latest event.

    For binary orders, the order id is the position id. A digital position references its order id,
    and a forex order's status message references its position id.
    """
    digital = events.where(
        (F.col("source") == "digital-options")
        & (F.col("microservice_name") == "portfolio")
    )
    forex = parse_payloads(messages, "order").where(F.col("status") == STATUS_OK)
    links = digital.selectExpr(
        "'digital' AS product",
        "get(order_ids, 0) AS order_id",
        "external_id AS position_id",
        "seq",
    ).unionByName(
        forex.selectExpr(
            "'forex' AS product", "payload.id AS order_id", "payload.position_id", "seq"
        )
    )
    states = latest_position_states(events).selectExpr(
        "external_id AS position_id",
        "seq AS event_seq",
        "status",
        "instrument_type",
        "close_ts",
    )
    position_id = F.when(F.col("product") == "binary", F.col("order_id")).otherwise(
        F.col("position_id")
    )
    return (
        accepted_orders.select("seq", "product", "order_id")
        .join(
            shuffled_table(last_per_key(links, ["product", "order_id"]).drop("seq")),
            ["product", "order_id"],
            "left",
        )
        .withColumn("position_id", position_id)
        .join(shuffled_table(states), "position_id", "left")
        .select("seq", "product", "order_id", *states.columns)
    )


def mark_to_market(events: DataFrame, books: DataFrame) -> DataFrame:
    """Value every update of an open digital position from the latest bids of its two bracketing strikes.

    The price is interpolated between the bids, or extrapolated from the upper one if the strike is
    outside the bracket. A missing bid defaults to 0.
    """
    updates = materialize(
        events.where(
            (F.col("source") == "digital-options") & (F.col("status") == "open")
        )
        .select("seq", "external_id", "recv_ts", "raw_event")
        .distinct()
    )
    amounts = (finite_or_null(f"raw_event.{name}").alias(name) for name in _AMOUNTS)
    strikes = (F.col(f"raw_event.{name}").alias(name) for name in _STRIKES)
    legs = updates.select(
        "seq",
        "external_id",
        "recv_ts",
        F.struct(*amounts, *strikes).alias("terms"),
        F.posexplode(F.array("raw_event.lower_id", "raw_event.upper_id")).alias(
            "leg", "contract_id"
        ),
    )
    recv_micros = F.unix_micros("recv_ts")
    bid = F.coalesce("match.bid", F.lit(0.0))
    bids = (
        asof_join(
            legs, book_bids(books, legs), ["contract_id"], recv_micros, recv_micros
        )
        .groupBy("seq", "external_id", "terms")
        .agg(
            F.min_by(bid, "leg").alias("lower_bid"),
            F.max_by(bid, "leg").alias("upper_bid"),
        )
        .select("*", "terms.*")
    )

    lower_bid = F.col("lower_bid")
    upper_bid = F.col("upper_bid")
    strike = F.col("strike")
    lower = F.col("lower_strike")
    upper = F.col("upper_strike")
    relative_offset = F.try_divide(
        F.try_subtract(strike, upper),
        F.abs(F.try_subtract(upper, lower).cast("double")),
    )
    price = (
        F.when(upper.isNull(), None)
        .when(strike == lower, lower_bid)
        .when(
            strike.between(lower, upper),
            upper_bid + relative_offset * (upper_bid - lower_bid),
        )
        .otherwise(upper_bid + relative_offset * F.abs(upper_bid - lower_bid))
    )
    buy_amount = F.col("buy_amount")
    sell_amount = F.col("sell_amount")
    cost = F.when(buy_amount >= sell_amount, buy_amount).when(
        buy_amount < sell_amount, sell_amount
    )
    return bids.withColumn("price", price).select(
        "seq",
        "external_id",
        "lower_bid",
        "upper_bid",
        "price",
        (F.try_divide("price", "currency_rate") * F.col("count") - cost).alias(
            "profit"
        ),
    )


def enrich_positions(
    states: DataFrame, messages: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Enrich each position with the latest recorded attributes of its asset and user."""

    def get_latest_per_asset(
        rows: DataFrame, id_expr: str, value_expr: str
    ) -> DataFrame:
        return last_per_key(
            rows.selectExpr(f"{id_expr} AS active_id", value_expr, "seq"), ["active_id"]
        ).drop("seq")

    descriptions = parse_payloads(messages, "financial-information")
    indicators = parse_payloads(messages, "technical-indicators")
    fees = parse_payloads(messages, "overnight-fee").where(F.col("status") == STATUS_OK)
    asset_attributes = merge_columns(
        ["active_id"],
        get_latest_per_asset(
            descriptions,
            "payload.data.active.id",
            "payload.data.active.name AS asset_name",
        ),
        get_latest_per_asset(fees, "payload.active_id", "payload.fee AS overnight_fee"),
        get_latest_per_asset(
            indicators,
            "payload.active_id",
            "array_size(payload.indicators) AS n_indicators",
        ),
    )
    availability = (
        parse_payloads(messages, "users-availability")
        .select("seq", F.posexplode("payload.statuses").alias("place", "entry"))
        .groupBy("entry.user_id")
        .agg(F.max_by("entry.status", F.struct("seq", "place")).alias("availability"))
    )
    user_attributes = merge_columns(
        ["user_id"], availability, profiles.select("user_id", "user_name", "country")
    )
    id_columns = ("external_id", "active_id", "user_id")
    return (
        states.select(*id_columns)
        .join(lookup_table(asset_attributes), "active_id", "left")
        .join(lookup_table(user_attributes), "user_id", "left")
        .select(
            *id_columns,
            "asset_name",
            "overnight_fee",
            "n_indicators",
            "availability",
            "user_name",
            "country",
        )
    )

"""Queries for orders, positions, settlements and accounts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators import indicators, orders, positions, settlement
from wickwork.operators.candles import BAR_KEY
from wickwork.operators.quotes import spot_payouts
from wickwork.queries.inputs import load_stored_bars
from wickwork.sources.tables import read_table, read_tables

HISTORY_START = datetime(2025, 6, 25, tzinfo=UTC)


def _read_position_states(spark: SparkSession, folder: str) -> DataFrame:
    return positions.latest_position_states(
        read_table(spark, folder, "position_events")
    )


def _read_order_outcomes(
    spark: SparkSession, folder: str, product: str | None = None
) -> DataFrame:
    requests, messages = read_tables(spark, folder, "order_requests", "feed_messages")
    join_inputs = (
        requests.select("seq", "ts", "user_balance_id", *orders.REQUEST_KEY),
        orders.parse_order_replies(messages),
    )
    return orders.with_outcomes(
        *(
            df.where(F.col("product") == product) if product else df
            for df in join_inputs
        )
    )


def order_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each binary order's expiry slot and the resulting option type (turbo or binary)."""
    return orders.binary_expiries(read_table(spark, folder, "order_requests"))


def expiry_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 16 expiries available at each server time sync."""
    return orders.expiry_ladder(read_table(spark, folder, "feed_messages"))


def digital_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Return each digital order's spot, list and plain expiries and its contract IDs."""
    return orders.digital_expiries(
        *read_tables(spark, folder, "order_requests", "assets")
    ).drop("ts")


def request_reply_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join order requests to replies and classify each as accepted, rejected or timed out after five seconds."""
    return _read_order_outcomes(spark, folder).select(
        "seq", "outcome", "order_id", "reason", "reply_seq", "latency_ms"
    )


def order_position_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each accepted order to the latest state of its position."""
    accepted_orders = _read_order_outcomes(spark, folder).where(
        F.col("outcome") == "accepted"
    )
    return positions.order_positions(
        accepted_orders, *read_tables(spark, folder, "feed_messages", "position_events")
    )


def order_leverage_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in defaults for forex orders and add each currency pair's maximum leverage."""
    return orders.fill_forex_defaults(
        *read_tables(spark, folder, "order_requests", "market_listings", "assets")
    )


def schedule_open_status(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each digital or forex order was sent during trading hours."""
    return orders.schedule_status(
        *read_tables(spark, folder, "order_requests", "market_listings")
    )


def payout_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payout as of each digital order's timestamp."""
    requests, messages = read_tables(spark, folder, "order_requests", "feed_messages")
    return orders.payout_at_order(requests, spot_payouts(messages))


def order_entry_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Return each digital order's contract and its latest quote as of the order timestamp."""
    return orders.entry_quotes(
        *read_tables(spark, folder, "order_requests", "option_quotes", "assets")
    )


def order_indicator_asof(
    spark: SparkSession, folder: str, size_s: int = 300
) -> DataFrame:
    """Return indicator values as of each order's timestamp, using five-minute bars by default."""
    features = indicators.add_indicators(
        load_stored_bars(spark, folder).where(F.col("size_s") == size_s),
        indicators.simple_averages([20]),
        indicators.exponential_averages([20]),
        indicators.relative_strength(),
        indicators.support_resistance(),
    ).select(*BAR_KEY, "close", "sma_20", "ema_20", "rsi_14", "support", "resistance")
    requests, assets = read_tables(spark, folder, "order_requests", "assets")
    return orders.bar_at_order(requests, features, assets, size_s)


def binary_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the profit or loss of each settled binary option."""
    return settlement.binary_settlements(read_table(spark, folder, "feed_messages"))


def settlement_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each binary option's result across the four settlement sources and flag whether they agree."""
    return settlement.reconcile_settlements(read_table(spark, folder, "feed_messages"))


def digital_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the profit of each closed digital or blitz position."""
    return settlement.digital_settlements(_read_position_states(spark, folder))


def account_daily_results(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate binary orders, wins and profit by account and day, with cumulative profit."""
    return settlement.daily_results(
        _read_order_outcomes(spark, folder, "binary"), binary_settlement(spark, folder)
    )


def position_mark_to_market(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mark-to-market value of open digital positions at each position update."""
    return positions.mark_to_market(
        *read_tables(spark, folder, "position_events", "option_quotes")
    )


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's account balances, flagging the default account."""
    return positions.account_balances(read_table(spark, folder, "user_profiles"))


def portfolio_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return open positions and pending orders, with each account's exposure."""
    return positions.open_portfolio(_read_position_states(spark, folder))


def recent_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most recent binary or turbo options for each account."""
    return positions.recent_options(_read_position_states(spark, folder))


def position_history_page(
    spark: SparkSession, folder: str, start: datetime = HISTORY_START
) -> DataFrame:
    """Paginate each account's positions closed since ``start``, 30 per page."""
    return positions.history_pages(_read_position_states(spark, folder), start)


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all traders by profit, worldwide and by country, with the traders ranked directly above and below."""
    return positions.leaderboard(
        _read_position_states(spark, folder), read_table(spark, folder, "user_profiles")
    )


def leaderboard_near_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the user's rank and the nearest-ranked traders for each request, worldwide and in the user's country."""
    return positions.get_nearby_traders(
        leaderboard(spark, folder), read_table(spark, folder, "leaderboard_requests")
    )


def leaderboard_rank_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the traders in each request's rank range, worldwide or in one country."""
    return positions.rank_ranges(
        leaderboard(spark, folder), read_table(spark, folder, "leaderboard_requests")
    )


def country_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most profitable traders in each country."""
    return positions.top_traders_by_country(
        _read_position_states(spark, folder), read_table(spark, folder, "user_profiles")
    )


def enriched_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each position with the latest asset and user attributes."""
    messages, profiles = read_tables(spark, folder, "feed_messages", "user_profiles")
    return positions.enrich_positions(
        _read_position_states(spark, folder), messages, profiles
    )

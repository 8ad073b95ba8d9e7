"""Queries for assets, trading hours, payouts, quotes, subscriptions and alerts."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators import catalog, feeds, quotes
from wickwork.operators.candles import parse_live_candles
from wickwork.plans.markets import import_frames, log_alert_hits, refresh_catalog
from wickwork.queries.inputs import create_workspace
from wickwork.sources.messages import parse_payloads
from wickwork.sources.tables import read_table, read_tables

BOARD_TIME = datetime(2025, 6, 27, 16, tzinfo=UTC)


def asset_catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all listings into the asset catalog and classify each entry as added, changed or unchanged."""
    assets_df, listings_df = read_tables(spark, folder, "assets", "market_listings")
    previous_id = F.col("id_before")
    change_type = (
        F.when(previous_id.isNull(), "added")
        .when(previous_id != F.col("active_id"), "changed")
        .otherwise("same")
    )
    return (
        refresh_catalog(create_workspace(spark), assets_df, listings_df)
        .join(
            assets_df.select("symbol", F.col("active_id").alias("id_before")),
            "symbol",
            "left",
        )
        .select("symbol", "active_id", "source", change_type.alias("change"))
    )


def message_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw frames from recorded connections into a message table, quarantining malformed frames."""
    return import_frames(
        create_workspace(spark), read_table(spark, folder, "feed_frames")
    ).messages


def asset_name_join(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the assets referenced by quotes, orders, positions, live candles and alerts, keeping unmatched IDs."""
    messages_df = read_table(spark, folder, "feed_messages")
    sources = {
        "quote": read_table(spark, folder, "option_quotes"),
        "order": read_table(spark, folder, "order_requests"),
        "position": read_table(spark, folder, "position_events"),
        "candle": parse_live_candles(messages_df),
        "alert": parse_payloads(messages_df, "alert").withColumn(
            "active_id", F.col("payload.asset_id")
        ),
    }
    return catalog.asset_usage(sources, read_table(spark, folder, "assets"))


def market_open_board(
    spark: SparkSession, folder: str, at: datetime = BOARD_TIME
) -> DataFrame:
    """Return each asset's market status as of ``at`` for binary, turbo, digital, CFD, forex and crypto trading."""
    return catalog.get_market_status(read_table(spark, folder, "market_listings"), at)


def blitz_open_status(
    spark: SparkSession, folder: str, at: datetime = BOARD_TIME
) -> DataFrame:
    """Return each asset's market status for blitz options, the only kind that ``market_open_board`` excludes."""
    return catalog.get_market_status(
        read_table(spark, folder, "market_listings"), at, kinds=["blitz"]
    )


def payout_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest turbo and binary payouts for each asset."""
    return catalog.payout_matrix(read_table(spark, folder, "market_listings"))


def strike_table(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each strike list into one row per strike, with its contract IDs."""
    return quotes.strike_table(read_table(spark, folder, "feed_messages"))


def quote_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the profit percentage of each contract in each quote book."""
    quote_books_df = read_table(spark, folder, "option_quotes").select(
        "seq", "recv_ts", *quotes.BOOK_KEY, "quotes"
    )
    return quotes.quoted_contracts(quote_books_df).select(
        "seq", "contract_id", "recv_ts", *quotes.BOOK_KEY, "profit"
    )


def spot_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest profit of the at-the-money contract for each asset and period."""
    return quotes.spot_profit(read_table(spark, folder, "option_quotes"))


def spot_payout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of digital option payouts as integer percentages."""
    return quotes.spot_payouts(read_table(spark, folder, "feed_messages"))


def strike_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest strikes with their call and put profit for each asset, period and expiry."""
    return quotes.strike_ladder(
        *read_tables(spark, folder, "feed_messages", "option_quotes")
    )


def contract_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a dimension table of all quoted contracts, with the terms parsed from their IDs."""
    contracts_df = quotes.contract_table(
        *read_tables(spark, folder, "option_quotes", "assets")
    )
    return create_workspace(spark).publish("contracts", contracts_df)


def feed_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the market messages that matched an active subscription on their connection at arrival time."""
    return feeds.route_messages(read_table(spark, folder, "feed_messages"))


def price_alert_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return the one-minute intervals in which each price alert triggered."""
    return log_alert_hits(
        create_workspace(spark),
        *read_tables(spark, folder, "feed_messages", "ticks", "assets"),
    )


def approx_active_traders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute deal counts and approximate distinct trader counts per asset, by day and overall."""
    messages_df, assets_df = read_tables(spark, folder, "feed_messages", "assets")
    return feeds.count_active_traders(
        feeds.parse_live_deals(messages_df, catalog.symbol_lookup(assets_df))
    )

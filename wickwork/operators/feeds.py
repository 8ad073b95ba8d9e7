"""Market data messages from recorded connections: subscriptions, live deals and commission changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.times import utc_date
from wickwork.operators.joins import asof_join, lookup_table
from wickwork.operators.ordering import last_per_key
from wickwork.session import materialize
from wickwork.sources.messages import parse_payloads

# Message types that require a subscription, and the payload fields a subscription can filter on.
ROUTED_NAMES = (
    "candle-generated",
    "candles-generated",
    "traders-mood-changed",
    "commission-changed",
)
_FILTERS = ("active_id", "asset_id", "size", "instrument_type")
_FILTERED_FIELDS = (
    "active_id BIGINT, asset_id BIGINT, size BIGINT, instrument_type STRING"
)

# Maps each deal feed to the payload fields that hold its asset id and deal type.
DEAL_FIELDS = {
    "live-deal": ("instrument_active_id", "instrument_type"),
    "live-deal-binary-option-placed": ("active_id", "option_type"),
    "live-deal-digital-option": ("instrument_active_id", "expiration_type"),
}
_DEAL_SCHEMA = """
    active_id BIGINT, instrument_active_id BIGINT, instrument_type STRING, option_type STRING, expiration_type STRING,
    user_id BIGINT, direction STRING, amount DOUBLE"""

COMMISSION_KEY = ("feed_id", "instrument_type", "symbol", "server_ms")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def route_messages(messages: DataFrame) -> DataFrame:
    """Return the market messages that match an active subscription on their connection, with the match count.

    A null filter is a wildcard. Each message is exploded into all its candidate routes, with each field
    set to its value or to null. An as-of join then checks which routes were subscribed at its ``seq``.
    """
    route = F.struct("feed_id", "name", *_FILTERS).alias("route")
    subscription_events = materialize(
        parse_payloads(messages, "subscribeMessage", "unsubscribeMessage")
        .withColumn("live", F.col("name") == "subscribeMessage")
        .select(
            "seq", "feed_id", "live", "payload.name", "payload.params.routingFilters.*"
        )
        .select(route, "seq", "live")
    )
    candidates = (
        parse_payloads(messages, *ROUTED_NAMES, fields=_FILTERED_FIELDS)
        .select("seq", "feed_id", "name", "payload.*")
        .distinct()
        .withColumn("active_id", F.col("active_id").cast("string"))
    )
    for field in _FILTERS:
        candidates = candidates.withColumn(
            field, F.explode(F.array_distinct(F.array(field, F.lit(None))))
        )
    known_routes = lookup_table(subscription_events.select("route").distinct())
    message_routes = candidates.select(route, "seq").join(
        known_routes, "route", "left_semi"
    )
    return (
        asof_join(
            message_routes, subscription_events, ["route"], F.col("seq"), F.col("seq")
        )
        .where("match.live")
        .groupBy("seq", "route.feed_id", "route.name")
        .agg(F.count("*").cast("int").alias("n_subscriptions"))
    )


def parse_live_deals(messages: DataFrame, symbols: DataFrame) -> DataFrame:
    """Parse the deal feeds into one schema and join ``symbols``, dropping unknown assets but keeping duplicates."""

    def get_feed_field(index: int) -> Column:
        cases = (
            F.when(F.col("name") == name, F.col("payload")[fields[index]])
            for name, fields in DEAL_FIELDS.items()
        )
        return F.coalesce(*cases)

    return (
        parse_payloads(messages, *DEAL_FIELDS, fields=_DEAL_SCHEMA)
        .withColumns({"active_id": get_feed_field(0), "deal_type": get_feed_field(1)})
        .join(symbols, "active_id")
        .select(
            "seq",
            "name",
            "recv_ts",
            "active_id",
            "symbol",
            "deal_type",
            "payload.user_id",
            "payload.direction",
            "payload.amount",
        )
    )


def count_active_traders(deals: DataFrame) -> DataFrame:
    """Count deals and approximate distinct traders per asset, for each UTC day and overall (period ``all``)."""
    period = F.explode(F.array(utc_date("recv_ts").cast("string"), F.lit("all")))
    approx_traders = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", _SKETCH_BITS))
    return (
        deals.select("seq", "recv_ts", "symbol", "user_id")
        .distinct()
        .withColumn("period", period)
        .groupBy("symbol", "period")
        .agg(F.count("*").alias("n_deals"), approx_traders.alias("traders"))
    )


def parse_clock_syncs(messages: DataFrame) -> DataFrame:
    """Extract the server time, in epoch milliseconds, from each connection's clock sync messages."""
    return (
        parse_payloads(messages, "timeSync")
        .select("feed_id", "seq", F.col("payload").alias("server_ms"))
        .dropna()
    )


def commission_changes(
    messages: DataFrame, clock_syncs: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return integer commissions with the last synced server time, keeping the latest per ``COMMISSION_KEY``."""
    changes = (
        parse_payloads(messages, "commission-changed")
        .select(
            "seq",
            "feed_id",
            "payload.instrument_type",
            "payload.active_id",
            "payload.commission.value",
        )
        .dropna()
        .distinct()
        .join(symbols, "active_id")
    )
    timestamped_changes = asof_join(
        changes, clock_syncs, ["feed_id"], F.col("seq"), F.col("seq")
    ).select(
        "seq",
        "feed_id",
        "instrument_type",
        "symbol",
        "match.server_ms",
        F.col("value").try_cast("bigint").alias("commission"),
    )
    return last_per_key(timestamped_changes, COMMISSION_KEY)

"""Enrich submitted orders with expiries, broker replies and market data as of order time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.contract_ids import SPOT, spot_id_by_asset_id, spot_id_by_symbol
from wickwork.functions.expiries import (
    BINARY_SLOTS,
    TURBO_SLOTS,
    spot_expiry,
    strike_list_expiry,
)
from wickwork.functions.numbers import floor_div
from wickwork.functions.times import MINUTE, millis_between, add_seconds
from wickwork.operators.catalog import symbol_lookup, in_session, leverage_terms
from wickwork.operators.joins import asof_join, lookup_table
from wickwork.operators.quotes import quoted_contracts
from wickwork.sources.messages import parse_payloads

# The reply message name for each product, and the reply timeout.
REPLY_NAMES = {
    "binary": "option",
    "digital": "digital-option-placed",
    "forex": "order-placed-temp",
}
REPLY_TIMEOUT_S = 5
REQUEST_KEY = ("feed_id", "request_id", "product")

# The broker's type ids for turbo and binary options.
TURBO_TYPE_ID = 3
BINARY_TYPE_ID = 1

PAYOUT_MAX_AGE_S = 300
FALLBACK_LEVERAGE = 100
LADDER_SLOTS = 16

_CLOCK_DIGITS = 14


def _filter_by_product(orders: DataFrame, *products: str) -> DataFrame:
    return orders.where(F.col("product").isin(*products))


def _requested_expiry() -> Column:
    return F.unix_seconds("ts") + F.col("duration").cast("bigint") * MINUTE


def binary_expiries(orders: DataFrame) -> DataFrame:
    """Resolve each binary order to the nearest expiry. Minute slots are turbo options and take precedence in ties."""
    now = F.unix_seconds("ts")
    requested = _requested_expiry()
    turbo = TURBO_SLOTS.expiry(now, F.col("turbo_slot"))
    binary = BINARY_SLOTS.expiry(now, F.col("binary_slot"))

    def select_by_type(
        if_turbo: Column | str | int, if_binary: Column | str | int
    ) -> Column:
        return F.when(F.col("is_turbo"), if_turbo).when(~F.col("is_turbo"), if_binary)

    return (
        _filter_by_product(orders, "binary")
        .withColumn("turbo_slot", TURBO_SLOTS.nearest_slot(now, requested))
        .withColumn("binary_slot", BINARY_SLOTS.nearest_slot(now, requested))
        .withColumn("is_turbo", F.abs(turbo - requested) <= F.abs(binary - requested))
        .select(
            "seq",
            "ts",
            "duration",
            F.timestamp_seconds(select_by_type(turbo, binary)).alias("expiry"),
            select_by_type(
                F.col("turbo_slot"), F.col("binary_slot") + TURBO_SLOTS.count
            )
            .cast("int")
            .alias("slot"),
            select_by_type("turbo", "binary").alias("option_type"),
            select_by_type(TURBO_TYPE_ID, BINARY_TYPE_ID).alias("option_type_id"),
        )
    )


def expiry_ladder(messages: DataFrame) -> DataFrame:
    """Return the 16 available expiries and their seconds to expiry for each server time sync."""
    now, slot = F.col("now"), F.col("slot")
    is_turbo = slot < TURBO_SLOTS.count
    binary_slot = slot - TURBO_SLOTS.count
    expiry = F.when(is_turbo, TURBO_SLOTS.expiry(now, slot)).otherwise(
        BINARY_SLOTS.expiry(now, binary_slot)
    )
    duration = F.when(is_turbo, slot + 1).otherwise(
        (binary_slot + 1) * (BINARY_SLOTS.step // MINUTE)
    )
    return (
        parse_payloads(messages, "timeSync")
        .where(F.col("payload").between(0, 10**_CLOCK_DIGITS - 1))
        .select("seq", floor_div(F.col("payload"), 1_000).alias("now"))
        .distinct()
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(LADDER_SLOTS - 1))))
        .select(
            "seq",
            "slot",
            F.timestamp_seconds(now).alias("server_ts"),
            duration.alias("duration"),
            F.timestamp_seconds(expiry).alias("expiry"),
            (expiry - now).cast("int").alias("seconds_left"),
        )
    )


def digital_expiries(orders: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute each digital order's spot, strike-list and plain expiry, and its spot contract id in both formats."""
    now = F.unix_seconds("ts")
    duration = F.col("duration")
    terms = (F.col("spot_expiry"), duration, F.col("direction"))
    return (
        _filter_by_product(orders, "digital")
        .where(duration > 0)
        .join(symbol_lookup(assets), "active_id", "left")
        .withColumn("spot_expiry", F.timestamp_seconds(spot_expiry(now, duration)))
        .select(
            "seq",
            "ts",
            "spot_expiry",
            F.timestamp_seconds(strike_list_expiry(now, duration)).alias("list_expiry"),
            F.timestamp_seconds(_requested_expiry()).alias("plain_expiry"),
            spot_id_by_symbol(F.col("symbol"), *terms).alias("contract_id"),
            spot_id_by_asset_id(F.col("active_id"), *terms).alias("contract_id_v2"),
        )
    )


def fill_forex_defaults(
    orders: DataFrame, listings: DataFrame, assets: DataFrame
) -> DataFrame:
    """Derive each forex order's side, order type and margin flag, and fill missing leverage with the default."""
    direction = F.col("direction")
    return (
        _filter_by_product(orders, "forex")
        .join(lookup_table(leverage_terms(assets, listings)), "active_id", "left")
        .select(
            "seq",
            "symbol",
            F.when(direction == "call", "buy")
            .when(direction == "put", "sell")
            .otherwise(direction)
            .alias("side"),
            F.when(F.col("limit_price").isNull(), "market")
            .otherwise("limit")
            .alias("order_type"),
            F.col("stop_loss").isNull().alias("auto_margin_call"),
            F.coalesce("leverage", "default_leverage", F.lit(FALLBACK_LEVERAGE)).alias(
                "leverage"
            ),
            "max_leverage",
        )
    )


def parse_order_replies(messages: DataFrame) -> DataFrame:
    """Parse order replies, extracting the assigned ``order_id`` or the rejection ``message``."""
    product = F.coalesce(
        *(
            F.when(F.col("name") == name, product)
            for product, name in REPLY_NAMES.items()
        )
    )
    return (
        parse_payloads(messages, *REPLY_NAMES.values())
        .withColumn("product", product)
        .select(
            "seq",
            "recv_ts",
            *REQUEST_KEY,
            F.col("payload.id").alias("order_id"),
            "payload.message",
        )
        .where(F.col("order_id").isNotNull() | F.col("message").isNotNull())
    )


def with_outcomes(
    orders: DataFrame, replies: DataFrame, timeout_s: int = REPLY_TIMEOUT_S
) -> DataFrame:
    """Add each order's ``outcome`` (accepted, rejected or timeout) from its first reply within ``timeout_s``.

    Request ids are not unique, so one reply may match several orders.
    """
    matched = asof_join(
        orders,
        replies,
        REQUEST_KEY,
        F.unix_micros("ts"),
        F.unix_micros("recv_ts"),
        forward=True,
    )
    reply = F.col("match")
    is_accepted = reply["order_id"].isNotNull()
    within_timeout = reply["recv_ts"] <= add_seconds("ts", timeout_s)
    return matched.withColumn("match", F.when(within_timeout, reply)).select(
        *orders.columns,
        F.when(reply.isNull(), "timeout")
        .when(is_accepted, "accepted")
        .otherwise("rejected")
        .alias("outcome"),
        reply["order_id"].alias("order_id"),
        F.when(~is_accepted, reply["message"]).alias("reason"),
        reply["seq"].alias("reply_seq"),
        millis_between("ts", reply["recv_ts"]).alias("latency_ms"),
    )


def _join_latest_event(orders: DataFrame, events: DataFrame, *keys: str) -> DataFrame:
    """As-of join each order to the latest event received at or before it, returned in ``match``."""
    return asof_join(
        orders.select("seq", "ts", *keys),
        events,
        keys,
        F.unix_micros("ts"),
        F.unix_micros("recv_ts"),
    )


def schedule_status(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Flag whether each digital and forex order was sent within the trading hours known at order time."""
    kind = F.col("kind")
    product = F.when(kind == "digital", "digital").otherwise("forex")
    schedules = listings.where(kind.isin("digital", "forex", "cfd", "crypto")).select(
        product.alias("product"), "active_id", "seq", "recv_ts", "schedule"
    )
    return _join_latest_event(
        _filter_by_product(orders, "digital", "forex"),
        schedules,
        "product",
        "active_id",
    ).select(
        "seq",
        "product",
        "active_id",
        "ts",
        F.col("match.seq").alias("listing_seq"),
        in_session("match.schedule", F.col("ts")).alias("is_open"),
    )


def payout_at_order(
    orders: DataFrame, payouts: DataFrame, max_age_s: int = PAYOUT_MAX_AGE_S
) -> DataFrame:
    """Return the latest payout as of each digital order, or 0 if it is missing or older than ``max_age_s``."""
    is_fresh = F.col("ts") <= add_seconds("match.recv_ts", max_age_s)
    payouts = payouts.select("active_id", "seq", "recv_ts", "payout")
    return _join_latest_event(
        _filter_by_product(orders, "digital"), payouts, "active_id"
    ).select(
        "seq",
        "active_id",
        "ts",
        F.when(is_fresh, F.col("match.payout")).otherwise(0).alias("payout"),
        F.when(is_fresh, F.col("match.seq")).alias("payout_seq"),
    )


def entry_quotes(orders: DataFrame, books: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each digital order's contract, with the age and profit of its latest quote as of order time."""
    contracts = digital_expiries(orders, assets).where(F.col("contract_id").isNotNull())
    quotes = quoted_contracts(books.select("seq", "recv_ts", "quotes")).where(
        F.col("contract_id").endswith(SPOT)
    )
    return _join_latest_event(
        contracts, quotes.drop("ask", "bid"), "contract_id"
    ).select(
        "seq",
        "contract_id",
        F.col("match.seq").alias("quote_seq"),
        millis_between("match.recv_ts", "ts").alias("age_ms"),
        "match.profit",
    )


def bar_at_order(
    orders: DataFrame, bars: DataFrame, assets: DataFrame, size_s: int
) -> DataFrame:
    """As-of join each order to the latest closed bar of size ``size_s``, including all bar columns."""
    orders_with_symbol = orders.join(symbol_lookup(assets), "active_id", "left").select(
        "seq", "ts", "symbol"
    )
    series = (
        bars.where(F.col("size_s") == size_s)
        .drop("size_s")
        .withColumnRenamed("ts", "bar_ts")
    )
    closing_time = F.unix_micros(add_seconds("bar_ts", size_s))
    matched = asof_join(
        orders_with_symbol,
        series,
        ["symbol"],
        F.unix_micros("ts"),
        closing_time,
        tie="bar_ts",
    )
    return matched.select("seq", "ts", "symbol", "match.*")

"""Clean and deduplicate fetched and stored candles.

Most operators take *bars*: one row per ``symbol``, ``size_s`` and ``ts``, with finite or null values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null
from wickwork.functions.times import epoch_time, has_closed
from wickwork.operators.joins import value_range
from wickwork.operators.ordering import first_per_key, top_n, prefilter_top_n
from wickwork.sources.messages import parse_payloads

SERIES = ("symbol", "size_s")
BAR_KEY = (*SERIES, "ts")
OHLCV = ("open", "high", "low", "close", "volume")

# The broker's field names for the OHLCV columns, in the same order.
_BROKER_FIELDS = ("open", "max", "min", "close", "volume")


def broker_ohlcv_columns(prefix: str = "") -> list[Column]:
    """Return the broker's bar fields aliased to the ``OHLCV`` column names."""
    return [
        F.col(prefix + broker_field).alias(name)
        for broker_field, name in zip(_BROKER_FIELDS, OHLCV)
    ]


def deduplicate_bars(candles: DataFrame) -> DataFrame:
    """Keep the first-loaded version of each bar, including its ``seq``, and replace non-finite values with null."""
    deduped = first_per_key(candles.select(*BAR_KEY, *OHLCV, "seq"), BAR_KEY)
    return deduped.withColumns({name: finite_or_null(name) for name in OHLCV})


def clean_bars(candles: DataFrame) -> DataFrame:
    """Convert raw candles to bars, keeping the first version of each and replacing NaN and infinity with null."""
    return deduplicate_bars(candles).drop("seq")


def top_n_bars(candles: DataFrame, n: int, newest: bool = True) -> DataFrame:
    """Return the ``n`` newest or oldest bars per series from raw candles, with a 1-based rank in ``place``."""
    order_by = [F.desc("ts") if newest else F.asc("ts")]
    return top_n(
        clean_bars(prefilter_top_n(candles, SERIES, order_by, n)),
        SERIES,
        order_by,
        n,
        "place",
    )


def normalize_fetched(fetched: DataFrame) -> DataFrame:
    """Map fetched rows to the store's column names and add a ``state``: no_time, unfinished or closed."""
    start = F.col("from_s")
    state = (
        F.when(start.isNull() | (start < 0), "no_time")
        .when(has_closed(start, "size_s", "fetched_at"), "closed")
        .otherwise("unfinished")
    )
    return fetched.select(
        *SERIES,
        epoch_time(start).alias("ts"),
        *broker_ohlcv_columns(),
        "seq",
        state.alias("state"),
    )


def get_closed_bars(fetched: DataFrame) -> DataFrame:
    """Return the first version of each bar that had already closed when it was fetched."""
    return deduplicate_bars(
        normalize_fetched(fetched).where(F.col("state") == "closed")
    )


def audit_fetched_rows(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the fetched rows per series that are invalid, unfinished, duplicate, new, unchanged or revised."""
    normalized = normalize_fetched(fetched)
    is_closed = F.col("state") == "closed"
    bar_stats = normalized.groupBy(*BAR_KEY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("state") == "no_time").alias("n_no_time"),
        F.count_if(F.col("state") == "unfinished").alias("n_unfinished"),
        F.count_if(is_closed).alias("n_closed"),
        F.min_by(finite_or_null("close"), F.when(is_closed, F.col("seq"))).alias(
            "close"
        ),
    )
    stored_in_range = stored.where(
        F.col("ts").between(*value_range(normalized.where(is_closed), "ts"))
    )
    existing_bars = stored_in_range.select(
        *BAR_KEY, F.col("close").alias("stored_close"), F.lit(True).alias("stored")
    )
    is_valid = F.col("n_closed") > 0
    is_unchanged = F.col("close").eqNullSafe(F.col("stored_close"))
    return (
        bar_stats.join(existing_bars, list(BAR_KEY), "left")
        .groupBy(*SERIES)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_rows", "n_no_time", "n_unfinished")
            ),
            (F.sum("n_closed") - F.count_if(is_valid)).alias("n_repeated"),
            F.count_if(is_valid & F.col("stored").isNull()).alias("n_new"),
            F.count_if(is_valid & F.col("stored") & is_unchanged).alias("n_same"),
            F.count_if(is_valid & F.col("stored") & ~is_unchanged).alias("n_revised"),
        )
    )


def parse_positional_candles(messages: DataFrame) -> DataFrame:
    """Parse ``candles`` messages, whose entries list time, open, close, high and low, into bars with a ``colour``."""
    payloads = (
        parse_payloads(messages, "candles")
        .select(
            "seq",
            "payload.active_id",
            F.col("payload.size").alias("size_s"),
            "payload.data",
        )
        .dropDuplicates(["seq"])
    )
    open_ = F.col("entry.open")
    close = F.col("entry.close")
    return payloads.select("*", F.posexplode("data").alias("pos", "entry")).select(
        "seq",
        "pos",
        "active_id",
        "size_s",
        epoch_time("entry.from").alias("ts"),
        open_,
        "entry.high",
        "entry.low",
        close,
        F.when(open_ < close, "green").when(open_ > close, "red").alias("colour"),
    )


def parse_live_candles(messages: DataFrame) -> DataFrame:
    """The bar in each ``candle-generated`` message. Repeated messages are still repeated."""
    return parse_payloads(messages, "candle-generated").select(
        "seq",
        "recv_ts",
        "payload.active_id",
        F.col("payload.size").alias("size_s"),
        F.col("payload.from").alias("from_s"),
        epoch_time("payload.from").alias("ts"),
        *broker_ohlcv_columns("payload."),
    )


def parse_multi_size_candles(messages: DataFrame) -> DataFrame:
    """One live bar per size of each ``candles-generated`` message, closing at the message's price."""
    return (
        parse_payloads(messages, "candles-generated")
        .select("seq", "payload.*")
        .select("*", F.explode("candles").alias("size", "bar"))
        .where(F.col("size").rlike(r"\A[1-9][0-9]{0,8}\z"))
        .select(
            "seq",
            "active_id",
            F.col("size").try_cast("int").alias("size_s"),
            epoch_time("bar.from").alias("ts"),
            "bar.open",
            F.col("bar.max").alias("high"),
            F.col("bar.min").alias("low"),
            F.col("value").alias("close"),
            "bar.volume",
            F.col("at").alias("at_ms"),
            "ask",
            "bid",
        )
    )

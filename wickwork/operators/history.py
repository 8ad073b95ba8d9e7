"""Queries over stored candle history: recent bars, backfill pages, coverage and gaps."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import floor_div
from wickwork.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    last_second_before,
    period_start,
    add_seconds,
)
from wickwork.operators.blocks import OverlappingBlocks
from wickwork.operators.candles import (
    BAR_KEY,
    OHLCV,
    SERIES,
    clean_bars,
    deduplicate_bars,
    top_n_bars,
)
from wickwork.operators.catalog import asset_id_lookup, symbol_lookup
from wickwork.operators.joins import asof_join, expand_range, lookup_table
from wickwork.operators.ordering import rank_within, sort_rows
from wickwork.session import materialize
from wickwork.sources.messages import parse_payloads

# Maximum number of bars returned by one history request.
PAGE_BARS = 1_000

_REQUEST_SCHEMA = (
    "name STRING, body STRUCT<active_id BIGINT, size INT, to BIGINT, count BIGINT>"
)


def bars_in_days(days: int) -> Column:
    """Return the number of ``size_s``-second bars in ``days`` days, or null if the size is not positive."""
    return F.expr(f"CASE WHEN size_s > 0 THEN {days} * ({DAY} div size_s) END")


def get_recent_bars(
    candles: DataFrame, assets: DataFrame, end: datetime, count: int = PAGE_BARS
) -> DataFrame:
    """Return the latest ``count`` bars up to ``end`` for each raw series whose symbol is in the catalog."""
    latest_bars = top_n_bars(candles.where(F.col("ts") <= F.lit(end)), count)
    return latest_bars.join(asset_id_lookup(assets), "symbol").select(
        *BAR_KEY, "active_id", (F.col("place") - 1).alias("bars_back"), *OHLCV
    )


def parse_history_requests(messages: DataFrame, assets: DataFrame) -> DataFrame:
    """Parse the history requests for known assets. Each asks for ``count`` bars up to epoch second ``to``."""
    return (
        parse_payloads(messages, "sendMessage", fields=_REQUEST_SCHEMA)
        .where(F.col("payload.name") == "get-candles")
        .select("seq", "feed_id", "request_id", "payload.body.*")
        .withColumnRenamed("size", "size_s")
        .where("size_s IS NOT NULL AND to IS NOT NULL AND count > 0")
        .distinct()
        .join(symbol_lookup(assets), "active_id")
    )


def get_requested_bars(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Join each request to the latest ``count`` bars of its raw series up to ``to``; ``bars_back`` is zero-based.

    Bars are numbered once. An as-of join finds each request's last bar number, which is expanded into
    the requested range and used as a join key. This avoids joining requests to their entire series.
    """
    requests = materialize(requests)
    requested_series = lookup_table(
        requests.groupBy(*SERIES).agg(F.max("to").alias("last_to"))
    )
    bar_epoch_s = last_second_before("ts") + 1
    eligible_bars = clean_bars(
        candles.join(requested_series, list(SERIES)).where(
            bar_epoch_s <= F.col("last_to")
        )
    )
    bars = materialize(rank_within(eligible_bars, SERIES, ["ts"], "bar_no"))
    request_ends = asof_join(
        requests,
        bars.select(*BAR_KEY, "bar_no"),
        SERIES,
        F.col("to"),
        bar_epoch_s,
        tie="bar_no",
    )
    last_bar_no = F.col("match.bar_no")
    expanded = expand_range(
        request_ends,
        F.greatest(last_bar_no - F.col("count") + 1, F.lit(0)),
        last_bar_no,
        "bar_no",
    )
    bars_back = (last_bar_no - F.col("bar_no")).alias("bars_back")
    return expanded.join(bars, [*SERIES, "bar_no"]).select(
        *requests.columns, bars_back, "ts", *OHLCV
    )


def get_head_tail_bars(candles: DataFrame, count: int = 5) -> DataFrame:
    """Return the first (head) and last (tail) ``count`` bars of each raw series, numbered from each end."""
    head = top_n_bars(candles, count, newest=False).withColumn("edge", F.lit("head"))
    tail = top_n_bars(candles, count).withColumn("edge", F.lit("tail"))
    return head.unionByName(tail).select(
        *SERIES, "edge", F.col("place").alias("pos"), "ts", *OHLCV
    )


def _backfill_end(as_of: datetime) -> Column:
    return F.when(
        F.col("size_s").between(1, DAY), period_start(F.lit(as_of), F.col("size_s"))
    )


def backfill_bars(archive: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return the latest ``days`` days' worth of bars per raw series, extending the lookback to make up for gaps.

    ``bars_back`` is 0 for the latest bar. Series with a bar size above one day are excluded.
    """
    candidates = deduplicate_bars(prefilter_backfill_rows(archive, as_of, days))
    return rank_within(candidates, SERIES, [F.desc("ts")], "bars_back").where(
        F.col("bars_back") < bars_in_days(days)
    )


def prefilter_backfill_rows(
    archive: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Drop rows before the latest start day that leaves each series enough bars, so they are never shuffled.

    Bars are counted in 64-bit bitmaps with one bit per period, giving a distinct count without deduplicating first.
    """
    eligible_rows = archive.where(F.col("ts") <= _backfill_end(as_of))
    period = floor_div(F.unix_seconds("ts"), F.col("size_s"))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(period, F.lit(64)).cast("int")
    )
    bitmap_start = F.timestamp_seconds(F.col("word") * 64 * F.col("size_s"))
    # Window partitions stay small: each series has only one row per calendar day.
    later_days = (
        Window.partitionBy(*SERIES)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_days = (
        eligible_rows.groupBy(*SERIES, floor_div(period, 64).alias("word"))
        .agg(F.bit_count(F.bit_or(bitmask)).alias("n_bars"))
        .groupBy(*SERIES, period_start(bitmap_start, DAY).alias("day"))
        .agg(F.sum("n_bars").alias("n_bars"))
        .withColumn("n_later", F.zeroifnull(F.sum("n_bars").over(later_days)))
        .where(F.col("n_later") < bars_in_days(days))
        .groupBy(*SERIES)
        .agg(F.min("day").alias("first_day"))
    )
    return (
        eligible_rows.join(lookup_table(start_days), list(SERIES))
        .where("ts >= first_day")
        .drop("first_day")
    )


def backfill_pages(
    bars: DataFrame, as_of: datetime, days: int, page_size: int = PAGE_BARS
) -> DataFrame:
    """Build the paginated history requests, newest first, that return the output of :func:`backfill_bars`."""
    pages = bars.groupBy(
        *SERIES, floor_div(F.col("bars_back"), page_size).cast("int").alias("page_no")
    ).agg(
        F.count("*").alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    # Window partitions stay small: `days` bounds the pages per series, regardless of archive size.
    newer_page_start = F.lag("first_ts").over(
        Window.partitionBy(*SERIES).orderBy("page_no")
    )
    remaining_bars = bars_in_days(days) - F.col("page_no").cast("bigint") * page_size
    return pages.select(
        *SERIES,
        "page_no",
        F.least(F.lit(page_size), remaining_bars).cast("int").alias("requested"),
        F.coalesce(
            F.unix_seconds(newer_page_start) - 1, F.unix_seconds(_backfill_end(as_of))
        ).alias("request_end_s"),
        "n_bars",
        "first_ts",
        "last_ts",
    )


def compute_coverage(candles: DataFrame, end: datetime, days: int) -> DataFrame:
    """Compute each raw series' time range and the fraction of expected bars present in the ``days`` before ``end``."""
    is_recent = (F.col("ts") >= F.lit(end - timedelta(days=days))) & (
        F.col("ts") < F.lit(end)
    )
    return (
        candles.groupBy(*BAR_KEY)
        .count()
        .groupBy(*SERIES)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_bars"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(is_recent).alias("n_recent"),
        )
        .withColumn("expected_bars", bars_in_days(days))
        .withColumn("coverage", F.try_divide("n_recent", "expected_bars"))
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Find the gaps between consecutive bars and count the missing bars in each."""
    bar_keys = candles.where(F.col("size_s") > 0).select(*BAR_KEY).distinct()
    blocks = OverlappingBlocks(sort_rows(bar_keys, SERIES, ["ts"]), after=1)
    bar_micros = F.col("size_s").cast("bigint") * MICROS_PER_SECOND
    missing_micros = F.unix_micros("gap_end") - F.unix_micros("ts") - bar_micros
    return (
        blocks.compute([{"gap_end": F.lead("ts").over(blocks.window)}])
        .where(missing_micros > 0)
        .select(
            *SERIES,
            add_seconds("ts", F.col("size_s")).alias("gap_start"),
            "gap_end",
            floor_div(missing_micros + bar_micros - 1, bar_micros).alias("n_missing"),
        )
    )


def flag_session_gaps(gaps: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``in_session`` to the output of :func:`find_gaps`, flagging gaps that overlap a session of their symbol.

    A gap overlaps a listed session if, among the sessions that open before the gap ends, the latest close
    is after the gap starts. Computing this as a running maximum avoids a range join of gaps and sessions.
    """
    sessions = (
        listings.select(F.col("name").alias("symbol"), F.inline("schedule"))
        .where(F.col("symbol").isNotNull() & (F.col("open") < F.col("close")))
        .groupBy("symbol", F.col("open").alias("at"))
        .agg(F.max("close").alias("close"))
    )
    timeline = gaps.withColumn("at", last_second_before("gap_end")).unionByName(
        sessions, allowMissingColumns=True
    )
    in_session = F.coalesce(F.col("close") > F.unix_seconds("gap_start"), F.lit(False))
    return (
        sort_rows(timeline, ["symbol"], ["at", F.asc_nulls_first("gap_end")])
        .running(F.max, close=F.col("close"))
        .where(F.col("gap_end").isNotNull())
        .select(*gaps.columns, in_session.alias("in_session"))
    )

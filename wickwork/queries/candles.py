"""Queries that load, validate and build candles."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wickwork.functions.times import DAY, HOUR
from wickwork.operators import bars, candles, history
from wickwork.plans import extract
from wickwork.plans.markets import import_frames
from wickwork.queries.inputs import create_workspace, load_stored_bars
from wickwork.session import new_work_folder
from wickwork.sources.candle_csv import export_csv, read_exported_csv
from wickwork.sources.tables import read_table, read_tables

HISTORY_END = datetime(2025, 6, 30, 12, tzinfo=UTC)
BACKFILL_CLOCK = datetime(2025, 6, 30, 23, 59, 30, tzinfo=UTC)
COVERAGE_END = datetime(2025, 7, 1, tzinfo=UTC)


def candle_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the closed bars from all fetches into the candle store and return its contents."""
    workspace = create_workspace(spark)
    extract.import_candles(workspace, read_table(spark, folder, "candles"))
    extract.extract(workspace, read_table(spark, folder, "wire_candles"))
    return workspace.candles.read().drop("seq")


def candle_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw candle files into typed rows numbered in timestamp order, logging rejected files."""
    return extract.read_files(
        create_workspace(spark), read_table(spark, folder, "candle_csv_lines")
    ).rows


def candle_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored bars to CSV and read them back."""
    export_path = new_work_folder(spark, "export")
    export_csv(load_stored_bars(spark, folder), export_path)
    return read_exported_csv(spark, export_path)


def candle_history_scan(
    spark: SparkSession, folder: str, end: datetime = HISTORY_END
) -> DataFrame:
    """Return the latest 1000 bars up to ``end`` for each series in the catalog."""
    return history.get_recent_bars(
        *read_tables(spark, folder, "candles", "assets"), end
    )


def candle_history_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bars matching each history request in the recorded frames."""
    frames, stored_bars, assets = read_tables(
        spark, folder, "feed_frames", "candles", "assets"
    )
    requests = history.parse_history_requests(
        import_frames(create_workspace(spark), frames).messages, assets
    )
    requested_bars = history.get_requested_bars(requests, stored_bars)
    return requested_bars.select(
        "seq",
        "feed_id",
        "request_id",
        *candles.SERIES,
        "bars_back",
        "ts",
        *candles.OHLCV,
    )


def candle_backfill(
    spark: SparkSession, folder: str, clock: datetime = BACKFILL_CLOCK, days: int = 30
) -> DataFrame:
    """Backfill ``days`` days' worth of bars per series into a new store and return the loaded pages."""
    return extract.backfill(
        create_workspace(spark), read_table(spark, folder, "candles"), clock, days
    ).pages


def candle_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count fetched rows per series by how an extraction would classify them."""
    return candles.audit_fetched_rows(
        read_table(spark, folder, "wire_candles"), load_stored_bars(spark, folder)
    )


def series_coverage(
    spark: SparkSession, folder: str, end: datetime = COVERAGE_END, days: int = 120
) -> DataFrame:
    """Compute the coverage of each stored series over the ``days`` days before ``end``."""
    return history.compute_coverage(read_table(spark, folder, "candles"), end, days)


def edge_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five and last five bars of each series."""
    return history.get_head_tail_bars(read_table(spark, folder, "candles"))


def session_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in stored series, flagging those that fall in trading hours and so need a backfill."""
    stored_bars, listings = read_tables(spark, folder, "candles", "market_listings")
    return history.flag_session_gaps(history.find_gaps(stored_bars), listings)


def candle_colour(spark: SparkSession, folder: str) -> DataFrame:
    """Parse candles sent as positional arrays into named columns and add their colour."""
    return candles.parse_positional_candles(read_table(spark, folder, "feed_messages"))


def ohlcv_bars(spark: SparkSession, folder: str, size_s: int = 300) -> DataFrame:
    """Five-minute bars from ticks."""
    return bars.tick_bars(read_table(spark, folder, "ticks"), size_s)


def ohlcv_multi_size(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ticks into bars of all 19 sizes, from one second to 30 days."""
    return bars.multi_size_bars(read_table(spark, folder, "ticks"))


def candle_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up stored bars into hourly and daily bars."""
    return bars.roll_up(load_stored_bars(spark, folder), [HOUR, DAY])

"""Queries that run a streaming job over all available input and return its final output table."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.sequences import fit_scaler
from wickwork.operators.tensors import SequenceModel
from wickwork.plans.extract import import_candles
from wickwork.queries.inputs import create_workspace, load_training_windows
from wickwork.queries.sequences import recency_model
from wickwork.session import new_work_folder
from wickwork.sources.tables import read_table, stream_table
from wickwork.streaming import buffers, candles, demux, feeds, forecasts, orders

log = logging.getLogger(__name__)


def _create_job_folder(spark: SparkSession) -> str:
    return new_work_folder(spark, "stream")


def _read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, "feed_messages")


def _get_feed_job_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, str]:
    """Return the common feed job inputs: the message stream, the asset catalog and a new job folder."""
    return (
        _read_feed_stream(spark, folder),
        read_table(spark, folder, "assets"),
        _create_job_folder(spark),
    )


def log_deal_count(deals: DataFrame) -> None:
    """Log the number of new deals in a micro-batch."""
    log.info("%d new deals.", deals.count())


def feed_demux_job(spark: SparkSession, folder: str) -> DataFrame:
    """Demultiplex the feed into typed tables and return stored and quarantined counts per message name."""
    return demux.demultiplex(
        _read_feed_stream(spark, folder), _create_job_folder(spark)
    ).catch_up()


def stream_candle_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the stream of fetched candles into the candle store and return the newly inserted bars."""
    workspace = create_workspace(spark)
    import_candles(workspace, read_table(spark, folder, "candles"))
    job = candles.ingest_candles(
        stream_table(spark, folder, "wire_candles"),
        workspace.candles,
        _create_job_folder(spark),
    )
    return job.catch_up().where(F.col("origin") == "fetched").drop("origin")


def stream_latest_candle(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest live candle for each asset."""
    return candles.latest_candles(*_get_feed_job_inputs(spark, folder)).catch_up()


def stream_candle_buffer(
    spark: SparkSession, folder: str, capacity: int = 10
) -> DataFrame:
    """Return the buffered live bars, up to ``capacity`` per series."""
    return (
        buffers.candle_buffers(*_get_feed_job_inputs(spark, folder), capacity)
        .catch_up()
        .drop("origin")
    )


def stream_warm_start(
    spark: SparkSession, folder: str, capacity: int = 288
) -> DataFrame:
    """Return the stored and live bars in buffers seeded from historical candles."""
    history = read_table(spark, folder, "candles")
    return (
        buffers.candle_buffers(*_get_feed_job_inputs(spark, folder), capacity, history)
        .catch_up()
        .drop("seq")
    )


def stream_multi_size_unpack(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each multi-size candle message into one live bar per size."""
    return candles.unpack_all_sizes(*_get_feed_job_inputs(spark, folder)).catch_up()


def stream_ohlcv(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ticks into live one-minute OHLCV bars, dropping ticks that arrive over ten minutes late."""
    return candles.live_bars(
        stream_table(spark, folder, "ticks"), _create_job_folder(spark)
    ).catch_up()


def stream_closed_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one-minute bars finalized by a tick for the same symbol arriving over ten minutes after bar close."""
    return candles.closed_bars(
        stream_table(spark, folder, "ticks"), _create_job_folder(spark)
    ).catch_up()


def stream_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages and RSI at the close of each live bar."""
    return candles.live_indicators(
        _read_feed_stream(spark, folder), _create_job_folder(spark)
    ).catch_up()


def stream_live_forecast(
    spark: SparkSession, folder: str, model: SequenceModel = recency_model
) -> DataFrame:
    """Return the model's forecast at the close of each live bar, with the actual close two bars later."""
    messages, assets, job_folder = _get_feed_job_inputs(spark, folder)
    history = read_table(spark, folder, "candles")
    scaler = fit_scaler(load_training_windows(spark, folder).windows)
    return forecasts.live_forecasts(
        messages, assets, history, job_folder, model, scaler
    ).catch_up()


def stream_latest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest trader sentiment per asset, balance per account and top assets per instrument type."""
    return feeds.latest_values(
        _read_feed_stream(spark, folder), _create_job_folder(spark)
    ).catch_up()


def stream_quote_book(spark: SparkSession, folder: str) -> DataFrame:
    """Return the contracts in the current quote book for each asset and period."""
    return feeds.quote_books(
        stream_table(spark, folder, "option_quotes"), _create_job_folder(spark)
    ).catch_up()


def commission_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return commission changes timestamped with their connection's last known server time."""
    return feeds.commission_history(*_get_feed_job_inputs(spark, folder)).catch_up()


def stream_live_deals(
    spark: SparkSession,
    folder: str,
    consumer: Callable[[DataFrame], None] = log_deal_count,
) -> DataFrame:
    """Return the deals from all three live feeds, passing each micro-batch to ``consumer``."""
    return feeds.deal_feed(*_get_feed_job_inputs(spark, folder), consumer).catch_up()


def stream_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest opened, closed and position events for each order."""
    position_events = stream_table(spark, folder, "position_events")
    return orders.order_states(
        _read_feed_stream(spark, folder), position_events, _create_job_folder(spark)
    ).catch_up()


def stream_order_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders that were rejected or timed out after five seconds without a reply."""
    requests = stream_table(spark, folder, "order_requests")
    return orders.order_failures(
        requests, _read_feed_stream(spark, folder), _create_job_folder(spark)
    ).catch_up()

"""Input table schemas and readers. Each table is a file or directory at ``<folder>/<name>.parquet``.

``seq`` is the arrival order within a table. Rows with the same ``seq`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources import files

SCHEMAS = {
    "assets": "symbol STRING, active_id BIGINT, pos BIGINT",
    "ticks": "seq BIGINT, symbol STRING, ts TIMESTAMP, recv_ts TIMESTAMP, price DOUBLE, qty DOUBLE",
    "candles": """
        seq BIGINT, symbol STRING, size_s INT, ts TIMESTAMP,
        open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE""",
    "wire_candles": """
        seq BIGINT, symbol STRING, size_s INT, fetched_at TIMESTAMP, from_s BIGINT,
        open DOUBLE, max DOUBLE, min DOUBLE, close DOUBLE, volume DOUBLE""",
    "candle_csv_lines": "file_name STRING, line_no BIGINT, line STRING",
    "market_listings": """
        seq BIGINT, recv_ts TIMESTAMP, kind STRING, active_id BIGINT, name STRING,
        enabled BOOLEAN, is_suspended BOOLEAN, commission DOUBLE,
        schedule ARRAY<STRUCT<open: BIGINT, close: BIGINT>>, max_leverage INT, default_leverages ARRAY<INT>""",
    "option_quotes": """
        seq BIGINT, feed_id BIGINT, recv_ts TIMESTAMP, active_id BIGINT, period_s INT, expiry_ms BIGINT,
        quotes ARRAY<STRUCT<symbols: ARRAY<STRING>, ask: DOUBLE, bid: DOUBLE>>""",
    "order_requests": """
        seq BIGINT, feed_id BIGINT, request_id STRING, ts TIMESTAMP, user_balance_id BIGINT, active_id BIGINT,
        product STRING, direction STRING, stake DOUBLE, duration INT,
        leverage INT, limit_price DOUBLE, stop_loss DOUBLE""",
    "position_events": """
        seq BIGINT, feed_id BIGINT, recv_ts TIMESTAMP, microservice_name STRING, source STRING,
        external_id BIGINT, order_ids ARRAY<BIGINT>, user_id BIGINT, user_balance_id BIGINT, active_id BIGINT,
        instrument_type STRING, instrument_id STRING, status STRING, close_reason STRING,
        open_ts TIMESTAMP, close_ts TIMESTAMP, invest DOUBLE, close_profit DOUBLE, pnl_realized DOUBLE,
        raw_event STRUCT<
            buy_amount: DOUBLE, sell_amount: DOUBLE, count: DOUBLE, currency_rate: DOUBLE,
            strike: BIGINT, lower_strike: BIGINT, upper_strike: BIGINT, lower_id: STRING, upper_id: STRING>""",
    "user_profiles": """
        user_id BIGINT, user_name STRING, country STRING,
        balances ARRAY<STRUCT<id: BIGINT, type: INT, amount: DOUBLE, currency: STRING>>""",
    "model_reports": """
        seq BIGINT, run_ts TIMESTAMP, symbol STRING, size_s INT, model_version STRING, data_version STRING,
        params STRING, loss DOUBLE, mae DOUBLE, rmse DOUBLE, r2 DOUBLE,
        mae_perc DOUBLE, rmse_perc DOUBLE, metric_scale STRING""",
    "feed_messages": """
        seq BIGINT, feed_id BIGINT, recv_ts TIMESTAMP, name STRING, request_id STRING,
        microservice_name STRING, status INT, msg STRING""",
    "feed_frames": "seq BIGINT, feed_id BIGINT, recv_ts TIMESTAMP, frame STRING",
    "leaderboard_requests": """
        seq BIGINT, ts TIMESTAMP, user_id BIGINT, near_count INT, near_country_count INT,
        country STRING, from_position BIGINT, to_position BIGINT""",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _resolve_table_path(spark, folder, name)
    )


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = _resolve_table_path(spark, folder, name)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(
            f"The input table {name!r} is missing: there is nothing at {path}."
        )
    return path

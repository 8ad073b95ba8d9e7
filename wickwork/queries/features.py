"""Queries for technical indicators and the feature table's snapshots, exports and incremental refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.functions.times import MINUTE
from wickwork.operators import indicators
from wickwork.operators.bars import tick_bars
from wickwork.operators.candles import BAR_KEY, OHLCV, SERIES, get_closed_bars
from wickwork.operators.joins import union_all
from wickwork.plans import transform
from wickwork.queries.inputs import create_workspace, load_stored_bars
from wickwork.sources.tables import read_table

SNAPSHOT_VERSIONS = ("20250629_000000", "20250701_000000", "20250630_120000")
EXPORT_VERSION = "20250701_000000"


def _compute_stored_indicators(
    spark: SparkSession, folder: str, *wanted: indicators.Indicator
) -> DataFrame:
    return indicators.add_indicators(load_stored_bars(spark, folder), *wanted).drop(
        *OHLCV
    )


def moving_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute simple moving averages for each bar: six window sizes for close and two for volume."""
    return _compute_stored_indicators(
        spark, folder, indicators.simple_averages(), indicators.volume_averages()
    )


def exponential_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponential moving averages of the close over six spans for each bar."""
    return _compute_stored_indicators(spark, folder, indicators.exponential_averages())


def support_resistance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 20-bar support and resistance levels and their distance from each bar's close."""
    return _compute_stored_indicators(spark, folder, indicators.support_resistance())


def relative_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the price change and 14-bar relative strength index (RSI) for each bar."""
    return _compute_stored_indicators(spark, folder, indicators.relative_strength())


def return_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the return and 10-bar rolling volatility for each bar."""
    return _compute_stored_indicators(spark, folder, indicators.return_volatility())


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored bars with 28 technical indicator, calendar and label columns added."""
    return indicators.build_feature_table(load_stored_bars(spark, folder))


def feature_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transform job on the raw candle files and return the resulting feature snapshot."""
    workspace = create_workspace(spark)
    version = transform.transform_files(
        workspace, read_table(spark, folder, "candle_csv_lines")
    )
    return workspace.snapshots.read(version)


def feature_csv_export(
    spark: SparkSession, folder: str, version: str = EXPORT_VERSION
) -> DataFrame:
    """Write one CSV feature export per raw candle file and read the exports back."""
    exports = create_workspace(spark).exports
    return exports.read(exports.write(feature_transform_job(spark, folder), version))


def feature_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Seed a feature table, incrementally refresh it with the fetched bars and return the upserted rows."""
    table = transform.get_incremental_feature_table(create_workspace(spark))
    table.upsert(feature_table(spark, folder))
    return transform.refresh_features(
        table, get_closed_bars(read_table(spark, folder, "wire_candles"))
    )


def latest_snapshot_scan(
    spark: SparkSession, folder: str, versions: Sequence[str] = SNAPSHOT_VERSIONS
) -> DataFrame:
    """Write point-in-time snapshots, then summarise labelled rows in the latest one and in ``versions[-1]``."""
    workspace = create_workspace(spark)
    transform.write_snapshots_as_of(
        workspace, load_stored_bars(spark, folder), versions
    )

    def summarise_snapshot(request_name: str, wanted: str | None) -> DataFrame:
        version, _ = workspace.snapshots.locate(wanted)
        return (
            workspace.snapshots.read_labelled(version)
            .groupBy(
                F.lit(request_name).alias("request"),
                F.lit(version).alias("version"),
                *SERIES,
            )
            .agg(
                F.count("*").alias("n_rows"),
                F.max("ts").alias("last_ts"),
                F.max_by(indicators.LABEL, "ts").alias("last_label"),
            )
        )

    return union_all(
        [summarise_snapshot("newest", None), summarise_snapshot("named", versions[-1])]
    )


def tick_indicator_board(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ticks into one-minute bars and add SMA, RSI, support, resistance and next close."""
    indicators_df = indicators.add_indicators(
        tick_bars(read_table(spark, folder, "ticks"), MINUTE).select(
            "symbol", "ts", "high", "low", "close"
        ),
        indicators.simple_averages([20]),
        indicators.relative_strength(),
        indicators.support_resistance(),
        indicators.next_close(),
        keys=["symbol"],
    )
    return indicators_df.select(
        "symbol",
        "ts",
        "close",
        "sma_20",
        "rsi_14",
        "support",
        "resistance",
        "next_close",
    )


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of returns, volatility, RSI and volume for each series."""
    features_df = indicators.add_indicators(
        load_stored_bars(spark, folder).select(*BAR_KEY, "close", "volume"),
        indicators.return_volatility(),
        indicators.relative_strength(),
    )
    return indicators.feature_quantiles(
        features_df, ["ret", "volatility", "rsi_14", "volume"]
    )

"""Helpers for building small test inputs and collecting results as plain Python values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from wickwork.sources.tables import SCHEMAS

Rows = list[dict[str, Any]]

NOON = datetime(2025, 6, 2, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``, which falls on a Monday."""
    return NOON + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table. ``schema`` is an input table name or a DDL string. Missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows, defaulting ``seq`` to the row's index."""
    return spark.createDataFrame(
        make_arrow_table(
            schema, [{"seq": index, **row} for index, row in enumerate(rows)]
        )
    )


def make_candles(
    closes: Sequence[float | None], symbol: str = "ABC", first: int = 0
) -> Rows:
    """Build one-minute candles from close prices, starting ``first`` minutes after ``NOON``."""
    return [
        {
            "symbol": symbol,
            "size_s": 60,
            "ts": at(60 * minute),
            "open": (close or 0) - minute % 3 / 4,
            "high": (close or 0) + 1 + minute % 2,
            "low": (close or 0) - 1,
            "close": close,
            "volume": float(minute * 7 % 11),
        }
        for minute, close in enumerate(closes, start=first)
    ]


def as_fetched_candles(candles: Rows) -> Rows:
    """Convert candles to the history response format, with ``fetched_at`` long after they closed."""
    return [
        {
            **row,
            "from_s": int(row["ts"].timestamp()),
            "max": row["high"],
            "min": row["low"],
            "fetched_at": at(10**7),
        }
        for row in candles
    ]


def random_walk(count: int, seed: int = 0) -> list[float]:
    """Generate random-walk prices starting near 100, rounded to two decimals."""
    return (
        (100 + np.random.default_rng(seed).normal(size=count).cumsum())
        .round(2)
        .tolist()
    )


def noisy_sine_wave(count: int, period: float = 25, seed: int = 0) -> list[float]:
    """Generate noisy sine-wave prices, so the price level is predictable from a window's shape."""
    noise = np.random.default_rng(seed).normal(scale=0.1, size=count)
    return (100 + 10 * np.sin(2 * np.pi * np.arange(count) / period) + noise).tolist()


def collect_dicts(df: DataFrame, *sort_cols: str) -> Rows:
    """Collect rows as dictionaries, sorted by ``sort_cols``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_cols]
    )


def values(df: DataFrame, column: str, *sort_cols: str) -> list[Any]:
    """Collect one column as a list, sorted by ``sort_cols`` (by default, the column itself)."""
    return [row[column] for row in collect_dicts(df, *(sort_cols or [column]))]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(tuple(row.values()) for row in collect_dicts(df.select(*columns)))

"""Jobs that ingest fetched and archived bars into the candle store."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null
from wickwork.operators.candles import (
    BAR_KEY,
    OHLCV,
    SERIES,
    deduplicate_bars,
    normalize_fetched,
)
from wickwork.operators.history import backfill_bars, backfill_pages, bars_in_days
from wickwork.operators.ordering import first_per_key
from wickwork.plans.workspace import Workspace
from wickwork.session import materialize, observe_metrics
from wickwork.sources.candle_csv import (
    CsvScan,
    is_export,
    read_csv_lines,
    read_exported_csv,
    scan_csv_lines,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractionResult:
    """Dropped row counts by reason, and the size and latest timestamp of each stored series."""

    n_unfinished: int
    n_no_time: int
    series: DataFrame


@dataclass(frozen=True)
class BackfillResult:
    """The paginated history requests equivalent to a backfill, and the series with insufficient archived history."""

    pages: DataFrame
    short_series: DataFrame


def read_files(workspace: Workspace, lines: DataFrame) -> CsvScan:
    """Scan raw CSV lines, recording each rejected file and its rejection reason in the workspace logs."""
    scan = scan_csv_lines(lines)
    rejected, get_metrics = observe_metrics(scan.rejected, F.count("*"))
    workspace.publish("logs/rejected_files", rejected)
    [n_rejected] = get_metrics()
    if n_rejected:
        log.warning(
            "Rejected %d files; %s/logs/rejected_files has the reasons.",
            n_rejected,
            workspace.root,
        )
    return scan


def import_candles(workspace: Workspace, candles: DataFrame) -> None:
    """Deduplicate existing candle rows and import them into the store."""
    workspace.candles.add(deduplicate_bars(candles), origin="stored")


def import_files(workspace: Workspace, lines: DataFrame) -> None:
    """Import raw CSV rows that have a timestamp, keeping the first row per bar by file name and line number."""
    rows = read_files(workspace, lines).in_order.rows.dropna(subset=["ts"])
    bars = first_per_key(rows, BAR_KEY, F.struct("file_name", "line_no"))
    workspace.candles.add(bars.withColumnRenamed("line_no", "seq"), origin="file")


def import_folder(workspace: Workspace, folder: str) -> None:
    """Import a folder of CSV files into the store, either raw files or another store's export."""
    if is_export(workspace.spark, folder):
        workspace.candles.add(read_exported_csv(workspace.spark, folder), origin="file")
    else:
        import_files(workspace, read_csv_lines(workspace.spark, folder))


def extract(workspace: Workspace, fetched: DataFrame) -> ExtractionResult:
    """Insert the closed bars from a fetch into the store, leaving existing bars unchanged."""
    # Null the keys of dropped rows so they reduce to one count per task in the same aggregation, saving a second scan.
    is_closed = F.col("state") == "closed"
    rows = normalize_fetched(fetched).withColumns(
        {name: F.when(is_closed, F.col(name)) for name in BAR_KEY}
    )
    first_values = (F.min_by(finite_or_null(name), "seq").alias(name) for name in OHLCV)
    bars = rows.groupBy(*BAR_KEY, "state").agg(
        *first_values, F.min("seq").alias("seq"), F.count("*").alias("n_rows")
    )
    drop_counts = (
        F.zeroifnull(F.sum(F.when(F.col("state") == s, F.col("n_rows"))))
        for s in ("unfinished", "no_time")
    )
    n_unfinished, n_no_time = workspace.candles.insert_where(
        bars.withColumn("origin", F.lit("fetched")), is_closed, *drop_counts
    )
    series_summary = workspace.candles.summarize()
    log.info(
        "Dropped %d unfinished bars and %d without a time.", n_unfinished, n_no_time
    )
    log.info(
        "The newest stored time of each series is in %s.",
        workspace.candles.summaries.root,
    )
    return ExtractionResult(n_unfinished, n_no_time, series_summary)


def backfill(
    workspace: Workspace, archive: DataFrame, as_of: datetime, days: int
) -> BackfillResult:
    """Backfill each series from archived candles with ``days`` days' worth of bars before ``as_of``."""
    bars = materialize(backfill_bars(archive, as_of, days))
    workspace.candles.add(bars, origin="archive")
    pages = workspace.publish("logs/backfill_pages", backfill_pages(bars, as_of, days))
    short_series = workspace.publish(
        "logs/short_series",
        archive.select(*SERIES)
        .distinct()
        .unionByName(pages.select(*SERIES, "n_bars"), allowMissingColumns=True)
        .groupBy(*SERIES)
        .agg(F.zeroifnull(F.sum("n_bars")).alias("n_loaded"))
        .withColumn("n_wanted", bars_in_days(days))
        .where(F.col("n_loaded") < F.col("n_wanted")),
    )
    log.info(
        "The archive ended early for %d series; see %s/logs/short_series.",
        short_series.count(),
        workspace.root,
    )
    return BackfillResult(pages, short_series)

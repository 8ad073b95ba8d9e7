"""Jobs that compute features from candles, as full snapshots or incremental table updates."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.times import add_seconds
from wickwork.operators.candles import BAR_KEY, OHLCV, SERIES
from wickwork.operators.indicators import (
    DERIVED,
    FEATURE_INDICATORS,
    LABEL,
    PRICE_SPANS,
    Indicator,
    add_indicators,
    add_indicators_to_sorted,
    build_feature_table,
)
from wickwork.operators.joins import lookup_table, union_all, value_range
from wickwork.operators.ordering import top_n
from wickwork.plans.extract import read_files
from wickwork.plans.workspace import Workspace
from wickwork.session import materialize, materialize_with_metrics, observe_metrics
from wickwork.sources.keyed_tables import UpsertTable
from wickwork.sources.versions import parse_version_time

log = logging.getLogger(__name__)

_CALENDAR = ("hour", "minute", "weekday")
_NEXT_TS = Indicator(lambda window: [{"next_ts": F.lead("ts").over(window)}], after=1)


def transform_files(workspace: Workspace, lines: DataFrame) -> str:
    """Write a feature snapshot from raw CSV lines, treating each file as a series, and return its version."""
    scan = read_files(workspace, lines)
    features = scan.with_row_numbers(
        add_indicators_to_sorted(scan.in_order, *FEATURE_INDICATORS)
    )
    snapshot = features.select("file_name", "row_no", *BAR_KEY, *OHLCV, *DERIVED)
    snapshot, get_metrics = observe_metrics(
        snapshot, F.count("*"), F.count_if(F.col("row_no") == 0)
    )
    version = workspace.snapshots.write(snapshot)
    n_rows, n_files = get_metrics()
    log.info(
        "Read %d rows of %d files and wrote them as snapshot %s.",
        n_rows,
        n_files,
        version,
    )
    return version


def transform_store(workspace: Workspace) -> str:
    """Return the version of the candle store's feature snapshot, writing a new one if it is missing or stale."""
    store_version = workspace.candles.head()
    if store_version is None:
        raise FileNotFoundError(
            f"There is no candle store in {workspace.root}; run the extraction first."
        )
    version = workspace.snapshots.newest_if(candles=store_version)
    if version is None:
        bars = workspace.candles.read().select(*BAR_KEY, *OHLCV)
        version = workspace.snapshots.write(
            build_feature_table(bars), candles=store_version
        )
    log.info(
        "Snapshot %s has the features of the candle store at version %s.",
        version,
        store_version,
    )
    return version


def write_snapshots_as_of(
    workspace: Workspace, bars: DataFrame, versions: Sequence[str]
) -> None:
    """Write a point-in-time feature snapshot per version, covering the bars closed by that version's timestamp.

    Only the label looks ahead, so the features are computed once and each snapshot nulls out the
    labels that were not yet known.
    """
    features = materialize(add_indicators(bars, *FEATURE_INDICATORS, _NEXT_TS))
    for version in versions:
        cutoff_ts = add_seconds(
            F.lit(parse_version_time(version)), -F.col("size_s").cast("bigint")
        )
        label = F.when(F.col("next_ts") <= cutoff_ts, F.col(LABEL))
        snapshot = features.where(F.col("ts") <= cutoff_ts).withColumn(LABEL, label)
        workspace.snapshots.write(snapshot.select(*bars.columns, *DERIVED), version)


def get_incremental_feature_table(workspace: Workspace) -> UpsertTable:
    """Return the feature table maintained by :func:`refresh_features`."""
    value_columns_ddl = ", ".join(
        f"{name} {'INT' if name in _CALENDAR else 'DOUBLE'}"
        for name in (*OHLCV, *DERIVED)
    )
    schema = f"symbol STRING, size_s INT, ts TIMESTAMP, {value_columns_ddl}"
    return UpsertTable(workspace.spark, f"{workspace.root}/features", schema, BAR_KEY)


def refresh_features(table: UpsertTable, bars: DataFrame) -> DataFrame:
    """Add new bars to the feature table and return the upserted rows as stored, with an ``is_new`` flag.

    Each series is rewritten from the bar before its earliest new bar, since that bar's label changes.
    Recomputation looks back just far enough to fill the longest window frame, and the EMAs are seeded
    from their stored values there. This is idempotent: rerunning with the same bars rewrites nothing.
    """
    bars = materialize(bars.select(*BAR_KEY, *OHLCV))
    if table.head() is None:
        table.upsert(build_feature_table(bars))
        return _read_written_rows(table, bars.withColumn("is_new", F.lit(True)))

    existing = table.read().where(F.col("ts").between(*value_range(bars, "ts")))
    unmatched = bars.join(existing, list(BAR_KEY), "left_anti")
    new_bars, [n_new] = materialize_with_metrics(
        unmatched.withColumn("is_new", F.lit(True)), F.count("*")
    )
    if not n_new:
        return _read_written_rows(table, new_bars)

    bounds = _get_refresh_bounds(table, new_bars)
    ts = F.col("ts")
    first_new_ts = F.col("first_new")
    min_ts, _ = value_range(bounds, "read_from")
    stored = table.read(
        lambda df: df.where(ts >= min_ts)
        .join(bounds, list(SERIES))
        .where("ts >= read_from")
    )
    ema_cols = [f"ema_{span}" for span in PRICE_SPANS]
    # Materialize because the sort reads its input at least twice, and each read would scan the whole table.
    rows_to_recompute = materialize(
        union_all(
            [
                stored.select(*bars.columns, *ema_cols, F.lit(False).alias("is_new")),
                new_bars,
            ]
        )
        .join(bounds, list(SERIES))
        .withColumns(
            {name: F.when(ts < first_new_ts, F.col(name)) for name in ema_cols}
        )
    )
    recomputed = add_indicators(rows_to_recompute, *FEATURE_INDICATORS, _NEXT_TS)
    updates = materialize(recomputed.where(F.coalesce("next_ts", "ts") >= first_new_ts))
    table.upsert(updates)
    return _read_written_rows(table, updates)


def _read_written_rows(table: UpsertTable, written_rows: DataFrame) -> DataFrame:
    """Read back the rows just written. The latest version contains them all, even if it compacted older versions."""
    start_times = lookup_table(
        written_rows.groupBy(*SERIES).agg(F.min("ts").alias("since"))
    )
    is_latest_version = F.col("version").cast("bigint") == table.head()
    stored = table.read(
        lambda df: df.where(is_latest_version)
        .join(start_times, list(SERIES))
        .where("ts >= since")
    )
    return written_rows.select(*BAR_KEY, "is_new").join(stored, list(BAR_KEY))


def _get_refresh_bounds(table: UpsertTable, new_bars: DataFrame) -> DataFrame:
    """Return the first new timestamp (``first_new``) and lookback start (``read_from``) per series with new bars.

    The lookback starts at a bar with a non-null close, where the EMAs can be seeded. Null closes rank
    last, oldest first, so a series with too few non-null closes is read from the beginning.
    """
    n_lookback = 1 + max(indicator.before for indicator in FEATURE_INDICATORS)
    order_by = [F.when(F.col("close").isNotNull(), F.col("ts")).desc_nulls_last(), "ts"]
    first_new_times = lookup_table(
        new_bars.groupBy(*SERIES).agg(F.min("ts").alias("first_new"))
    )

    def get_lookback_per_version(df: DataFrame) -> DataFrame:
        preceding_rows = df.join(first_new_times, list(SERIES)).where("ts < first_new")
        return top_n(
            preceding_rows, [*SERIES, "version"], order_by, n_lookback, "place"
        )

    lookback_rows = top_n(
        table.read(get_lookback_per_version), SERIES, order_by, n_lookback, "place"
    )
    return lookup_table(
        union_all([first_new_times, lookback_rows.select(*BAR_KEY)])
        .groupBy(*SERIES)
        .agg(
            F.min("first_new").alias("first_new"),
            F.min(F.coalesce("ts", "first_new")).alias("read_from"),
        )
    )

"""Jobs that maintain market tables: the asset catalog, the price alert log and the recorded messages."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.alerts import find_alert_hits, minute_ranges, price_alerts
from wickwork.operators.catalog import CATALOG_SCHEMA, catalog_updates, seed_catalog
from wickwork.plans.workspace import Workspace
from wickwork.session import materialize, materialize_with_metrics
from wickwork.sources.frames import parse_frames
from wickwork.sources.keyed_tables import InsertOnlyTable, UpsertTable
from wickwork.sources.tables import SCHEMAS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FrameImportResult:
    """All stored ``messages`` and ``quarantined`` frames, plus the count of each in this import."""

    messages: DataFrame
    quarantined: DataFrame
    n_stored: int
    n_quarantined: int


def import_frames(workspace: Workspace, frames: DataFrame) -> FrameImportResult:
    """Deduplicate and parse raw frames into a table with the ``feed_messages`` schema, quarantining malformed ones."""
    messages, quarantine = (
        InsertOnlyTable(
            workspace.spark, f"{workspace.root}/{folder}", SCHEMAS[table_name], ["seq"]
        )
        for folder, table_name in (
            ("messages", "feed_messages"),
            ("logs/unreadable_frames", "feed_frames"),
        )
    )
    is_malformed = F.col("message").isNull()
    parsed = parse_frames(frames.distinct()).withColumn(
        "frame", F.when(is_malformed, F.col("frame"))
    )
    parsed, counts = materialize_with_metrics(
        parsed, F.count("message"), F.count_if(is_malformed)
    )
    messages.insert(
        parsed.where(~is_malformed).select("seq", "feed_id", "recv_ts", "message.*")
    )
    quarantine.insert(parsed.where(is_malformed))
    log.info("Stored %d frames and quarantined %d in %s.", *counts, quarantine.path)
    return FrameImportResult(messages.read(), quarantine.read(), *counts)


def refresh_catalog(
    workspace: Workspace, assets: DataFrame, listings: DataFrame
) -> DataFrame:
    """Upsert listings into the stored catalog and return it. The first run seeds it from ``assets``."""
    catalog = UpsertTable(
        workspace.spark, f"{workspace.root}/catalog", CATALOG_SCHEMA, ["symbol"]
    )
    if catalog.head() is None:
        catalog.upsert(seed_catalog(assets))
    catalog.upsert(catalog_updates(catalog.read(), listings))
    return catalog.read()


def log_alert_hits(
    workspace: Workspace, messages: DataFrame, ticks: DataFrame, assets: DataFrame
) -> DataFrame:
    """Update the alert log for the alerts in ``messages`` and return it. ``ticks`` must include all their ticks.

    A late-arriving tick can renumber an alert's hits, so a changed hit list is overwritten in full.
    """
    alerts = materialize(price_alerts(messages, assets))
    hits = find_alert_hits(alerts, minute_ranges(ticks))
    sorted_hits = F.sort_array(
        F.collect_list(F.struct(*hits.drop("alert_id").columns))
    ).alias("hits")
    hits_by_alert = alerts.select("alert_id").join(
        hits.groupBy("alert_id").agg(sorted_hits), "alert_id", "left"
    )
    alert_log = UpsertTable(
        workspace.spark,
        f"{workspace.root}/alert_log",
        hits_by_alert.schema,
        ["alert_id"],
    )
    joined = hits_by_alert.join(
        alert_log.read().withColumnRenamed("hits", "logged"), "alert_id", "left"
    )
    alert_log.upsert(joined.where(~F.col("hits").eqNullSafe(F.col("logged"))))
    return alert_log.read().select("alert_id", F.inline("hits"))

"""Live market state: current values, quote books, commissions and deals."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.catalog import symbol_lookup
from wickwork.operators.feeds import (
    COMMISSION_KEY,
    parse_clock_syncs,
    commission_changes,
    parse_live_deals,
)
from wickwork.operators.joins import union_all
from wickwork.operators.ordering import last_per_key
from wickwork.operators.quotes import BOOK_KEY, quoted_contracts
from wickwork.sources.keyed_tables import InsertOnlyTable, UpsertTable
from wickwork.sources.messages import parse_payloads
from wickwork.streaming.job import OrderedState, StreamJob, keep_latest_per_key

_COMMISSION_SCHEMA = "seq BIGINT, feed_id BIGINT, instrument_type STRING, symbol STRING, server_ms BIGINT, commission BIGINT"


def latest_values(messages: DataFrame, folder: str) -> StreamJob:
    """Keep the latest trader mood per asset, balance per account and top assets per instrument type."""

    def parse_topic(
        topic: str, message_name: str, item_path: str, value_expr: str
    ) -> DataFrame:
        columns = (
            f"'{topic}' AS topic",
            f"string(payload.{item_path}) AS item",
            "seq",
            value_expr,
        )
        return parse_payloads(messages, message_name).selectExpr(*columns)

    top_ids_expr = (
        "concat_ws(',', cast(payload.data.active_id AS array<string>)) AS top_ids"
    )
    updates = union_all(
        [
            parse_topic("mood", "traders-mood-changed", "asset_id", "payload.value"),
            parse_topic(
                "balance",
                "balance-changed",
                "current_balance.id",
                "payload.current_balance.amount AS value",
            ),
            parse_topic(
                "top_assets", "top-assets-updated", "instrument_type", top_ids_expr
            ),
        ]
    )
    return keep_latest_per_key(
        updates.dropna(subset=["item"]), ["topic", "item"], folder
    )


def quote_books(books: DataFrame, folder: str) -> StreamJob:
    """Keep the latest quote book per asset and period. Each book fully replaces the previous one."""
    job = keep_latest_per_key(
        books.select(*BOOK_KEY, "seq", "expiry_ms", "quotes"), BOOK_KEY, folder
    )
    columns = (*BOOK_KEY, "contract_id", "seq", "expiry_ms", "ask", "bid", "profit")
    return replace(job, read=lambda: quoted_contracts(job.read()).select(*columns))


def commission_history(
    messages: DataFrame, assets: DataFrame, folder: str
) -> StreamJob:
    """Record commission changes, timestamped with the last server time synced on their connection."""
    spark = messages.sparkSession
    symbols = symbol_lookup(assets)
    history = UpsertTable(
        spark, f"{folder}/history", _COMMISSION_SCHEMA, COMMISSION_KEY
    )
    relevant_messages = messages.where(
        F.col("name").isin("timeSync", "commission-changed")
    )
    state = OrderedState(
        relevant_messages,
        folder,
        "feed_id BIGINT, seq BIGINT, server_ms BIGINT",
        ["feed_id"],
    )

    def update_state(batch: DataFrame, current_state: DataFrame) -> DataFrame:
        clock_syncs = parse_clock_syncs(batch).unionByName(current_state.dropna())
        history.upsert(commission_changes(batch, clock_syncs, symbols))
        return last_per_key(clock_syncs, ["feed_id"])

    return state.job(update_state, history.read)


def deal_feed(
    messages: DataFrame,
    assets: DataFrame,
    folder: str,
    consumer: Callable[[DataFrame], None] | None = None,
) -> StreamJob:
    """Append deals from all three feeds to a table and pass each batch of new deals to ``consumer``.

    Each deal is written exactly once. The consumer runs before the write, so delivery is at least once:
    if the job stops in between, the consumer receives the batch again and can deduplicate on ``seq``.
    """
    deals = parse_live_deals(messages, symbol_lookup(assets))
    table = InsertOnlyTable(
        messages.sparkSession, f"{folder}/deals", deals.schema, ["seq"]
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        if (new_deals := table.lacking(batch.distinct())) is not None:
            if consumer:
                consumer(new_deals)
            table.append(new_deals)

    return StreamJob(deals, process_batch, table.read, folder)

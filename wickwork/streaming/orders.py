"""Streaming order tracking from two input streams, independent of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.operators.joins import merge_columns, union_all, value_range
from wickwork.operators.orders import (
    REPLY_TIMEOUT_S,
    parse_order_replies,
    with_outcomes,
)
from wickwork.session import materialize
from wickwork.sources.keyed_tables import InsertOnlyTable, UpsertTable
from wickwork.sources.messages import parse_payloads
from wickwork.streaming.job import StreamJob

_ORDER_COLUMNS = ("seq", "feed_id", "request_id", "ts", "product")
_OUTCOME_SCHEMA = "seq BIGINT, feed_id BIGINT, request_id STRING, ts TIMESTAMP, product STRING, outcome STRING, reason STRING"


def order_states(messages: DataFrame, positions: DataFrame, folder: str) -> StreamJob:
    """Build a streaming job that upserts the latest opened, closed and position events for each order.

    Orders never expire, so their state is stored only in the table, not in executor memory.
    """
    source = F.col("source")
    from_portfolio = F.col("microservice_name") == "portfolio"
    order_id = F.when(
        (source == "trading") | ((source == "digital-options") & from_portfolio),
        F.get("order_ids", 0),
    ).when((source == "binary-options") & from_portfolio, F.col("external_id"))

    def parse_option_events(event_type: str, payload_field: str) -> DataFrame:
        event = F.struct("seq", F.col(f"payload.{payload_field}")).alias(event_type)
        return parse_payloads(messages, f"option-{event_type}").select(
            F.col("payload.option_id").alias("order_id"), event
        )

    events = union_all(
        [
            parse_option_events("opened", "amount"),
            parse_option_events("closed", "result"),
            positions.select(
                order_id.alias("order_id"),
                F.struct("seq", "external_id", "status").alias("position"),
            ),
        ]
    )

    def merge_latest_events(df: DataFrame) -> DataFrame:
        return merge_columns(["order_id"], df.select(*events.columns))

    table = UpsertTable(
        messages.sparkSession,
        f"{folder}/states",
        events.schema,
        ["order_id"],
        merge_latest_events,
    )

    def read_states() -> DataFrame:
        return table.read().selectExpr(
            "order_id",
            *(
                f"{event_type}.seq AS {event_type}_seq"
                for event_type in ("opened", "closed", "position")
            ),
            "opened.amount",
            "closed.result",
            "position.external_id AS position_id",
            "position.status",
        )

    return StreamJob(
        events,
        lambda batch_df, _: table.upsert(merge_latest_events(batch_df)),
        read_states,
        folder,
    )


def order_failures(
    orders: DataFrame,
    messages: DataFrame,
    folder: str,
    timeout_s: int = REPLY_TIMEOUT_S,
) -> StreamJob:
    """Build a streaming job that tracks rejected orders and those with no known reply within ``timeout_s``.

    Either stream may lag the other by any amount. An order marked as timed out is removed
    from the results as soon as a reply that accepted it within the timeout is processed.
    """
    spark = orders.sparkSession
    timeout = F.lit(timedelta(seconds=timeout_s))
    reply_stream = parse_order_replies(messages)
    replies_table = InsertOnlyTable(
        spark, f"{folder}/replies", reply_stream.schema, ["seq"]
    )
    outcomes_table = UpsertTable(
        spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, ["ts", "seq"]
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df.distinct())
        is_order = F.col("ts").isNotNull()
        replies_table.insert(batch_df.where(~is_order))
        min_order_ts, max_order_ts = value_range(batch_df, "ts")
        min_reply_ts, max_reply_ts = value_range(batch_df, "recv_ts")
        # Compute outcomes for new orders, and recompute them for existing orders that a new reply could match.
        orders_to_recheck = outcomes_table.read().where(
            F.col("ts").between(min_reply_ts - timeout, max_reply_ts)
        )
        pending_orders = union_all(
            df.select(*_ORDER_COLUMNS)
            for df in (batch_df.where(is_order), orders_to_recheck)
        ).distinct()
        recv_ts = F.col("recv_ts")
        candidate_replies = replies_table.read().where(
            recv_ts.between(min_order_ts, max_order_ts + timeout)
            | recv_ts.between(min_reply_ts - timeout, max_reply_ts + timeout)
        )
        outcomes_table.upsert(
            with_outcomes(pending_orders, candidate_replies, timeout_s)
        )

    combined_stream = union_all([orders.select(*_ORDER_COLUMNS), reply_stream])
    return StreamJob(
        combined_stream,
        process_batch,
        lambda: outcomes_table.read().where(F.col("outcome") != "accepted"),
        folder,
    )

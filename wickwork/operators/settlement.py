"""Profit and loss calculations for settled options."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import to_cents, finite_or_null
from wickwork.functions.times import utc_date
from wickwork.operators.joins import merge_columns
from wickwork.operators.ordering import first_per_key, last_per_key
from wickwork.sources.messages import parse_payloads

# Outcome values sent by the broker. The misspelling "loose" is the broker's.
TIE = "equal"
LOSS = "loose"

_PROFIT_TOLERANCE = 0.005


def binary_settlements(messages: DataFrame) -> DataFrame:
    """Return the outcome, stake and profit of each settled binary option. Corrections supersede earlier results."""
    results = parse_payloads(messages, "socket-option-closed").selectExpr(
        "payload.id AS option_id",
        "payload.win AS outcome",
        "payload.sum AS stake",
        "payload.win_amount",
        "seq",
    )
    outcome, stake = F.col("outcome"), F.col("stake")
    profit = (
        F.when(outcome == TIE, 0.0)
        .when(outcome == LOSS, -stake)
        .otherwise(F.col("win_amount") - stake)
    )
    return last_per_key(results.dropna(subset=["option_id"]), ["option_id"]).select(
        "option_id", "outcome", "stake", profit.alias("profit")
    )


def reconcile_settlements(messages: DataFrame) -> DataFrame:
    """Reconcile each option's result across four message types, flagging matching profits in ``agree``."""
    outcome = F.col("entry.win")

    def explode_entries(
        message_name: str, collection_col: str, *aliases: str
    ) -> DataFrame:
        return parse_payloads(messages, message_name).select(
            "*", F.posexplode(collection_col).alias("place", *aliases, "entry")
        )

    def get_latest_per_option(
        df: DataFrame, option_id: Column, value: Column, alias: str
    ) -> DataFrame:
        return df.groupBy(option_id.alias("option_id")).agg(
            F.max_by(value, F.struct("seq", "place")).alias(alias)
        )

    finished = explode_entries("listInfoData", "payload").where(
        F.col("entry.game_state") == 1
    )
    bets = explode_entries(
        "api_game_betinfo_result", "payload.result.data", "key"
    ).where(
        F.col("payload.isSuccessful")
        & (outcome != "")
        & F.col("key").rlike(r"\A-?[0-9]+\z")
    )
    closed = explode_entries("options", "payload.closed_options")
    closed_profit = F.when(outcome == TIE, 0.0).otherwise(
        F.expr("entry.win_amount - entry.amount")
    )
    reports = merge_columns(
        ["option_id"],
        get_latest_per_option(finished, F.col("entry.id"), outcome, "outcome"),
        get_latest_per_option(
            bets,
            F.col("key").try_cast("bigint"),
            F.expr("entry.profit - entry.deposit"),
            "bet_profit",
        ),
        get_latest_per_option(
            closed, F.get("entry.id", 0), closed_profit, "list_profit"
        ),
        binary_settlements(messages).select(
            "option_id", F.col("profit").alias("socket_profit")
        ),
    )
    profits = F.array_compact(F.array("bet_profit", "list_profit", "socket_profit"))
    max_diff = F.array_max(profits) - F.array_min(profits)
    return reports.withColumn(
        "agree", F.when(F.size(profits) > 1, max_diff < _PROFIT_TOLERANCE)
    )


def digital_settlements(position_states: DataFrame) -> DataFrame:
    """Return the profit of each closed digital or blitz position under the current and legacy formulas."""
    realized_pnl = F.col("pnl_realized")

    def compute_profit(expired_profit: Column) -> Column:
        reason = F.col("close_reason")
        return F.when(reason == "default", realized_pnl).when(
            reason == "expired", expired_profit
        )

    return position_states.where(
        (F.col("source") == "digital-options") & (F.col("status") == "closed")
    ).select(
        "external_id",
        "user_balance_id",
        "instrument_type",
        "close_reason",
        compute_profit(F.col("close_profit") - F.col("invest")).alias("profit"),
        compute_profit(realized_pnl - finite_or_null("raw_event.buy_amount")).alias(
            "profit_v1"
        ),
    )


def daily_results(outcomes: DataFrame, settlements: DataFrame) -> DataFrame:
    """Aggregate order outcomes, profit in cents and cumulative profit per account and UTC day.

    If one reply accepted several orders, the option's profit is attributed to the first order.
    """
    group_keys = ["user_balance_id", "day"]
    orders = outcomes.select(
        "seq", "user_balance_id", utc_date("ts").alias("day"), "outcome", "order_id"
    )
    order_counts = orders.groupBy(*group_keys).agg(
        F.count("*").alias("n_orders"),
        *(
            F.count_if(F.col("outcome") == name).alias(f"n_{name}")
            for name in ("accepted", "rejected", "timeout")
        ),
    )
    profits = settlements.dropna(subset=["profit"]).select(
        F.col("option_id").alias("order_id"), to_cents(F.col("profit")).alias("cents")
    )
    settlement_totals = (
        first_per_key(orders.dropna(subset=["order_id"]), ["order_id"])
        .join(profits, "order_id")
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("n_settled"),
            F.count_if(F.col("cents") > 0).alias("n_won"),
            F.try_sum("cents").alias("profit_cents"),
        )
    )
    # Window partitions stay small: at most one row per calendar day, regardless of trading volume.
    cumulative_window = Window.partitionBy("user_balance_id").orderBy("day")
    return (
        order_counts.join(settlement_totals, group_keys, "left")
        .fillna(0, ["n_settled", "n_won", "profit_cents"])
        .withColumn("running_cents", F.try_sum("profit_cents").over(cumulative_window))
        .withColumn("win_rate", F.try_divide("n_won", "n_settled"))
    )

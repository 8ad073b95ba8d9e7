"""Find the bars that triggered each price alert.

Joining alerts to bars on symbol would produce a Cartesian product per symbol, and in a quiet market
nearly every pair matches. This range join only produces the few bars that an alert can report:

1. Rank the distinct alert prices, which maps each bar to a range of ranks.
2. Split each range into aligned power-of-two *cells*, as in a segment tree. An alert falls in one
   cell per level, and every bar in a cell covers the price of every alert in that cell.
3. Number the bars in each cell by time. Each alert looks up the bar number at its creation time
   and joins to the next few bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null
from wickwork.functions.times import MINUTE, period_start
from wickwork.operators.catalog import symbol_lookup
from wickwork.operators.joins import union_all
from wickwork.operators.ordering import first_per_key, sort_rows
from wickwork.session import materialize
from wickwork.sources.messages import parse_payloads


def price_alerts(messages: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each alert that can fire, with its symbol, price, activation limit, and creation and deletion times."""
    created = parse_payloads(messages, "alert").selectExpr(
        "payload.id AS alert_id",
        "payload.asset_id AS active_id",
        "payload.value",
        "coalesce(payload.activations, 1) AS activations",
        "recv_ts AS created_ts",
        "seq",
    )
    deleted = (
        parse_payloads(messages, "delete-alert")
        .groupBy(F.col("payload.id").alias("alert_id"))
        .agg(F.min("recv_ts").alias("deleted_ts"))
    )
    return (
        first_per_key(created, ["alert_id"])
        .dropna()
        .where(F.col("activations") > 0)
        .join(deleted, "alert_id", "left")
        .join(symbol_lookup(assets), "active_id")
        .select(
            "alert_id", "symbol", "value", "activations", "created_ts", "deleted_ts"
        )
    )


def minute_ranges(ticks: DataFrame) -> DataFrame:
    """Compute the ``low`` and ``high`` per symbol and minute. ``bar_ts`` is the start of the minute."""
    return (
        ticks.where(finite_or_null("price").isNotNull())
        .groupBy("symbol", period_start("ts", MINUTE).alias("bar_ts"))
        .agg(F.min("price").alias("low"), F.max("price").alias("high"))
    )


def find_alert_hits(alerts: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the earliest bars that start in each alert's lifetime and cover its price, up to its activation limit."""
    ranked = _rank_prices(alerts, bars)
    ranked_alerts = ranked.where(F.col("alert").isNotNull())
    rank_ranges = materialize(
        ranked.where(F.col("bar").isNotNull())
        .groupBy("symbol", "bar")
        .agg((F.min("rank") + 1).alias("first"), (F.max("rank") + 1).alias("end"))
        .where(F.col("first") < F.col("end"))
    )
    max_width = (
        rank_ranges.agg(F.max(F.col("end") - F.col("first"))).collect()[0][0] or 1
    )
    levels = F.explode(F.sequence(F.lit(0), F.lit(max_width.bit_length() - 1)))

    # Of the cells fully inside a range, keep only unpaired ones at either end; a parent cell covers the rest.
    bar_cells = (
        rank_ranges.withColumn("level", levels)
        .selectExpr(
            "bar",
            "level",
            "shiftright(first - 1, level) + 1 AS lo",
            "shiftright(end, level) AS hi",
        )
        .where("lo < hi")
        .selectExpr(
            "bar",
            "level",
            "bar.bar_ts AS at",
            "explode(array_compact(array(if(lo % 2 = 1, lo, NULL), if(hi % 2 = 1, hi - 1, NULL)))) AS cell",
        )
    )
    alert_cells = ranked_alerts.withColumn("level", levels).selectExpr(
        "alert", "level", "shiftright(rank, level) AS cell"
    )
    candidates = _earliest_bars_per_cell(alert_cells, bar_cells)

    # Window partitions are bounded: an alert has at most one candidate per minute of its lifetime.
    alert_window = Window.partitionBy("alert.alert_id").orderBy("bar.bar_ts")
    return (
        candidates.withColumn("hit_no", F.row_number().over(alert_window))
        .where(F.col("hit_no") <= F.col("alert.activations"))
        .select("alert.alert_id", "hit_no", "alert.symbol", "alert.value", "bar.*")
    )


def _rank_prices(alerts: DataFrame, bars: DataFrame) -> DataFrame:
    """Sort alerts and bar lows and highs by symbol and price. ``rank`` is a running count of distinct alert prices."""
    valid_alerts = materialize(
        alerts.where("deleted_ts IS NULL OR created_ts < deleted_ts")
    )
    # Tie-break order at equal prices: bar lows (0), the distinct alert price (1), its alerts (2), bar highs (3).
    price_points = union_all(
        [
            valid_alerts.selectExpr("symbol", "value AS price", "1 AS tie").distinct(),
            valid_alerts.selectExpr(
                "symbol", "value AS price", "2 AS tie", "struct(*) AS alert"
            ),
            bars.selectExpr(
                "symbol",
                "stack(2, low, 0, high, 3) AS (price, tie)",
                "struct(bar_ts, low, high) AS bar",
            ),
        ]
    )
    sorted_points = sort_rows(
        price_points, [], ["symbol", "price", "tie", "alert.alert_id", "bar.bar_ts"]
    )
    ranked = sorted_points.running(F.sum, rank=(F.col("tie") == 1).cast("bigint"))
    return materialize(ranked.select("symbol", "alert", "bar", "rank"))


def _earliest_bars_per_cell(alert_cells: DataFrame, bar_cells: DataFrame) -> DataFrame:
    """For each alert and cell, return the earliest bars in the alert's lifetime, up to its activation limit."""
    lifetime_bounds = alert_cells.withColumn(
        "at", F.explode(F.array("alert.created_ts", "alert.deleted_ts"))
    )
    order_by = [
        "level",
        "cell",
        F.asc_nulls_last("at"),
        F.asc_nulls_last("alert.alert_id"),
    ]
    is_bar = F.col("bar").isNotNull()
    numbered = sort_rows(union_all([lifetime_bounds, bar_cells]), [], order_by).running(
        F.sum, bar_no=is_bar.cast("bigint")
    )
    return (
        numbered.where(~is_bar)
        .groupBy("alert", "level")
        .agg(F.min("bar_no").alias("before"), F.max("bar_no").alias("last"))
        .withColumn(
            "wanted", F.least(F.col("last") - F.col("before"), "alert.activations")
        )
        .where("wanted > 0")
        .selectExpr("alert", "explode(sequence(before + 1, before + wanted)) AS bar_no")
        .join(numbered.where(is_bar).select("bar_no", "bar"), "bar_no")
    )

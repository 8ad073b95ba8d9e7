"""Tests for bar aggregation and history operators against hand-calculated results."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tests.builders import at, make_candles, make_df, collect_tuples, values
from wickwork.operators import bars, candles, history


def make_ticks_df(spark, *ticks):
    rows = [
        dict(zip(("seq", "ts", "price", "qty"), (seq, at(second), *rest)))
        for seq, second, *rest in ticks
    ]
    return make_df(spark, "ticks", [{"symbol": "A", **row} for row in rows])


TICKS = [
    (2, 0, 5, 1),
    (1, 0, 4, 2),
    (3, 59.9, 9, None),
    (3, 59.9, 9, None),
    (4, 30, math.nan, 8),
    (5, 60, 0, 4),
]


def test_tick_bars_use_half_open_intervals_and_break_ties_by_seq(spark):
    bars_df = bars.tick_bars(make_ticks_df(spark, *TICKS), 60)
    assert collect_tuples(bars_df, "ts", *candles.OHLCV, "n_ticks") == [
        (at(0), 4, 9, 4, 9, 3, 3),
        (at(60), 0, 0, 0, 0, 4, 1),
    ]


def test_short_interval_bars_use_single_shuffle(spark, capsys):
    bars.tick_bars(make_ticks_df(spark, *TICKS), 300).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_bar_intervals_are_epoch_aligned(spark):
    ticks_df = make_ticks_df(spark, *TICKS)
    week_s = 604_800
    thursday = at(-4.5 * 86_400)
    assert collect_tuples(
        bars.multi_size_bars(ticks_df, [30, 45, week_s]),
        "size_s",
        "ts",
        "open",
        "close",
        "n_ticks",
    ) == [
        (30, at(0), 4, 5, 2),
        (30, at(30), 9, 9, 1),
        (30, at(60), 0, 0, 1),
        (45, at(0), 4, 5, 2),
        (45, at(45), 9, 0, 2),
        (week_s, thursday, 4, 0, 4),
    ]
    assert collect_tuples(
        bars.tick_bars(ticks_df, week_s), "ts", "open", "close", "volume"
    ) == [(thursday, 4, 0, 7)]


def test_partition_size_stays_bounded_as_tick_count_grows(spark, monkeypatch):
    def max_rows_per_partition(df, *keys):
        return max(
            values(
                df.withColumn("task", F.spark_partition_id())
                .groupBy("task", *keys)
                .count(),
                "count",
            )
        )

    monkeypatch.setattr(bars, "_TICKS_PER_TASK", 500, raising=False)
    n_ticks = 1_000 * max(spark.sparkContext.defaultParallelism, 6)
    ticks_df = spark.range(n_ticks).selectExpr(
        "id AS seq",
        "string(id div 2) AS symbol",
        "timestamp_seconds(id * 200) AS ts",
        "1D AS price",
        "1D AS qty",
    )
    bars_df = bars.multi_size_bars(ticks_df)
    assert max_rows_per_partition(bars_df.where("size_s <= 86400"), "size_s") < 1_000
    assert max_rows_per_partition(bars.tick_bars(ticks_df, 60)) < 1_000
    totals_df = bars_df.groupBy("size_s").agg(F.sum("n_ticks").alias("total"))
    assert collect_tuples(totals_df, "size_s", "total") == [
        (size, n_ticks) for size in bars.BAR_SIZES
    ]


def test_roll_up_skips_nulls_and_flags_incomplete_bars(spark):
    rollup_df = bars.roll_up(
        make_df(spark, "candles", make_candles([7, 8, None, 3])), [60, 90, 180]
    )
    assert collect_tuples(rollup_df, "ts", "target_s", "close", "complete") == [
        (at(0), 180, 8, True),
        (at(180), 180, 3, False),
    ]


def test_recent_and_head_tail_bars_keep_first_duplicate(spark):
    stored_df = make_df(
        spark,
        "candles",
        make_candles([1, 2, 3, 4]) + make_candles([9] * 4) + make_candles([5], "abc"),
    )
    assets_df = make_df(spark, "assets", [{"symbol": "ABC", "active_id": 1}])
    assert collect_tuples(
        history.get_recent_bars(stored_df, assets_df, at(120), 2), "bars_back", "close"
    ) == [(0, 3), (1, 2)]
    assert collect_tuples(
        history.get_head_tail_bars(stored_df, 1), "edge", "close"
    ) == [("head", 1), ("head", 5), ("tail", 4), ("tail", 5)]


def test_requested_bars_respect_count_and_end_time_per_request(spark):
    request_params = [(2, 60), (2, 59), (10**12, 10**6), (5, -1)]
    rows = [
        {"symbol": "ABC", "size_s": 60, "count": count, "to": int(at(to).timestamp())}
        for count, to in request_params
    ]
    requests_df = make_df(
        spark, "seq BIGINT, symbol STRING, size_s INT, count BIGINT, to BIGINT", rows
    )
    result_df = history.get_requested_bars(
        requests_df, make_df(spark, "candles", make_candles(range(9_000)))
    )
    full_history = [(2, bars_back, 8_999 - bars_back) for bars_back in range(9_000)]
    assert collect_tuples(result_df, "seq", "bars_back", "close") == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 0),
        *full_history,
    ]


def test_coverage_includes_start_and_excludes_end(spark):
    rows = [
        row
        for minute in (-1441, -1440, -1, -1, 0)
        for row in make_candles([1], first=minute)
    ]
    coverage_df = history.compute_coverage(
        make_df(spark, "candles", rows), at(0), days=1
    )
    assert collect_tuples(coverage_df, "n_rows", "n_bars", "n_recent", "coverage") == [
        (5, 4, 2, 2 / 1440)
    ]


def test_session_gap_flag_requires_strict_overlap(spark):
    stored_df = make_df(
        spark,
        "candles",
        [
            {"symbol": "A", "size_s": 60, "ts": at(second)}
            for second in (0, 60, 181, 400)
        ],
    )
    session = {"open": int(at(181).timestamp()), "close": int(at(242).timestamp())}
    listings_df = make_df(
        spark, "market_listings", [{"name": "A", "schedule": [session]}]
    )
    flagged_df = history.flag_session_gaps(history.find_gaps(stored_df), listings_df)
    assert collect_tuples(flagged_df, "gap_start", "n_missing", "in_session") == [
        (at(120), 2, False),
        (at(241), 3, True),
    ]


def test_audit_assigns_each_fetched_row_to_one_category(spark):
    closes = [(0, 1.0), (0, 7.0), (1, math.inf), (2, 9.0), (3, 1.0), (4, 1.0)]
    base_row = {"symbol": "ABC", "size_s": 60, "fetched_at": at(240)}
    rows = [
        {**base_row, "from_s": int(at(60 * minute).timestamp()), "close": close}
        for minute, close in closes
    ]
    stored_df = candles.clean_bars(
        make_df(spark, "candles", make_candles([1, None, 3]))
    )
    audit_df = candles.audit_fetched_rows(
        make_df(spark, "wire_candles", [*rows, base_row]), stored_df
    )
    category_cols = (
        "n_no_time",
        "n_unfinished",
        "n_repeated",
        "n_new",
        "n_same",
        "n_revised",
    )
    assert collect_tuples(audit_df, "n_rows", *category_cols) == [(7, 1, 1, 1, 1, 2, 1)]


def test_backfill_prefilter_bounds_row_count_and_spans_gaps(spark):
    def make_archive_df(n_hours):
        hours_df = spark.range(n_hours).where("id NOT BETWEEN 10 AND 500")
        bars_df = hours_df.selectExpr(
            "id AS seq",
            "'A' AS symbol",
            "3600 AS size_s",
            f"timestamp_seconds({at(0).timestamp()} - id * 3600) AS ts",
            *(f"1D AS {name}" for name in candles.OHLCV),
        )
        return bars_df.union(bars_df)

    short_archive_count, long_archive_count = (
        history.prefilter_backfill_rows(make_archive_df(hours), at(0), days=2).count()
        for hours in (1_000, 50_000)
    )
    assert short_archive_count == long_archive_count < 300
    assert values(
        history.backfill_bars(make_archive_df(1_000), at(0), days=2), "seq"
    ) == [*range(10), *range(501, 539)]

"""Tests for ranking, running aggregates and joins on groups that span many partitions."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_dicts, values
from wickwork.operators import joins, ordering
from wickwork.operators.blocks import OverlappingBlocks
from wickwork.operators.ordering import POS, rank_within, sort_rows, top_n

SCHEMA = "seq BIGINT, key STRING, time BIGINT, amount BIGINT"


def generate_skewed_rows(n_rows, seed=0):
    rng = random.Random(seed)
    keys = rng.choices(["a", "hot", "z", None], weights=[1, 12, 1, 1], k=n_rows)
    return [
        {"seq": seq, "key": key, "time": rng.randrange(20), "amount": rng.randrange(9)}
        for seq, key in enumerate(keys)
    ]


def sort_and_group_by_key(rows):
    sorted_rows = sorted(
        rows, key=lambda row: (row["key"] or "", row["time"], row["seq"])
    )
    return [
        list(group) for _, group in groupby(sorted_rows, key=lambda row: row["key"])
    ]


def largest_partition_share(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("literal_partitions", [0, 64])
def test_running_sum_accumulates_across_partitions(
    spark, monkeypatch, literal_partitions
):
    monkeypatch.setattr(ordering, "_LITERAL_PARTITIONS", literal_partitions)
    rows = generate_skewed_rows(300)
    ordered = sort_rows(make_df(spark, SCHEMA, rows), ["key"], ["time", "seq"])
    expected = [
        total
        for group in sort_and_group_by_key(rows)
        for total in accumulate(row["amount"] for row in group)
    ]
    assert (ordered.count, ordered.n_slices) == (300, 3)
    assert (
        values(ordered.running(F.sum, total=F.col("amount")), "total", POS) == expected
    )


def test_plan_size_does_not_grow_with_partition_count(spark):
    def get_plan_size(n_partitions):
        numbered_df = ordering.number_rows(
            spark.range(0, 600, numPartitions=n_partitions), []
        ).rows
        assert numbered_df.where(F.col(POS) != F.col("id")).isEmpty()
        return len(numbered_df._jdf.queryExecution().optimizedPlan().toString())

    assert get_plan_size(300) < 1.05 * get_plan_size(100)


def test_rank_within_distributes_skewed_key_across_partitions(spark):
    rows = generate_skewed_rows(3000)
    ranked_df = rank_within(
        make_df(spark, SCHEMA, rows), ["key"], ["time", "seq"], "rank"
    )
    expected = {
        row["seq"]: rank
        for group in sort_and_group_by_key(rows)
        for rank, row in enumerate(group)
    }
    assert {row["seq"]: row["rank"] for row in collect_dicts(ranked_df)} == expected
    assert largest_partition_share(ranked_df) < 0.5


def test_rank_within_weights_rows_by_size(spark):
    rows = generate_skewed_rows(300)
    ranked_df = rank_within(
        make_df(spark, SCHEMA, rows),
        ["key"],
        ["time", "seq"],
        "rank",
        size=F.col("amount"),
    )
    expected = {
        row["seq"]: sum(preceding_row["amount"] for preceding_row in group[:index])
        for group in sort_and_group_by_key(rows)
        for index, row in enumerate(group)
    }
    assert {row["seq"]: row["rank"] for row in collect_dicts(ranked_df)} == expected


@pytest.mark.parametrize("n", [1, 7, 1200])
def test_top_n(spark, n):
    rows = generate_skewed_rows(2000)
    top_df = top_n(make_df(spark, SCHEMA, rows), ["key"], ["time", "seq"], n, "place")
    expected = {
        row["seq"]: rank
        for group in sort_and_group_by_key(rows)
        for rank, row in enumerate(group[:n], start=1)
    }
    assert {row["seq"]: row["place"] for row in collect_dicts(top_df)} == expected


def test_overlapping_blocks_respect_max_rows_and_preserve_order(spark):
    blocks = OverlappingBlocks(
        sort_rows(spark.range(500), [], [F.desc("id")]), before=3, after=2, max_rows=20
    )
    frame_size = F.count("*").over(blocks.window.rowsBetween(-1000, 1000))
    window_exprs = {
        "back": F.lag("id", 3).over(blocks.window),
        "ahead": F.lead("id", 2).over(blocks.window),
        "size": frame_size,
    }
    result = collect_dicts(blocks.compute([window_exprs]))
    assert [row["id"] for row in result] == list(range(499, -1, -1))
    assert [row["back"] for row in result] == [None] * 3 + list(range(499, 2, -1))
    assert [row["ahead"] for row in result] == list(range(497, -1, -1)) + [None] * 2
    assert max(row["size"] for row in result) <= 20


def test_rank_within_handles_empty_input(spark):
    assert (
        rank_within(make_df(spark, SCHEMA, []), ["key"], ["time"], "rank").count() == 0
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force_search(spark, forward):
    probes = generate_skewed_rows(300, seed=1)
    events = generate_skewed_rows(25, seed=2)
    sign = -1 if forward else 1

    def find_matching_seq(probe):
        same_key_events = [
            event for event in events if probe["key"] and event["key"] == probe["key"]
        ]
        candidates = [
            event
            for event in same_key_events
            if sign * event["time"] <= sign * probe["time"]
        ]
        return max(
            candidates,
            key=lambda event: (sign * event["time"], sign * event["seq"]),
            default={},
        ).get("seq")

    time_col = F.col("time")
    joined_df = joins.asof_join(
        make_df(spark, SCHEMA, probes),
        make_df(spark, SCHEMA, events),
        ["key"],
        time_col,
        time_col,
        forward,
    )
    assert values(
        joined_df.withColumn("found", F.col("match.seq")), "found", "seq"
    ) == [find_matching_seq(probe) for probe in probes]


def test_asof_join_distributes_rows_with_same_timestamp_across_partitions(spark):
    probes_df = make_df(spark, SCHEMA, [{"key": "hot", "time": 5}] * 3000)
    events_df = make_df(spark, SCHEMA, [{"key": "hot", "time": 5, "amount": 1}])
    joined_df = joins.asof_join(
        probes_df, events_df, ["key"], F.col("time"), F.col("time")
    )
    assert joined_df.where("match.amount = 1").count() == 3000
    assert largest_partition_share(joined_df) < 0.5


@pytest.mark.parametrize(
    ("text_length", "join"), [(1, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, capsys, text_length, join
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    joined_df = spark.range(50).join(
        joins.lookup_table(
            spark.range(10).withColumn("text", F.lit("x" * text_length))
        ),
        "id",
    )
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert joined_df.count() == 10


@pytest.mark.parametrize("prepared", [joins.lookup_table, joins.shuffled_table])
def test_skewed_join_key_is_split_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, prepared
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = session.range(0, 60_000, numPartitions=6).withColumn(
        "key", F.expr("if(id % 20 = 0, id, -1)")
    )
    joined_df = facts_df.join(
        prepared(facts_df.groupBy("key").agg(F.max("id").alias("last"))), "key", "left"
    )
    assert largest_partition_share(joined_df.where("last IS NULL OR last >= id")) < 0.25

"""Tests for how often batch jobs scan their input and how they handle null, duplicate and malformed rows."""

from __future__ import annotations

import logging
import re

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from tests.builders import (
    at,
    make_candles,
    make_df,
    collect_tuples,
    random_walk,
    values,
)
from tests.compare import assert_same_rows
from tests.messy_tables import write_table
from wickwork.operators.candles import clean_bars
from wickwork.operators.indicators import build_feature_table
from wickwork.operators.sequences import WindowParams, audit_dropped_windows
from wickwork.plans import transform
from wickwork.session import materialize
from wickwork.sources.candle_csv import scan_csv_lines


@pytest.fixture
def count_reads(spark, monkeypatch):
    """Patch a method to count every row read from the DataFrame it returns. ``column`` must not be a join key."""

    def instrument(target, method_name, column):
        counter = spark.sparkContext.accumulator(0)
        original_method = getattr(target, method_name)
        count_row_udf = F.udf(lambda _: counter.add(1) or True, "boolean")

        def wrapper(*args):
            df = original_method(*args)
            return df.where(count_row_udf(column)) if column in df.columns else df

        monkeypatch.setattr(target, method_name, wrapper)
        return counter

    return instrument


def make_bars_df(spark, candles):
    return clean_bars(make_df(spark, "candles", candles))


@pytest.fixture(scope="module")
def odd_features(spark):
    closes = random_walk(40)
    closes[20] = None
    null_ts_candle = {**make_candles([7])[0], "ts": None}
    candles = [
        *make_candles(closes),
        null_ts_candle,
        *make_candles(random_walk(15), None),
        *make_candles([1, 2, 3], "FEW"),
    ]
    features_df = materialize(build_feature_table(make_bars_df(spark, candles)))
    return features_df.union(features_df.where("minute = 5"))


def test_refresh_scans_stored_rows_twice_and_result_reads_only_written_rows(
    spark, workspace, count_reads
):
    candles = make_candles(random_walk(50))
    table = transform.get_incremental_feature_table(workspace)
    table.upsert(build_feature_table(make_bars_df(spark, candles[:48])))
    rows_read = count_reads(table, "_scan", "open")
    refreshed_df = transform.refresh_features(table, make_bars_df(spark, candles[48:]))
    # One scan finds the start of the trailing rows needed for the refresh; a second loads them.
    assert rows_read.value == 2 * 48
    assert values(refreshed_df, "is_new", "ts") == [False, True, True]
    assert rows_read.value == 2 * 48 + 3


def test_refresh_with_compaction_returns_only_refreshed_rows(spark, workspace):
    candles = make_candles(random_walk(9), "SAME") + make_candles(random_walk(20))
    table = transform.get_incremental_feature_table(workspace)
    table.fan_in = 2
    table.upsert(build_feature_table(make_bars_df(spark, candles[:-1])))
    refreshed_df = transform.refresh_features(table, make_bars_df(spark, candles))
    assert len(table.folders()) == 1
    assert_same_rows(
        refreshed_df.drop("is_new"),
        build_feature_table(make_bars_df(spark, candles)).where("minute >= 18"),
    )


def test_refresh_skips_null_keys_and_handles_duplicate_or_empty_input(spark, workspace):
    *existing_rows, new_row = make_candles([1, 2, None, 4])
    null_key_rows = [{**new_row, name: None} for name in ("symbol", "size_s", "ts")]
    table = transform.get_incremental_feature_table(workspace)
    table.upsert(build_feature_table(make_bars_df(spark, existing_rows)))
    for noop_batch in ([], null_key_rows):
        assert (
            transform.refresh_features(
                table, make_df(spark, "candles", noop_batch)
            ).count()
            == 0
        )
    refreshed_df = transform.refresh_features(
        table, make_df(spark, "candles", [*null_key_rows, new_row, new_row])
    )
    assert collect_tuples(refreshed_df, "ts", "is_new") == [
        (at(120), False),
        (at(180), True),
        (at(180), True),
    ]
    assert values(table.read(), "close", "ts") == [1, 2, None, 4]


@pytest.fixture(scope="module")
def file_features(spark):
    features_df = materialize(
        build_feature_table(
            make_bars_df(spark, make_candles(range(60)) + make_candles(range(4), "XY"))
        )
    )
    return features_df.selectExpr(
        "*", "symbol || '.csv' AS file_name", "bigint(close) AS row_no"
    )


def test_export_is_parsed_once_without_extra_shuffle_or_sort(
    workspace, file_features, count_reads, capsys
):
    workspace.exports.write(file_features)
    rows_read = count_reads(DataFrameReader, "csv", "fechamento")
    export_df = workspace.exports.read()
    assert values(export_df, "row_no", "export_name", "close") == [
        *range(60),
        *range(4),
    ]
    assert rows_read.value == 64
    export_df.explain()
    assert not re.search(r"\b(Exchange|Sort)\b", capsys.readouterr().out)


@pytest.mark.parametrize("split_bytes", [700, 10**6])
def test_export_rows_with_nulls_and_duplicates_are_numbered_in_order_for_any_split_size(
    spark, workspace, file_features, split_bytes
):
    column_overrides = {
        "file_name": F.expr("nullif(file_name, 'XY.csv')"),
        "ts": F.expr("if(row_no = 7, NULL, ts)"),
        "row_no": F.expr("nullif(row_no, 0) * 10"),
    }
    workspace.exports.write(
        file_features.union(file_features.where("row_no = 59")).withColumns(
            column_overrides
        ),
        "v1",
    )
    settings = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": 0,
        "minPartitionNum": 1,
    }
    for name, value in settings.items():
        spark.conf.set(f"spark.sql.files.{name}", value)
    try:
        rows = collect_tuples(
            workspace.exports.read(), "export_name", "row_no", "close"
        )
    finally:
        for name in settings:
            spark.conf.unset(f"spark.sql.files.{name}")
    expected_closes = {
        "ABC_transformed_v1.csv": [*range(60), 59],
        "__HIVE_DEFAULT_PARTITION__": range(4),
    }
    assert rows == [
        (name, row_no, close)
        for name in expected_closes
        for row_no, close in enumerate(expected_closes[name])
    ]


def test_csv_scan_parses_lines_once_and_keeps_malformed_rows(
    spark, tmp_path, count_reads
):
    # Synthetic CSV lines, some of them intentionally malformed.
    header = "from,abertura,maxima,minima,fechamento,volume"
    lines = [
        header,
        "never,1,2,0,3,5",
        f"{at(60)},1,2,0,1e999",
        f"{at(0)},1,2,0, 1.5 ,5",
        f"{at(0)},1,2,0,2,x",
        ",",
    ]
    rows = [
        {"file_name": "ABC_M1_7d.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines)
    ]
    skipped_rows = [
        {**rows[-1], "line": None},
        {**rows[-1], "line": ""},
        {**rows[-1], "file_name": None},
    ]
    write_table(tmp_path, "candle_csv_lines", [*rows, rows[3], *skipped_rows])
    rows_read = count_reads(DataFrameReader, "parquet", "line")
    scan = scan_csv_lines(
        spark.read.parquet(str(tmp_path / "candle_csv_lines.parquet"))
    )
    assert values(scan.rows, "close", "row_no") == [1.5, 1.5, 2, None, 3, None]
    # One scan finds the headers; a second parses the lines.
    assert rows_read.value <= 2 * 10

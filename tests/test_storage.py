"""Tests for versioned snapshots, keyed tables, the candle store and raw file I/O."""

from __future__ import annotations

import json
import re
from types import SimpleNamespace

import pytest

from tests.builders import at, make_candles, make_df, collect_dicts, values
from tests.compare import assert_same_rows
from wickwork.operators.candles import clean_bars, deduplicate_bars
from wickwork.plans import extract, markets, transform
from wickwork.session import get_shared_folder
from wickwork.sources import files
from wickwork.sources.candle_csv import export_csv, read_csv_lines, scan_csv_lines
from wickwork.sources.keyed_tables import InsertOnlyTable, UpsertTable
from wickwork.sources.tables import read_table

SCHEMA = "seq BIGINT, text STRING"
HEADER = "from,abertura,maxima,minima,fechamento,volume"


def make_texts_df(spark, text_by_seq):
    return make_df(
        spark, SCHEMA, [{"seq": seq, "text": text} for seq, text in text_by_seq.items()]
    )


def test_read_defaults_to_highest_complete_snapshot_version(spark, workspace):
    snapshots = workspace.snapshots
    for version in ("29990102_000000", "29990101_000000"):
        snapshots.write(make_texts_df(spark, {0: version}), version)
    with pytest.raises(KeyboardInterrupt), snapshots.create(
        "29990103_000000"
    ) as folder:
        make_texts_df(spark, {0: "half done"}).write.parquet(folder)
        raise KeyboardInterrupt
    assert values(snapshots.read(), "text") == ["29990102_000000"]
    assert values(snapshots.read("29990101_000000"), "text") == ["29990101_000000"]
    assert snapshots.next_name() == "29990102_000001"
    snapshots.write(make_texts_df(spark, {0: "second try"}), "29990103_000000")
    assert values(snapshots.read(), "text") == ["second try"]


def test_missing_data_and_invalid_versions_raise_clear_errors(spark, workspace):
    with pytest.raises(FileNotFoundError, match="no complete version"):
        workspace.snapshots.read()
    version = workspace.snapshots.write(make_texts_df(spark, {0: "x"}))
    with pytest.raises(FileNotFoundError, match="no version '20200101_000000'"):
        workspace.snapshots.read("20200101_000000")
    with pytest.raises(ValueError, match="no label column"):
        workspace.snapshots.read_labelled()
    with pytest.raises(FileExistsError):
        workspace.snapshots.write(make_texts_df(spark, {}), version)
    with pytest.raises(ValueError, match="version name"):
        workspace.snapshots.write(make_texts_df(spark, {}), "../elsewhere")
    with pytest.raises(FileNotFoundError, match="'ticks' is missing"):
        read_table(spark, workspace.root, "ticks")
    with pytest.raises(FileNotFoundError, match="no raw candle files"):
        read_csv_lines(spark, workspace.root)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_insert_keeps_first_row_per_key(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), SCHEMA, ["seq"])
    assert table.read().count() == 0
    table.insert(make_texts_df(spark, {1: "old", 5: "old"}))
    table.insert(make_texts_df(spark, {5: "new", 6: "new"}))
    head = table.head()
    table.insert(make_texts_df(spark, {1: "again", 6: "again"}))
    assert table.head() == head
    table.compact()
    assert len(table.folders()) == 1
    assert values(table.read(), "text", "seq") == ["old", "old", "new"]


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["seq"], fan_in=3)
    for batch_id, rows in enumerate([{1: "a", 2: "a", 3: "a"}, {2: "b"}, {3: None}]):
        table.upsert(make_texts_df(spark, rows), number=batch_id)
    assert (len(table.folders()), table.notes()) == (1, {"number": 2})
    table.upsert(make_texts_df(spark, {1: "d", 4: "d"}))
    assert values(table.read(), "text", "seq") == ["d", "b", None, "d"]


def test_compacting_small_writes_does_not_rewrite_older_data(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["seq"], fan_in=3)
    folder_history = []
    for batch_id in range(10):
        table.upsert(make_texts_df(spark, {-1: str(batch_id), batch_id: "own"}))
        folder_history.append(table.folders())
    assert [len(folders) for folders in folder_history] == [
        1,
        2,
        1,
        2,
        3,
        2,
        3,
        4,
        1,
        2,
    ]
    assert len({folders[0] for folders in folder_history[2:8]}) == 1
    assert values(table.read(), "text", "seq") == ["9"] + ["own"] * 10


def test_file_operations_per_write_do_not_grow_with_history(
    spark, tmp_path, monkeypatch
):
    calls, resolve = [], files._resolve
    monkeypatch.setattr(
        files, "_resolve", lambda *args: calls.append(args) or resolve(*args)
    )

    def count_file_operations(n_writes):
        folder = tmp_path / str(n_writes)
        UpsertTable(spark, str(folder), SCHEMA, ["seq"]).upsert(
            make_texts_df(spark, {1: "old"}), note=1
        )
        [manifest] = folder.glob("manifests/0*")
        for version in range(2, n_writes + 1):
            manifest.with_name(f"{version:010d}_COMPLETE").write_text(
                manifest.read_text()
            )
        table = UpsertTable(spark, str(folder), SCHEMA, ["seq"])
        assert table.head() == n_writes
        calls.clear()
        table.upsert(make_texts_df(spark, {2: "new"}), **table.notes())
        assert values(table.read(), "text", "seq") == ["old", "new"]
        return len(calls)

    assert count_file_operations(30) == count_file_operations(3_000) < 12


def test_insert_skips_versions_outside_key_range(spark, tmp_path):
    table = InsertOnlyTable(spark, str(tmp_path), SCHEMA, ["seq"])
    table.insert(make_texts_df(spark, {1: "old", 5: "old"}))
    for old_file in tmp_path.glob("**/*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        old_file.write_bytes(b"not parquet")
    table.insert(make_texts_df(spark, {6: "new", 7: "new"}))
    assert values(
        table.lacking(make_texts_df(spark, {7: "again", 8: "newer"})), "seq"
    ) == [8]


def test_read_series_prunes_other_partitions(spark, workspace, tmp_path):
    symbols = ["A/B", "A:B", "a/b", "", "Ünï", "007", "OTHER"]
    candles = [
        row
        for close, symbol in enumerate(symbols)
        for row in make_candles([close], symbol)
    ]
    workspace.candles.add(
        deduplicate_bars(make_df(spark, "candles", candles)), "stored"
    )
    (other_file,) = tmp_path.glob("**/series=OTHER_60s/*.parquet")
    # Corrupt the file so that any attempt to read it fails.
    other_file.write_bytes(b"not parquet")
    for close, symbol in enumerate(symbols[:-1]):
        assert values(workspace.candles.read_series(symbol, 60), "close") == [close]


def test_store_summary_is_correct_after_inserts_and_compaction(spark, workspace):
    def collect_summary():
        return [
            (row["n_bars"], row["n_fetched"], row["last_ts"])
            for row in collect_dicts(workspace.candles.summarize())
        ]

    assert collect_summary() == []
    workspace.candles.add(
        deduplicate_bars(make_df(spark, "candles", make_candles([1, 2]))), "stored"
    )
    assert collect_summary() == [(2, 0, at(60))]
    workspace.candles.add(
        deduplicate_bars(make_df(spark, "candles", make_candles([1, 2, 3]))), "fetched"
    )
    assert collect_summary() == collect_summary() == [(3, 1, at(120))]
    workspace.candles.compact()
    assert collect_summary() == [(3, 1, at(120))]


def test_report_append_is_idempotent_and_merges_schemas(spark, workspace):
    workspace.report.append("first", make_texts_df(spark, {1: "kept"}))
    for _ in range(2):
        workspace.report.append("second", make_df(spark, "seq BIGINT", [{"seq": 2}]))
    assert collect_dicts(workspace.report.read(), "seq") == [
        {"seq": 1, "text": "kept"},
        {"seq": 2, "text": None},
    ]


def test_csv_scan_handles_input_splits_and_reports_rejected_files(spark, tmp_path):
    lines = [
        HEADER,
        *(
            f"{at(-60 * lag):%Y-%m-%d %H:%M:%S}+00:00,1,2,0,{lag},5"
            for lag in range(400)
        ),
    ]
    (tmp_path / "A B+C_M1_30d.csv").write_text("\r\n".join(lines))
    (tmp_path / "NOTIME_M1_30d.csv").write_text(HEADER.replace("from", "day"))
    (tmp_path / "THIN_M1_30d.csv").write_text("from,abertura,maxima,minima")
    (tmp_path / "prices.csv").write_text(HEADER)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        scan = scan_csv_lines(read_csv_lines(spark, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    rows = collect_dicts(scan.rows, "row_no")
    assert [(row["close"], row["line_no"]) for row in rows] == [
        (lag, lag + 2) for lag in reversed(range(400))
    ]
    assert (rows[-1]["symbol"], rows[-1]["size_s"], rows[-1]["ts"]) == (
        "A B+C",
        60,
        at(0),
    )
    assert values(scan.rejected, "reason", "file_name") == [
        "no time column",
        "missing columns: fechamento, volume",
        "name is not <symbol>_M<minutes>_<days>d.csv",
    ]


def test_csv_export_round_trips_and_is_readable_as_raw_file(spark, workspace, tmp_path):
    edge_cases = [
        {**row, "ts": at(0.25)}
        for symbol in ("", 'a,"b"\r\n+%0A ')
        for row in make_candles([None], symbol)
    ]
    bars = clean_bars(make_df(spark, "candles", make_candles([1.5, 1e-7]) + edge_cases))
    export_csv(bars, str(tmp_path / "export"))
    extract.import_folder(workspace, str(tmp_path / "export"))
    assert_same_rows(workspace.candles.read().select(*bars.columns), bars)

    (raw_dir := tmp_path / "raw").mkdir()
    (raw_dir / "ABC_M1_1d.csv").write_text(
        min(tmp_path.glob("export/series=ABC_60s/*.csv")).read_text()
    )
    assert values(scan_csv_lines(read_csv_lines(spark, str(raw_dir))).rows, "ts")[
        0
    ] == at(0)


def test_feature_exports_have_expected_file_names_header_and_row_order(
    spark, workspace, tmp_path
):
    lines = [HEADER, *(f"{at(-60 * lag)},1,2,0,{lag / 3}," for lag in range(30))]
    names = ("A B_M1_7d", ".x/%41_M1_7d")
    rows = [
        {"file_name": f"{name}.csv", "line_no": n, "line": line}
        for name in names
        for n, line in enumerate(lines)
    ]
    features = workspace.snapshots.read(
        transform.transform_files(workspace, make_df(spark, "candle_csv_lines", rows))
    )
    workspace.exports.write(features, "v1")
    assert (
        workspace.exports.read(workspace.exports.write(features.limit(0), "v2")).count()
        == 0
    )
    assert set(values(workspace.exports.read("v1"), "export_name")) == {
        f"{name}_transformed_v1.csv" for name in names
    }

    parts = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("**/A B_M1_7d_transformed_v1.csv/part*"))
    ]
    assert len(parts) > 1
    assert all(
        re.fullmatch("timestamp,abertura,.*,SMA_5,EMA_5,.*,volatilidade", part[0])
        for part in parts
    )
    exported_rows = [line.split(",")[:6] for part in parts for line in part[1:]]
    assert exported_rows == [
        [str(at(-60 * lag)), "1.0", "2.0", "0.0", str(lag / 3), ""]
        for lag in reversed(range(30))
    ]


def test_import_frames_parses_deep_nesting_and_quarantines_malformed_frames(
    spark, workspace
):
    # Synthetic frames, many of them deliberately malformed.
    nested_json = "[" * 50_000 + '{"a": {}, "b": [1e999, "]"]}' + "]" * 50_000
    typical_frame = {
        "name": "x",
        "request_id": 7,
        "microserviceName": "",
        "status": 2000,
        "msg": {"a": 1.0},
    }
    expected_by_frame = {
        json.dumps(typical_frame) + "\r": ("x", "7", "", 2000, '{"a": 1.0}'),
        '{"name":"a","name":17,"Status":1,"request_id":1.0,"msg":null}': (None,) * 5,
        r'{"name":"\ud83d","status":2147483648,"msg":"q\""}': (
            "�",
            None,
            None,
            None,
            r'"q\""',
        ),
        f'{{"msg": {nested_json} , "request_id": {"9" * 5_000}, "status": "1"}}': (
            None,
            "9" * 5_000,
            None,
            None,
            nested_json,
        ),
        " {} ": (None,) * 5,
    }
    malformed = [
        None,
        "",
        "[{}]",
        "null",
        "{}{}",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a"}',
        '{"a":"\t"}',
    ]
    malformed += [
        '{"a":[1,]}',
        '{"a":[}}',
        '{"a":{"b"}}',
        '{"a":1',
        f'{{"a":{nested_json[:-1]}}}',
    ]
    frames = make_df(
        spark,
        "feed_frames",
        [{"frame": text} for text in [*expected_by_frame, *malformed]],
    )
    for _ in range(2):
        result = markets.import_frames(workspace, frames.union(frames))
        assert (result.n_stored, result.n_quarantined) == (
            len(expected_by_frame),
            len(malformed),
        )
        assert result.messages.dtypes == make_df(spark, "feed_messages", []).dtypes
        assert [
            tuple(row.values())[3:] for row in collect_dicts(result.messages, "seq")
        ] == list(expected_by_frame.values())
        assert values(result.quarantined, "frame", "seq") == malformed

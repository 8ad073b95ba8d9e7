"""End-to-end tests for the CLI commands, from input files to forecasts."""

from __future__ import annotations

import pytest

from tests.builders import (
    as_fetched_candles,
    at,
    make_candles,
    collect_dicts,
    values,
    noisy_sine_wave,
)
from tests.messy_tables import write_table
from wickwork import cli

HEADER = "from,abertura,maxima,minima,fechamento,volume"


@pytest.fixture
def command(spark, workspace, tmp_path_factory):
    """Return a function that runs a CLI command in the test workspace and reads its output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        cli.main(
            [*map(str, args), "--root", workspace.root, "--output", output_path], spark
        )
        return spark.read.parquet(output_path)

    return run_command


def numbered(rows):
    return [{**row, "seq": seq} for seq, row in enumerate(rows)]


def test_end_to_end_pipeline_forecasts_future_close(command, tmp_path):
    closes = noisy_sine_wave(302)
    candles = make_candles(closes[:300])
    write_table(tmp_path, "candles", numbered(candles[:200]))
    write_table(tmp_path, "wire_candles", numbered(as_fetched_candles(candles[150:])))
    assert values(command("backfill", "--tables", tmp_path), "n_bars") == [200]
    assert values(command("import", "--tables", tmp_path), "n_bars") == [200]
    assert values(command("extract", "--tables", tmp_path), "n_fetched") == [100]
    assert values(
        command("run", "--tables", tmp_path, "--length", 12, "--learning-rate", 0.1),
        "trained",
    ) == [True]
    (forecast,) = collect_dicts(command("predict"))
    assert forecast["target_ts"] == at(60 * 301)
    assert forecast["predicted_close"] == pytest.approx(closes[301], abs=1)
    assert values(
        command("sweep", "--lengths", 12, "--learning-rates", 0.1), "is_best"
    ) == [True]
    assert values(command("train", "--max-epochs", 2), "model_version") == [
        "linear_seq12"
    ]


@pytest.mark.parametrize("through_the_store", [False, True])
def test_overlapping_raw_files_produce_no_duplicate_windows(
    command, workspace, tmp_path, through_the_store
):
    lines = [
        "{ts},{open},{high},{low},{close},{volume}".format(**row)
        for row in make_candles(noisy_sine_wave(60))
    ]
    (tmp_path / "ABC_M1_30d.csv").write_text("\n".join([HEADER, *lines[30:]]))
    (tmp_path / "ABC_M1_60d.csv").write_text("\n".join([HEADER, *lines[:50], lines[5]]))
    (tmp_path / "notes.csv").write_text(HEADER)
    if through_the_store:
        command("import-files", "--csv", tmp_path)
        command("transform")
    else:
        command("transform-files", "--csv", tmp_path)
        assert command("export-features").count() == 30 + 51
    command("prepare", "--length", 12)
    windows_df = workspace.prepared.read().sequences.windows
    assert values(windows_df, "end_ts") == [at(60 * minute) for minute in range(12, 58)]
    assert values(workspace.published("logs/rejected_files"), "file_name") == [
        "notes.csv"
    ]


def test_import_frames_parses_raw_frames_into_messages(command, messy_folder):
    assert "sendMessage" in values(
        command("import-frames", "--tables", messy_folder), "name", "seq"
    )


def test_stream_processes_available_input(command, messy_folder):
    assert "HOT" in values(
        command("stream", "latest_candles", "--tables", messy_folder), "symbol"
    )


def test_lists_and_runs_queries_and_reports_missing_table_or_query(
    spark, messy_folder, tmp_path, capsys
):
    cli.main(["list"])
    assert "Five-minute bars from ticks." in capsys.readouterr().out
    cli.main(["query", "payout_matrix", "--tables", messy_folder], spark)
    assert "turbo_payout" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="'ticks' is missing"):
        cli.main(["query", "ohlcv_bars", "--tables", str(tmp_path)], spark)
    with pytest.raises(SystemExit, match="no query 'nothing'"):
        cli.main(["query", "nothing", "--tables", messy_folder], spark)

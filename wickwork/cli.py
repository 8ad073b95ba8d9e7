"""Run a batch job, a streaming job or a predefined query."""

from __future__ import annotations

import dataclasses
import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from wickwork.models.network import LstmNetwork
from wickwork.models.training import TrainParams
from wickwork.operators.sequences import WindowParams
from wickwork.plans import extract, forecast, prepare, train, transform
from wickwork.plans.markets import import_frames
from wickwork.plans.workspace import Workspace
from wickwork.queries import (
    candles,
    features,
    forecasts,
    markets,
    sequences,
    streams,
    trades,
)
from wickwork.session import build_session
from wickwork.sources.candle_csv import read_csv_lines
from wickwork.sources.tables import read_table, read_tables, stream_table
from wickwork.streaming import buffers, demux, feeds, orders
from wickwork.streaming import candles as live

Params = TypeVar("Params")

# Maps each streaming job to its (streaming, static) input tables.
_STREAM_INPUTS = {
    demux.demultiplex: (["feed_messages"], []),
    live.live_bars: (["ticks"], []),
    live.closed_bars: (["ticks"], []),
    live.live_indicators: (["feed_messages"], []),
    live.latest_candles: (["feed_messages"], ["assets"]),
    live.unpack_all_sizes: (["feed_messages"], ["assets"]),
    buffers.candle_buffers: (["feed_messages"], ["assets"]),
    feeds.latest_values: (["feed_messages"], []),
    feeds.quote_books: (["option_quotes"], []),
    feeds.commission_history: (["feed_messages"], ["assets"]),
    feeds.deal_feed: (["feed_messages"], ["assets"]),
    orders.order_states: (["feed_messages", "position_events"], []),
    orders.order_failures: (["order_requests", "feed_messages"], []),
}
STREAM_JOBS = {job.__name__: job for job in _STREAM_INPUTS}

_FLAGS = {
    "name": {"help": "a query that `list` shows"},
    "job": {"choices": list(STREAM_JOBS)},
    "--root": {"required": True, "help": "the workspace folder"},
    "--tables": {"required": True, "help": "the folder of the input tables"},
    "--csv": {"required": True, "help": "a folder of raw candle files"},
    "--version": {"help": "the version to read; the newest by default"},
    "--model": {"choices": ["linear", "lstm"], "default": "linear"},
    "--days": {
        "type": int,
        "default": 30,
        "help": "how many days' worth of bars to load",
    },
    "--lengths": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "the window lengths to try",
    },
    "--learning-rates": {
        "type": float,
        "nargs": "+",
        "required": True,
        "help": "the learning rates to try",
    },
    "--every": {
        "help": "keep running, with a batch this often, such as '10 seconds'; else catch up and stop"
    },
    "--output": {
        "help": "a new folder for the result as Parquet; else its first rows are shown"
    },
}


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries, keyed by function name."""
    return {
        name: function
        for module in (
            candles,
            features,
            sequences,
            forecasts,
            markets,
            trades,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def _import(spark: SparkSession, options: Namespace) -> DataFrame:
    """import the candles table into the store"""
    workspace = Workspace(spark, options.root)
    extract.import_candles(workspace, read_table(spark, options.tables, "candles"))
    return workspace.candles.summarize()


def _import_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """import raw or exported candle files into the store"""
    workspace = Workspace(spark, options.root)
    extract.import_folder(workspace, options.csv)
    return workspace.candles.summarize()


def _import_frames(spark: SparkSession, options: Namespace) -> DataFrame:
    """parse raw frames into messages and quarantine unparseable frames"""
    return import_frames(
        Workspace(spark, options.root), read_table(spark, options.tables, "feed_frames")
    ).messages


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """backfill the store with the latest bars from the candles table"""
    archive_df = read_table(spark, options.tables, "candles")
    return extract.backfill(
        Workspace(spark, options.root), archive_df, datetime.now(UTC), options.days
    ).pages


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """merge fetched bars into the store"""
    return extract.extract(
        Workspace(spark, options.root),
        read_table(spark, options.tables, "wire_candles"),
    ).series


def _transform(spark: SparkSession, options: Namespace) -> DataFrame:
    """write a feature snapshot of the store"""
    workspace = Workspace(spark, options.root)
    return workspace.snapshots.read(transform.transform_store(workspace))


def _transform_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """write a feature snapshot of raw candle files"""
    workspace = Workspace(spark, options.root)
    return workspace.snapshots.read(
        transform.transform_files(workspace, read_csv_lines(spark, options.csv))
    )


def _export_features(spark: SparkSession, options: Namespace) -> DataFrame:
    """publish a snapshot of raw files as one CSV export per file"""
    workspace = Workspace(spark, options.root)
    version, _ = workspace.snapshots.locate(options.version)
    if version not in workspace.exports.folders():
        workspace.exports.write(workspace.snapshots.read(version), version)
    return workspace.exports.read(version)


def _prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """build training windows from a snapshot"""
    return prepare.prepare(
        Workspace(spark, options.root),
        _params_from_options(WindowParams, options),
        options.version,
    ).scaler


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """train and save a forecasting model, then report the results"""
    workspace = Workspace(spark, options.root)
    return train.train(
        workspace,
        _params_from_options(TrainParams, options),
        _network_from_options(options),
        options.version,
    )


def _sweep(spark: SparkSession, options: Namespace) -> DataFrame:
    """sweep window lengths and learning rates, and save the best model"""
    return train.sweep(
        Workspace(spark, options.root), options.lengths, options.learning_rates
    )


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """extract, transform, prepare and train, skipping up-to-date stages"""
    params = forecast.ForecastParams(
        _params_from_options(WindowParams, options),
        _params_from_options(TrainParams, options),
        _network_from_options(options),
    )
    return forecast.run_forecast(
        options.root, read_table(spark, options.tables, "wire_candles"), params
    )


def _predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """forecast the next close for each series"""
    return forecast.forecast_latest(Workspace(spark, options.root), options.version)


def _stream(spark: SparkSession, options: Namespace) -> DataFrame:
    """run or resume a streaming job"""
    job_factory = STREAM_JOBS[options.job]
    streaming_tables, static_tables = _STREAM_INPUTS[job_factory]
    sources = [stream_table(spark, options.tables, name) for name in streaming_tables]
    job = job_factory(
        *sources,
        *read_tables(spark, options.tables, *static_tables),
        f"{options.root}/streams/{options.job}",
    )
    if not options.every:
        return job.catch_up()
    job.start(processingTime=options.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """run a predefined query"""
    if options.name not in get_named_queries():
        raise SystemExit(
            f"wickwork: There is no query {options.name!r}; `list` shows them all."
        )
    return get_named_queries()[options.name](spark, options.tables)


# Maps each command to its handler, its flags, and the dataclasses whose fields become additional flags.
_COMMANDS = {
    "import": (_import, ["--root", "--tables"], []),
    "import-files": (_import_files, ["--root", "--csv"], []),
    "import-frames": (_import_frames, ["--root", "--tables"], []),
    "backfill": (_backfill, ["--root", "--tables", "--days"], []),
    "extract": (_extract, ["--root", "--tables"], []),
    "transform": (_transform, ["--root"], []),
    "transform-files": (_transform_files, ["--root", "--csv"], []),
    "export-features": (_export_features, ["--root", "--version"], []),
    "prepare": (_prepare, ["--root", "--version"], [WindowParams]),
    "train": (_train, ["--root", "--version", "--model"], [TrainParams, LstmNetwork]),
    "sweep": (_sweep, ["--root", "--lengths", "--learning-rates"], []),
    "run": (
        _run,
        ["--root", "--tables", "--model"],
        [WindowParams, TrainParams, LstmNetwork],
    ),
    "predict": (_predict, ["--root", "--version"], []),
    "stream": (_stream, ["job", "--root", "--tables", "--every"], []),
    "query": (_query, ["name", "--tables"], []),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wickwork").setLevel(logging.INFO)
    try:
        result_df = options.action(spark or build_session(), options)
    except FileNotFoundError as exc:
        raise SystemExit(f"wickwork: {exc}") from exc
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wickwork", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, flags, param_classes) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        for flag in (*flags, "--output"):
            subparser.add_argument(flag, **_FLAGS[flag])
        for field in (
            field
            for param_class in param_classes
            for field in dataclasses.fields(param_class)
        ):
            flag = "--" + field.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=type(field.default),
                default=field.default,
                help="default: %(default)s",
            )
    subparsers.add_parser("list", help="show what each ready-made query returns")
    return parser


def _params_from_options(param_class: type[Params], options: Namespace) -> Params:
    return param_class(
        **{
            field.name: getattr(options, field.name)
            for field in dataclasses.fields(param_class)
        }
    )


def _network_from_options(options: Namespace) -> LstmNetwork | None:
    return (
        _params_from_options(LstmNetwork, options) if options.model == "lstm" else None
    )

"""Tests that streaming jobs produce the same results across micro-batches, restarts and replays."""

from __future__ import annotations

import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import at, make_candles, make_df, random_walk, collect_dicts, values
from tests.compare import assert_same_rows, run_sql
from tests.messy_tables import write_table
from wickwork.operators.candles import OHLCV, clean_bars, deduplicate_bars
from wickwork.operators.indicators import build_feature_table
from wickwork.operators.sequences import FEATURES, WindowParams
from wickwork.operators.tensors import WindowBatch, as_arrow
from wickwork.queries import streams_sql
from wickwork.queries.sequences import recency_model
from wickwork.session import get_shared_folder
from wickwork.sources import files
from wickwork.sources.candle_store import CandleStore
from wickwork.sources.keyed_tables import InsertOnlyTable
from wickwork.sources.tables import read_table, stream_table
from wickwork.streaming import buffers, candles, demux, feeds, forecasts, orders


def ingest(fetches, stored, folder):
    store = CandleStore(fetches.sparkSession, f"{folder}/store")
    if store.head() is None:
        store.add(deduplicate_bars(stored), "stored")
    job = candles.ingest_candles(fetches, store, folder)
    return replace(job, read=lambda: job.read().where("origin = 'fetched'"))


def warm_buffers(messages, assets, history, folder):
    return buffers.candle_buffers(messages, assets, folder, 288, history)


# Each entry is (job factory, streaming tables, static tables, SQL for the expected result).
JOBS = [
    (demux.demultiplex, ["feed_messages"], [], streams_sql.MESSAGE_COUNTS),
    (ingest, ["wire_candles"], ["candles"], streams_sql.INGESTED_BARS),
    (candles.latest_candles, ["feed_messages"], ["assets"], streams_sql.LATEST_CANDLES),
    (
        candles.unpack_all_sizes,
        ["feed_messages"],
        ["assets"],
        streams_sql.UNPACKED_BARS,
    ),
    (candles.live_bars, ["ticks"], [], streams_sql.LIVE_BARS),
    (candles.live_indicators, ["feed_messages"], [], streams_sql.LIVE_INDICATORS),
    (buffers.candle_buffers, ["feed_messages"], ["assets"], streams_sql.CANDLE_BUFFERS),
    (warm_buffers, ["feed_messages"], ["assets", "candles"], streams_sql.WARM_BUFFERS),
    (feeds.latest_values, ["feed_messages"], [], streams_sql.LATEST_VALUES),
    (feeds.quote_books, ["option_quotes"], [], streams_sql.CURRENT_QUOTES),
    (
        feeds.commission_history,
        ["feed_messages"],
        ["assets"],
        streams_sql.COMMISSION_HISTORY,
    ),
    (feeds.deal_feed, ["feed_messages"], ["assets"], streams_sql.LIVE_DEALS),
    (
        orders.order_states,
        ["feed_messages", "position_events"],
        [],
        streams_sql.ORDER_STATES,
    ),
    (
        orders.order_failures,
        ["order_requests", "feed_messages"],
        [],
        streams_sql.FAILED_ORDERS,
    ),
]


def split_with_overlap(rows):
    """Split rows into two batches by ``seq``, repeating some rows from the first batch in the second."""
    sorted_rows = sorted(rows, key=lambda row: row["seq"])
    first = sorted_rows[: len(rows) // 2]
    second = sorted_rows[len(rows) // 2 :]
    return [first, second + first[::5]]


def fail_before_commit(job):
    """Return a copy of the job that fails after writing a batch but before Spark commits it."""

    def write_then_fail(batch, batch_id):
        job.handle(batch, batch_id)
        raise InterruptedError("stopped for the test")

    return replace(job, handle=write_then_fail)


def restarted_and_replayed(
    spark, messy_rows, messy_folder, tmp_path, make, streamed, static
):
    def build_job():
        streams = (stream_table(spark, str(tmp_path), name) for name in streamed)
        return make(
            *streams,
            *(read_table(spark, messy_folder, name) for name in static),
            str(tmp_path / "job"),
        )

    def write_inputs(part):
        for name in streamed:
            write_table(
                tmp_path, name, split_with_overlap(messy_rows[name])[part], part
            )

    write_inputs(0)
    build_job().catch_up()
    write_inputs(1)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        fail_before_commit(build_job()).catch_up()
    return build_job().catch_up()


@pytest.fixture(scope="module")
def restarted(spark, messy_rows, messy_folder, tmp_path_factory):
    """Return a future of each job's output after restart and replay. Small jobs mostly wait, so run them concurrently."""
    inputs = spark, messy_rows, messy_folder
    with ThreadPoolExecutor(5) as pool:
        return {
            job[0]: pool.submit(
                restarted_and_replayed,
                *inputs,
                tmp_path_factory.mktemp("job"),
                *job[:3],
            )
            for job in JOBS
        }


@pytest.mark.parametrize(
    ("make", "sql"),
    [(job[0], job[3]) for job in JOBS],
    ids=[job[0].__name__ for job in JOBS],
)
def test_restart_and_replay(restarted, messy_folder, make, sql):
    expected = run_sql(messy_folder, sql)
    assert_same_rows(restarted[make].result().select(*expected.column_names), expected)


@pytest.mark.parametrize("capacity", [1, 2, 5])
def test_buffers_match_sequential_message_replay(spark, capacity):
    rng = random.Random(capacity)
    buffered_rows = []
    live_rows = []
    expected = {}
    for series in range(300):
        buffer = dict.fromkeys(rng.sample(range(10), rng.randrange(capacity + 1)), -1)
        buffered_rows += [
            {"size_s": series, "start_s": start, "seq": -1} for start in buffer
        ]
        for start in rng.choices(range(10), k=rng.randrange(1, 12)):
            if start not in buffer and len(buffer) == capacity:
                del buffer[min(buffer)]
            buffer[start] = len(live_rows)
            live_rows.append({"size_s": series, "start_s": start})
        expected[series] = buffer

    double_fields = ", ".join(f"{name} DOUBLE" for name in ("start_s", *OHLCV))
    schema = f"symbol STRING, size_s INT, ts TIMESTAMP, seq BIGINT, origin STRING, {double_fields}"
    result = collect_dicts(
        buffers.apply_messages(
            make_df(spark, schema, buffered_rows),
            make_df(spark, schema, live_rows),
            capacity,
        )
    )
    assert {
        row["size_s"]: {bar["start_s"]: bar["seq"] for bar in row["bars"]}
        for row in result
    } == expected


def test_late_ticks_are_counted_and_closed_bars_are_not_updated(spark, tmp_path):
    def make_tick(seq, event_s, arrival_s):
        return {
            "seq": seq,
            "symbol": "A",
            "ts": at(event_s),
            "recv_ts": at(arrival_s),
            "price": float(seq),
        }

    batches = [
        [make_tick(1, 0, 1)],
        [make_tick(2, 30, 660), make_tick(3, 700, 700)],
        [make_tick(4, 59, 701), make_tick(4, 59, 701)],
    ]
    for part, ticks in enumerate(batches):
        write_table(tmp_path, "ticks", ticks, part)
        live_job = candles.live_bars(
            stream_table(spark, str(tmp_path), "ticks"), str(tmp_path / "live")
        )
        live_bars = live_job.catch_up()
        closed_bars = candles.closed_bars(
            stream_table(spark, str(tmp_path), "ticks"), str(tmp_path / "final")
        ).catch_up()
    assert values(live_bars, "close", "ts") == [2, 3]
    assert live_job.counters()["late_ticks"] == 1
    assert values(closed_bars, "close", "ts") == [2]


def test_interleaved_tick_files_and_failure_between_writes_produce_no_duplicates(
    spark, messy_rows, messy_folder, tmp_path, monkeypatch
):
    def build_job():
        return candles.live_bars(
            stream_table(spark, str(tmp_path), "ticks", files_per_batch=1),
            str(tmp_path / "job"),
        )

    def fail_append(*_):
        raise InterruptedError("stopped for the test")

    for part in range(3):
        write_table(tmp_path, "ticks", messy_rows["ticks"][part::3], part)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(InsertOnlyTable, "append", fail_append)
        build_job().catch_up()
    assert_same_rows(
        build_job().catch_up(), run_sql(messy_folder, streams_sql.LIVE_BARS)
    )
    n_valid_ticks = run_sql(
        messy_folder, "SELECT DISTINCT seq FROM ticks WHERE isfinite(price)"
    ).num_rows
    assert build_job().counters()["late_ticks"] == n_valid_ticks - sum(
        values(build_job().read(), "n_ticks")
    )


def make_live_candle(seq, active_id, minute, close=1.0):
    payload = {
        "active_id": active_id,
        "size": 60,
        "from": int(at(60 * minute).timestamp()),
        "close": close,
    }
    payload |= {
        "open": close - minute % 3,
        "max": close + 1 + minute % 2,
        "min": close - 3,
        "volume": minute % 7,
    }
    return {
        "seq": seq,
        "feed_id": active_id,
        "name": "candle-generated",
        "recv_ts": at(10**6),
        "msg": json.dumps(payload),
    }


@pytest.mark.parametrize(
    "make", [candles.live_indicators, buffers.candle_buffers, feeds.commission_history]
)
def test_ordered_jobs_quarantine_out_of_order_rows(spark, tmp_path, make):
    def make_message(seq, key):
        commission_json = json.dumps(
            {"active_id": key, "instrument_type": str(seq), "commission": {"value": 1}}
        )
        overrides = (
            {"name": "commission-changed", "msg": commission_json}
            if make is feeds.commission_history
            else {}
        )
        return make_live_candle(seq, key, minute=seq) | overrides

    assets = make_df(
        spark,
        "assets",
        [{"symbol": str(key), "active_id": key, "pos": key} for key in (1, 2)],
    )
    for part, rows in enumerate(
        [[(10, 1), (30, 1)], [(5, 2), (10, 1), (20, 1), (40, 1)]]
    ):
        write_table(
            tmp_path, "feed_messages", [make_message(*row) for row in rows], part
        )
        static_inputs = [] if make is candles.live_indicators else [assets]
        job = make(
            stream_table(spark, str(tmp_path), "feed_messages"),
            *static_inputs,
            str(tmp_path / "job"),
        )
        result = job.catch_up()
    assert (result.count(), values(job.set_aside.read(), "seq"), job.counters()) == (
        4,
        [20],
        {"out_of_order": 1},
    )


def test_future_dated_tick_closes_bars_only_for_its_symbol(spark, tmp_path):
    batches = [
        [("A", 0), ("B", 0), ("B", 86_400)],
        [("A", 30), ("B", 30), ("A", 60), ("A", 721)],
    ]
    for part, ticks in enumerate(batches):
        rows = [
            {
                "seq": 10 * part + index,
                "symbol": symbol,
                "ts": at(second),
                "recv_ts": at(second),
                "price": 1.0,
            }
            for index, (symbol, second) in enumerate(ticks)
        ]
        write_table(tmp_path, "ticks", rows, part)
        job = candles.closed_bars(
            stream_table(spark, str(tmp_path), "ticks"), str(tmp_path / "job")
        )
        closed_bars = [
            (row["symbol"], row["n_ticks"])
            for row in collect_dicts(job.catch_up(), "symbol", "ts")
        ]
    assert closed_bars == [("A", 2), ("A", 1), ("B", 1)]
    assert (values(job.set_aside.read(), "seq"), job.counters()) == (
        [11],
        {"out_of_order": 1},
    )


def test_live_forecasts_match_batch_forecasts(spark, tmp_path):
    closes, window_length = random_walk(520), 12
    stored = make_candles(
        [*closes[:20], *[None] * 215, *closes[235:256]]
    ) + make_candles(closes[400:], first=400)
    batches = [[5, 235, 236, 250, 249], [250, 252, *range(260, 400)], [401, 470, 519]]
    live_by_minute = {
        minute: make_live_candle(0, 1, minute, closes[minute] + 0.5)
        for batch in batches
        for minute in batch
    }
    assets = make_df(spark, "assets", [{"symbol": "ABC", "active_id": 1, "pos": 0}])
    scaler = spark.sql(
        "SELECT 'ABC' AS symbol, 60 AS size_s, 100D AS mean, 2D AS scale"
    )

    def build_job():
        messages = stream_table(spark, str(tmp_path), "feed_messages")
        history = make_df(spark, "candles", stored)
        folder = str(tmp_path / "job")
        params = WindowParams(window_length)
        return forecasts.live_forecasts(
            messages, assets, history, folder, recency_model, scaler, params
        )

    for part, minutes in enumerate(batches):
        message_rows = [
            live_by_minute[minute] | {"seq": 1_000 * part + index}
            for index, minute in enumerate(minutes)
        ]
        write_table(tmp_path, "feed_messages", message_rows, part)
        if part == 1:
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                fail_before_commit(build_job()).catch_up()
        predictions = build_job().catch_up()

    payloads = {
        at(60 * minute): json.loads(row["msg"])
        for minute, row in live_by_minute.items()
        if minute != 249
    }
    accepted = [
        stored[0] | payload | {"ts": ts, "high": payload["max"], "low": payload["min"]}
        for ts, payload in payloads.items()
    ]
    features = collect_dicts(
        build_feature_table(clean_bars(make_df(spark, "candles", accepted + stored))),
        "ts",
    )
    x = np.array([[row[name] for name in FEATURES] for row in features], np.float32)
    rows = pa.table({"pos": np.arange(len(x)), "x": as_arrow(x)})
    expected = []
    for end, row in enumerate(features):
        if row["ts"] in payloads:
            is_complete = (
                end + 1 >= window_length
                and np.isfinite(x[end + 1 - window_length : end + 1]).all()
            )
            y = (
                WindowBatch(rows, np.array([end]), window_length).score(recency_model)[
                    0
                ]
                if is_complete
                else None
            )
            actual_close = (
                features[end + 2]["close"] if end + 2 < len(features) else None
            )
            expected.append(
                pytest.approx(
                    [row["close"], end + 1, y, y and 2 * y + 100, actual_close],
                    abs=1e-4,
                )
            )
    assert [
        list(row.values())[3:] for row in collect_dicts(predictions, "end_ts")
    ] == expected


def test_stored_bars_far_from_live_bars_are_counted_but_not_featurized(
    spark, tmp_path, monkeypatch
):
    def count_and_predict(sequences, model):
        feature_row_counts.append(sequences.rows.count())
        return original_predict(sequences, model)

    feature_row_counts = []
    original_predict = forecasts.predict
    monkeypatch.setattr(forecasts, "predict", count_and_predict)
    closes = random_walk(15_000)
    minutes = [7_100, 14_990]
    stored = make_candles(closes)
    message_rows = [
        make_live_candle(minute, 1, minute, closes[minute] + 0.5) for minute in minutes
    ]
    write_table(tmp_path, "feed_messages", message_rows)
    messages = stream_table(spark, str(tmp_path), "feed_messages")
    history = make_df(spark, "candles", stored)
    assets = make_df(spark, "assets", [{"symbol": "ABC", "active_id": 1, "pos": 0}])
    scaler = spark.sql(
        "SELECT 'ABC' AS symbol, 60 AS size_s, 100D AS mean, 2D AS scale"
    )
    job = forecasts.live_forecasts(
        messages, assets, history, str(tmp_path / "job"), recency_model, scaler
    )
    predictions = collect_dicts(job.catch_up(), "end_ts")
    assert sum(feature_row_counts) < len(stored) / 3

    for minute, message in zip(minutes, message_rows):
        payload = json.loads(message["msg"])
        stored[minute] |= payload | {"high": payload["max"], "low": payload["min"]}
    features = collect_dicts(
        build_feature_table(clean_bars(make_df(spark, "candles", stored))), "ts"
    )
    x = np.array([[row[name] for name in FEATURES] for row in features], np.float32)
    windows = WindowBatch(
        pa.table({"pos": np.arange(len(x)), "x": as_arrow(x)}), np.array(minutes), 288
    )
    assert [row["y_pred"] for row in predictions] == pytest.approx(
        windows.score(recency_model)
    )
    assert [(row["n_bars"], row["actual_close"]) for row in predictions] == [
        (end + 1, closes[end + 2]) for end in minutes
    ]


def test_replies_match_orders_regardless_of_arrival_order(spark, tmp_path):
    def make_order(request_id):
        return {
            "seq": request_id,
            "feed_id": 1,
            "request_id": str(request_id),
            "product": "binary",
            "ts": at(0),
        }

    def make_reply(request_id):
        return {
            **make_order(request_id),
            "name": "option",
            "recv_ts": at(5),
            "msg": '{"id": 9}',
        }

    failures_by_batch = []
    for part, (request_ids, reply_ids) in enumerate(
        [([1, 3], [2]), ([2], []), ([], [1])]
    ):
        write_table(
            tmp_path, "order_requests", list(map(make_order, request_ids)), part
        )
        write_table(tmp_path, "feed_messages", list(map(make_reply, reply_ids)), part)
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in ("order_requests", "feed_messages")
        )
        failures_by_batch.append(
            values(
                orders.order_failures(*streams, str(tmp_path / "job")).catch_up(), "seq"
            )
        )
    assert failures_by_batch == [[1, 3], [1, 3], [3]]


def test_consumer_receives_each_deal_once(spark, messy_rows, messy_folder, tmp_path):
    for part, rows in enumerate(split_with_overlap(messy_rows["feed_messages"])):
        write_table(tmp_path, "feed_messages", rows, part)
    batches = []
    assets = read_table(spark, messy_folder, "assets")
    messages = stream_table(spark, str(tmp_path), "feed_messages", files_per_batch=1)
    job = feeds.deal_feed(
        messages,
        assets,
        str(tmp_path / "job"),
        lambda new_deals: batches.append(values(new_deals, "seq")),
    )
    deals = job.catch_up()
    assert len(batches) == 2
    assert sorted(batches[0] + batches[1]) == values(deals, "seq")


def test_messages_are_routed_to_typed_tables_by_name(spark, tmp_path):
    # Synthetic payloads; the second is truncated.
    payloads = ['{"id": 5, "status": "filled", "position_id": "x"}', '{"id": 5, "sta']
    tables = demux.FeedTables(spark, str(tmp_path))
    tables.add(
        make_df(
            spark,
            "feed_messages",
            [{"name": "order", "status": 2000, "msg": payload} for payload in payloads],
        )
    )
    columns = ("id", "status", "payload_status", F.typeof("position_id"), "position_id")
    assert tables.table("order").read().select(*columns).collect() == [
        (5, 2000, "filled", "bigint", None)
    ]
    assert values(tables.quarantine.read(), "msg") == payloads[1:]
    assert tables.quarantine_counts() == {"not JSON": 1}


def test_pathological_payloads_do_not_fail_the_job(spark, tmp_path):
    # Synthetic payloads that exercise the parser's limits.
    lone_surrogates = r'{"\ud800": 1, "\ud801": 2, "a": 3}'
    edge_cases = [
        lone_surrogates,
        r'"\ud800\u0000"',
        "1e99999999999",
        "-0.0",
        "9" * 5000,
        "[" * 900 + "]" * 900,
    ]
    payloads = [
        f'{{"active_id": {value}, "at": {value}, "ask": {value}, "candles": {value}}}'
        for value in edge_cases
    ]
    payloads += [
        f'{{"id": {value}, "win": {value}, "sum": {value}}}' for value in edge_cases
    ] + ["[" * 100_000]
    rows = [
        {"name": name, "msg": payload}
        for name in ("candles-generated", "socket-option-closed")
        for payload in payloads
    ]
    tables = demux.FeedTables(spark, str(tmp_path))
    tables.add(make_df(spark, "feed_messages", rows))
    assert [
        row["n_stored"] + row["n_quarantined"]
        for row in collect_dicts(tables.summary())
    ] == [len(payloads)] * 2
    assert tables.quarantine_counts() == {"beyond parser limits": 6}


def test_high_volume_message_type_is_read_in_size_bounded_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(demux, "_MIN_TASK_BYTES", 1_000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    session.conf.set("parquet.block.size", "16384")
    # Synthetic order messages.
    messages = session.range(6_000).selectExpr(
        "id AS seq",
        "1L AS feed_id",
        "timestamp_seconds(id) AS recv_ts",
        "'order' AS name",
        "'' AS request_id",
        "'' AS microservice_name",
        "2000 AS status",
        "to_json(struct(id, sha2(string(id), 256) AS status)) AS msg",
    )
    tables = demux.FeedTables(session, str(tmp_path))
    for batch in (messages, messages, messages.limit(0)):
        tables.add(batch)
    stored = tables.table("order").read()
    assert values(stored, "id") == list(range(6_000))
    assert (
        max(
            values(
                stored.withColumn("file", F.input_file_name()).groupBy("file").count(),
                "count",
            )
        )
        < 1_000
    )
    assert files.glob_paths(spark, get_shared_folder(session), "scratch-*") == []

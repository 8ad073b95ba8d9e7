"""DuckDB SQL for the expected results of the candle queries."""

from wickwork.queries.inputs_sql import (
    ASSET_NAMES,
    MERGED_BARS,
    STORED_BARS,
    unnest_json_array,
    finite_or_null,
    number,
    epoch_seconds,
    text,
    tick_bars,
    json_integer,
)

CLEAN_BARS = f"SELECT * FROM {STORED_BARS}"

MERGED_STORE = f"SELECT * FROM {MERGED_BARS}"


def _csv_number(column_name: str) -> str:
    field = f"trim(fields[list_position(header, '{column_name}')], ' ')"
    return f"CASE WHEN regexp_full_match({field}, '[-+.0-9eE]+') THEN {finite_or_null(f'try_cast({field} AS DOUBLE)')} END"


CSV_ROWS = rf"""
WITH files AS (
    SELECT file_name, min(line_no) AS header_no,
        list_transform(string_split(arg_min(line, line_no), ','), lambda name: trim(name, ' ')) AS header,
        regexp_extract(file_name, '(?s)^(.+)_M([0-9]+)_[0-9]+d\.csv$', ['symbol', 'minutes']) AS named
    FROM candle_csv_lines GROUP BY file_name
), usable AS (
    SELECT *, list_filter(['from', 'datetime', 'timestamp', 'time'], lambda name: list_contains(header, name))[1]
        AS clock
    FROM files
    WHERE named.symbol <> '' AND list_has_all(header, ['abertura', 'maxima', 'minima', 'fechamento', 'volume'])
), lines AS (
    SELECT *, string_split(line, ',') AS fields, trim(fields[list_position(header, clock)], ' ') AS stamp
    FROM candle_csv_lines JOIN usable USING (file_name)
    WHERE clock IS NOT NULL AND line_no > header_no AND line <> ''
), typed AS (
    SELECT file_name, line_no, named.symbol AS symbol, named.minutes::INT * 60 AS size_s,
        CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d([+-]\d\d:\d\d)?')
            THEN try_cast(if(length(stamp) = 19, stamp || '+00:00', stamp) AS TIMESTAMPTZ) END AS ts,
        {_csv_number("abertura")} AS open, {_csv_number("maxima")} AS high, {_csv_number("minima")} AS low,
        {_csv_number("fechamento")} AS close, {_csv_number("volume")} AS volume
    FROM lines
)
SELECT file_name, line_no, row_number() OVER (PARTITION BY file_name ORDER BY ts NULLS LAST, line_no) - 1 AS row_no,
    * EXCLUDE (file_name, line_no)
FROM typed"""

RECENT_BARS = f"""
SELECT symbol, size_s, ts, active_id,
    (row_number() OVER (PARTITION BY symbol, size_s ORDER BY ts DESC) - 1)::INT AS bars_back,
    open, high, low, close, volume
FROM {STORED_BARS} JOIN assets USING (symbol)
WHERE ts <= TIMESTAMPTZ '2025-06-30 12:00:00+00'
QUALIFY bars_back < 1000"""


def _last_member(key: str) -> str:
    return f"(doc -> '$.*')[-list_position(list_reverse(json_keys(doc)), '{key}')]"


# DuckDB rejects unpaired surrogates in JSON, so remap surrogate escapes to other code points before parsing.
REQUESTED_BARS = rf"""
WITH frames AS (
    SELECT DISTINCT seq, feed_id, try_cast(regexp_replace(frame, '\\u[dD][89a-fA-F]', '\\uff', 'g') AS JSON) AS doc,
        {_last_member("name")} AS name, {_last_member("request_id")} AS id, {_last_member("msg")} AS msg
    FROM feed_frames
), requests AS (
    SELECT seq, feed_id, coalesce({text("", "id")}, {json_integer("", "id")}::VARCHAR) AS request_id,
        {json_integer(".body.active_id", "msg")} AS active_id, {json_integer(".body.size", "msg", "INT")} AS size_s,
        {json_integer(".body.to", "msg")} AS end_s, {json_integer(".body.count", "msg")} AS wanted
    FROM frames WHERE {text("", "name")} = 'sendMessage' AND {text(".name", "msg")} = 'get-candles'
)
SELECT seq, feed_id, request_id, symbol, size_s, row_number() OVER (PARTITION BY seq ORDER BY ts DESC) - 1 AS bars_back,
    ts, open, high, low, close, volume
FROM requests JOIN {ASSET_NAMES} USING (active_id) JOIN {STORED_BARS} USING (symbol, size_s)
WHERE epoch(ts) <= end_s
QUALIFY bars_back < wanted"""

BACKFILL_PAGES = f"""
WITH archive AS (
    SELECT *, epoch(TIMESTAMP '2025-06-30 23:59:30')::BIGINT // size_s * size_s AS end_s,
        30 * (86400 // size_s) AS wanted
    FROM {STORED_BARS} WHERE size_s BETWEEN 1 AND 86400
), loaded AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, size_s ORDER BY ts DESC) - 1 AS back
    FROM archive WHERE ts <= to_timestamp(end_s) QUALIFY back < wanted
), pages AS (
    SELECT symbol, size_s, end_s, wanted, (back // 1000)::INT AS page_no,
        count(*) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts
    FROM loaded GROUP BY ALL
)
SELECT symbol, size_s, page_no, least(1000, wanted - 1000 * page_no)::INT AS requested,
    lag({epoch_seconds("first_ts")} - 1, 1, end_s) OVER (PARTITION BY symbol, size_s ORDER BY page_no) AS request_end_s,
    n_bars, first_ts, last_ts
FROM pages"""

FETCH_AUDIT = f"""
WITH checked AS (
    SELECT *, CASE WHEN from_s IS NULL OR from_s < 0 THEN 'no_time'
        WHEN from_s::HUGEINT + size_s > epoch(fetched_at) THEN 'unfinished' END AS flaw
    FROM wire_candles
), classed AS (
    SELECT w.symbol, w.size_s, CASE WHEN flaw IS NOT NULL THEN flaw
        WHEN row_number() OVER (PARTITION BY w.symbol, w.size_s, from_s, flaw ORDER BY seq) > 1 THEN 'repeated'
        WHEN b.ts IS NULL THEN 'new'
        WHEN b.close IS NOT DISTINCT FROM {finite_or_null("w.close")} THEN 'same' ELSE 'revised' END AS class
    FROM checked w LEFT JOIN {STORED_BARS} b
        ON w.symbol = b.symbol AND w.size_s = b.size_s AND w.from_s::HUGEINT * 1000000 = epoch_us(b.ts)
)
SELECT symbol, size_s, count(*) AS n_rows,
    count(*) FILTER (class = 'no_time') AS n_no_time, count(*) FILTER (class = 'unfinished') AS n_unfinished,
    count(*) FILTER (class = 'repeated') AS n_repeated, count(*) FILTER (class = 'new') AS n_new,
    count(*) FILTER (class = 'same') AS n_same, count(*) FILTER (class = 'revised') AS n_revised
FROM classed GROUP BY ALL"""

SERIES_COVERAGE = """
SELECT symbol, size_s, count(*) AS n_rows, count(DISTINCT ts) AS n_bars, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT ts) FILTER (ts >= TIMESTAMPTZ '2025-03-03 00:00:00+00' AND ts < TIMESTAMPTZ '2025-07-01 00:00:00+00')
        AS n_recent,
    CASE WHEN size_s > 0 THEN 120::BIGINT * (86400 // size_s) END AS expected_bars,
    n_recent / nullif(expected_bars, 0) AS coverage
FROM candles GROUP BY symbol, size_s"""

EDGE_BARS = " UNION ALL ".join(
    f"""
    SELECT symbol, size_s, '{edge}' AS edge,
        row_number() OVER (PARTITION BY symbol, size_s ORDER BY ts {sort_order})::INT AS pos,
        ts, open, high, low, close, volume
    FROM {STORED_BARS} QUALIFY pos <= 5"""
    for edge, sort_order in (("head", "ASC"), ("tail", "DESC"))
)

SESSION_GAPS = """
WITH gaps AS (
    SELECT symbol, size_s, ts + to_seconds(size_s) AS gap_start,
        lead(ts) OVER (PARTITION BY symbol, size_s ORDER BY ts) AS gap_end
    FROM (SELECT DISTINCT symbol, size_s, ts FROM candles WHERE size_s > 0)
    QUALIFY gap_end > gap_start
), sessions AS (
    SELECT DISTINCT name, unnest(schedule) AS hours FROM market_listings
)
SELECT *, ceil((epoch_us(gap_end) - epoch_us(gap_start)) / (size_s * 1e6))::BIGINT AS n_missing,
    EXISTS (
        SELECT 1 FROM sessions
        WHERE name = symbol AND hours.open < hours.close AND hours.open < epoch(gap_end)
            AND hours.close > epoch(gap_start)
    ) AS in_session
FROM gaps"""

COLOURED_CANDLES = f"""
SELECT seq, place::INT AS pos, {json_integer(".active_id")} AS active_id, {json_integer(".size", as_type="INT")} AS size_s,
    to_timestamp({json_integer("[0]", "entry")}) AS ts, {number("[1]", "entry")} AS open, {number("[3]", "entry")} AS high,
    {number("[4]", "entry")} AS low, {number("[2]", "entry")} AS close,
    CASE WHEN open < close THEN 'green' WHEN open > close THEN 'red' END AS colour
FROM {unnest_json_array("candles", ".data")}"""

FIVE_MINUTE_BARS = f"SELECT * EXCLUDE (size_s) FROM {tick_bars('300')}"

ALL_SIZE_BARS = "SELECT * FROM " + tick_bars(
    "1, 5, 10, 15, 30, 60, 120, 300, 600, 900, 1800, 3600, 7200, 14400, 28800, 43200, 86400, 604800, 2592000"
)

ROLLED_UP_BARS = f"""
SELECT symbol, size_s, target_s, to_timestamp(floor({epoch_seconds("bar_ts")} / target_s) * target_s) AS ts,
    first(open ORDER BY bar_ts) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY bar_ts) FILTER (close IS NOT NULL) AS close, sum(volume) AS volume,
    count(*) AS n_bars, count(*) = target_s // size_s AS complete
FROM (SELECT * RENAME (ts AS bar_ts), unnest([3600, 86400]) AS target_s FROM {STORED_BARS})
WHERE size_s > 0 AND target_s > size_s AND target_s % size_s = 0
GROUP BY 1, 2, 3, 4"""

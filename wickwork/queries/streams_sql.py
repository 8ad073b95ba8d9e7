"""Expected final output tables of the streaming jobs, in DuckDB SQL."""

from wickwork.queries.features_sql import build_features_sql
from wickwork.queries.inputs_sql import (
    ASSET_NAMES,
    NEW_BARS,
    QUOTED_CONTRACTS,
    STORED_BARS,
    unnest_json_object,
    messages,
    number,
    text,
    tick_bars,
    json_integer,
)
from wickwork.queries.sequences_sql import (
    FEATURE_VECTOR,
    LABEL_SCALERS,
    RECENCY_SCORE,
    scaled_cells,
)
from wickwork.queries.trades_sql import ORDER_OUTCOMES
from wickwork.sources.messages import PAYLOAD_SCHEMAS

LIVE_CANDLES = f"""
SELECT seq, recv_ts, {json_integer(".active_id")} AS active_id, {json_integer(".size", as_type="INT")} AS size_s,
    to_timestamp({json_integer(".from")}) AS ts, {number(".open")} AS open, {number(".max")} AS high, {number(".min")} AS low,
    {number(".close")} AS close, {number(".volume")} AS volume
FROM {messages("candle-generated")}"""

MESSAGE_COUNTS = f"""
SELECT name, count(*) FILTER (readable) AS n_stored, count(*) FILTER (NOT readable) AS n_quarantined,
    count(DISTINCT feed_id) FILTER (readable) AS n_feeds, max(seq) FILTER (readable) AS last_seq
FROM (SELECT DISTINCT seq, feed_id, name, coalesce(json_valid(msg), false) AS readable FROM feed_messages)
WHERE name IN {tuple(PAYLOAD_SCHEMAS)} GROUP BY name"""


def _build_buffers_sql(capacity: int, history_table: str) -> str:
    """Build a subquery of buffered bars by seeding each buffer from history and replaying its messages in order."""
    return f"""(
    WITH live AS MATERIALIZED (
        SELECT * FROM ({LIVE_CANDLES}) JOIN {ASSET_NAMES} USING (active_id) WHERE size_s IS NOT NULL AND ts IS NOT NULL
    ), sent AS (
        SELECT symbol, size_s, list([ts] ORDER BY seq) AS times, arg_min(recv_ts, seq) AS first_recv_ts FROM live
        GROUP BY ALL
    ), seeds AS (
        SELECT bars.* FROM {history_table} bars JOIN sent USING (symbol, size_s) WHERE ts <= first_recv_ts
        QUALIFY row_number() OVER (PARTITION BY symbol, size_s ORDER BY ts DESC) <= {capacity}
    ), held AS (
        SELECT symbol, size_s, unnest(list_reduce(
            list_prepend(coalesce(seeded, []), times),
            lambda buffer, bar: CASE WHEN list_has_any(buffer, bar) THEN buffer
                WHEN len(buffer) < {capacity} THEN buffer || bar ELSE list_sort(buffer)[2:] || bar END)) AS ts
        FROM sent LEFT JOIN (SELECT symbol, size_s, list(ts) AS seeded FROM seeds GROUP BY ALL) USING (symbol, size_s)
    )
    SELECT symbol, size_s, ts, seq, if(seq IS NULL, 'stored', 'live') AS origin, open, high, low, close, volume
    FROM held JOIN (SELECT * FROM live UNION ALL BY NAME SELECT * FROM seeds) USING (symbol, size_s, ts)
    QUALIFY row_number() OVER (PARTITION BY symbol, size_s, ts ORDER BY seq DESC NULLS LAST) = 1)"""


CANDLE_BUFFERS = f"SELECT * EXCLUDE (origin) FROM {_build_buffers_sql(10, f'(SELECT * FROM {STORED_BARS} WHERE false)')}"

WARM_BUFFERS = f"SELECT * EXCLUDE (seq) FROM {_build_buffers_sql(288, STORED_BARS)}"

INGESTED_BARS = f"SELECT * FROM {NEW_BARS}"

LATEST_CANDLES = f"""
SELECT symbol, * EXCLUDE (symbol, recv_ts, active_id) FROM ({LIVE_CANDLES}) JOIN {ASSET_NAMES} USING (active_id)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1"""

UNPACKED_BARS = f"""
SELECT seq, try_cast(key AS INT) AS size_s, symbol, to_timestamp({json_integer(".from", "entry")}) AS ts,
    {number(".open", "entry")} AS open, {number(".max", "entry")} AS high, {number(".min", "entry")} AS low,
    {number(".value")} AS close, {number(".volume", "entry")} AS volume,
    {json_integer(".at")} AS at_ms, {number(".ask")} AS ask, {number(".bid")} AS bid
FROM {unnest_json_object("candles-generated", ".candles")} JOIN {ASSET_NAMES} ON active_id = {json_integer(".active_id")}
WHERE regexp_full_match(key, '[1-9][0-9]{{0,8}}')
QUALIFY row_number() OVER (PARTITION BY seq, key ORDER BY place DESC) = 1"""

LIVE_BARS = "SELECT * EXCLUDE (size_s) FROM " + tick_bars(
    "60",
    keep="epoch_us(recv_ts) <= (floor(epoch_us(ts) / 6e7)::BIGINT * 60 + 660) * 1000000",
)

FINAL_BARS = f"""
SELECT * FROM ({LIVE_BARS}) bars
WHERE ts + INTERVAL 660 SECOND < (SELECT max(recv_ts) FROM ticks WHERE symbol = bars.symbol AND isfinite(price))"""

_ACCEPTED_BARS = f"""
    SELECT * FROM ({LIVE_CANDLES})
    WHERE active_id IS NOT NULL AND close IS NOT NULL AND epoch(ts) + size_s <= epoch(recv_ts)
    QUALIFY coalesce(
        ts > max(ts)
            OVER (PARTITION BY active_id, size_s ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
"""

_STORED_AND_LIVE = f"""(
    SELECT * FROM (
        SELECT * FROM ({_ACCEPTED_BARS}) JOIN {ASSET_NAMES} USING (active_id) UNION ALL BY NAME FROM {STORED_BARS})
    QUALIFY row_number() OVER (PARTITION BY symbol, size_s, ts ORDER BY seq NULLS LAST) = 1)"""

LIVE_FORECASTS = f"""
WITH bars AS MATERIALIZED (
    SELECT symbol, size_s, ts, seq, close, {FEATURE_VECTOR} AS x FROM {build_features_sql(_STORED_AND_LIVE)}
), live AS MATERIALIZED (
    SELECT symbol, size_s, ts AS end_ts, close AS last_close, row_number() OVER series AS n_bars,
        lead(close, 2) OVER series AS actual_close, sum(list_count(x)) OVER (series ROWS 287 PRECEDING) AS n_cells
    FROM bars WINDOW series AS (PARTITION BY symbol, size_s ORDER BY ts) QUALIFY seq IS NOT NULL
), {scaled_cells("bars", "(FROM live WHERE n_cells = 288 * 32)")}
SELECT symbol, size_s, end_ts, last_close, n_bars, y_pred, y_pred * scale + mean AS predicted_close, actual_close
FROM live
LEFT JOIN (SELECT symbol, size_s, end_ts, {RECENCY_SCORE} AS y_pred FROM scaled GROUP BY ALL)
    USING (symbol, size_s, end_ts)
LEFT JOIN ({LABEL_SCALERS}) USING (symbol, size_s)"""

LIVE_INDICATORS = f"""
WITH accepted AS ({_ACCEPTED_BARS}), changes AS (
    SELECT *, close - lag(close) OVER (PARTITION BY active_id, size_s ORDER BY ts) AS change FROM accepted
)
SELECT active_id, size_s, ts, close, avg(close) OVER (series ROWS 19 PRECEDING) AS sma_20,
    list_reduce(list(close) OVER series, lambda average, price: (19 * average + 2 * price) / 21) AS ema_20,
    100 * sum(greatest(change, 0)) OVER (series ROWS 13 PRECEDING)
        / nullif(sum(abs(change)) OVER (series ROWS 13 PRECEDING), 0)
        AS rsi_14
FROM changes WINDOW series AS (PARTITION BY active_id, size_s ORDER BY ts)"""

LATEST_VALUES = f"""
SELECT * FROM (
    SELECT 'mood' AS topic, {json_integer(".asset_id")}::VARCHAR AS item, seq, {number(".value")} AS value,
        NULL::VARCHAR AS top_ids
    FROM {messages("traders-mood-changed")}
    UNION ALL
    SELECT 'balance', {json_integer(".current_balance.id")}::VARCHAR, seq, {number(".current_balance.amount")}, NULL
    FROM {messages("balance-changed")}
    UNION ALL
    SELECT 'top_assets', {text(".instrument_type")}, seq, NULL,
        coalesce(array_to_string(list_transform(json_extract(doc, '$.data[*]'),
            lambda entry: {json_integer(".active_id", "entry")}), ','), '')
    FROM {messages("top-assets-updated")})
WHERE item IS NOT NULL QUALIFY row_number() OVER (PARTITION BY topic, item ORDER BY seq DESC) = 1"""

CURRENT_QUOTES = f"""
SELECT active_id, period_s, contract_id, seq, expiry_ms, ask, bid, profit FROM {QUOTED_CONTRACTS}
WHERE seq IN (SELECT max(seq) FROM option_quotes GROUP BY active_id, period_s)"""

COMMISSION_HISTORY = f"""
WITH timed AS (
    SELECT seq, feed_id, name, {text(".instrument_type")} AS instrument_type, {json_integer(".active_id")} AS active_id,
        {number(".commission.value")} AS value,
        last_value(if(name = 'timeSync', {json_integer("")}, NULL) IGNORE NULLS) OVER (PARTITION BY feed_id ORDER BY seq)
            AS server_ms
    FROM {messages("timeSync", "commission-changed")}
)
SELECT seq, feed_id, instrument_type, symbol, server_ms, try_cast(trunc(value) AS BIGINT) AS commission
FROM timed JOIN {ASSET_NAMES} USING (active_id)
WHERE name = 'commission-changed' AND instrument_type IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, instrument_type, symbol, server_ms ORDER BY seq DESC) = 1"""

LIVE_DEALS = " UNION ALL ".join(
    f"""
    SELECT seq, name, recv_ts, active_id, symbol, {text(deal_type_path)} AS deal_type,
        {json_integer(".user_id")} AS user_id, {text(".direction")} AS direction, {number(".amount")} AS amount
    FROM {messages(message_name)} JOIN {ASSET_NAMES} ON active_id = {json_integer(asset_id_path)}"""
    for message_name, asset_id_path, deal_type_path in (
        ("live-deal", ".instrument_active_id", ".instrument_type"),
        ("live-deal-binary-option-placed", ".active_id", ".option_type"),
        ("live-deal-digital-option", ".instrument_active_id", ".expiration_type"),
    )
)

ORDER_STATES = f"""
WITH opened AS (
    SELECT {json_integer(".option_id")} AS order_id, max(seq) AS opened_seq, last({number(".amount")} ORDER BY seq) AS amount
    FROM {messages("option-opened")} GROUP BY 1
), closed AS (
    SELECT {json_integer(".option_id")} AS order_id, max(seq) AS closed_seq, last({text(".result")} ORDER BY seq) AS result
    FROM {messages("option-closed")} GROUP BY 1
), positions AS (
    SELECT CASE WHEN source = 'trading' OR (source = 'digital-options' AND microservice_name = 'portfolio')
        THEN order_ids[1]
            WHEN source = 'binary-options' AND microservice_name = 'portfolio' THEN external_id END AS order_id,
        max(seq) AS position_seq, last(external_id ORDER BY seq) AS position_id, last(status ORDER BY seq) AS status
    FROM position_events GROUP BY 1
)
SELECT order_id, opened_seq, closed_seq, position_seq, amount, result, position_id, status
FROM opened FULL JOIN closed USING (order_id) FULL JOIN positions USING (order_id) WHERE order_id IS NOT NULL"""

FAILED_ORDERS = f"""
SELECT seq, feed_id, request_id, ts, product, outcome, reason
FROM ({ORDER_OUTCOMES}) JOIN order_requests USING (seq) WHERE outcome <> 'accepted'"""

"""DuckDB SQL for the expected results of the market queries."""

from wickwork.queries.inputs_sql import (
    ASSET_NAMES,
    QUOTED_CONTRACTS,
    unnest_json_array,
    finite_or_null,
    messages,
    number,
    text,
    json_integer,
)

_LISTED_SYMBOL = "if(kind IN ('binary', 'turbo'), string_split(name, '.')[2], name)"

REFRESHED_CATALOG = f"""
WITH offers AS (
    SELECT *, list_position(['seed', 'binary', 'turbo', 'crypto', 'forex', 'cfd'], source) AS precedence
    FROM (
        SELECT symbol, active_id, 'seed' AS source, 0 AS seq FROM assets
        UNION ALL SELECT {_LISTED_SYMBOL}, active_id, kind, seq FROM market_listings WHERE kind <> 'seed')
)
SELECT symbol, o.active_id, source,
    CASE WHEN a.active_id IS NULL THEN 'added' WHEN a.active_id <> o.active_id THEN 'changed' ELSE 'same' END AS change
FROM offers o LEFT JOIN assets a USING (symbol)
WHERE symbol IS NOT NULL AND o.active_id IS NOT NULL AND precedence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY precedence DESC, seq DESC) = 1"""

ASSET_USAGE = f"""
SELECT source, active_id, symbol, symbol IS NOT NULL AS known, count(*) AS n_rows
FROM (
    SELECT 'quote' AS source, active_id, seq FROM option_quotes
    UNION SELECT 'order', active_id, seq FROM order_requests
    UNION SELECT 'position', active_id, seq FROM position_events
    UNION SELECT 'candle', {json_integer(".active_id")}, seq FROM {messages("candle-generated")}
    UNION SELECT 'alert', {json_integer(".asset_id")}, seq FROM {messages("alert")}
) LEFT JOIN {ASSET_NAMES} USING (active_id)
WHERE active_id IS NOT NULL GROUP BY ALL"""


def _market_status_sql(kinds: str) -> str:
    as_of = "TIMESTAMPTZ '2025-06-27 16:00:00+00'"
    return f"""
    SELECT kind, {_LISTED_SYMBOL} AS symbol, active_id,
        CASE WHEN kind NOT IN ('binary', 'turbo')
            THEN coalesce(len(list_filter(schedule, lambda s: s.open < epoch({as_of}) AND epoch({as_of}) < s.close)) > 0,
                false)
        WHEN enabled IS NOT NULL THEN enabled AND is_suspended IS NOT TRUE END AS is_open
    FROM market_listings WHERE recv_ts <= {as_of} AND kind IN ({kinds}) AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, symbol ORDER BY seq DESC) = 1"""


MARKET_STATUS = _market_status_sql(
    "'binary', 'turbo', 'digital', 'cfd', 'forex', 'crypto'"
)

BLITZ_STATUS = _market_status_sql("'blitz'")

PAYOUT_MATRIX = f"""
SELECT symbol, max(active_id) FILTER (kind = 'turbo') AS turbo_active_id,
    max(active_id) FILTER (kind = 'binary') AS binary_active_id,
    max(payout) FILTER (kind = 'turbo') AS turbo_payout, max(payout) FILTER (kind = 'binary') AS binary_payout
FROM (
    SELECT substr(name, instr(name, '.') + 1) AS symbol, kind, active_id, (100 - {finite_or_null("commission")}) / 100 AS payout
    FROM market_listings WHERE kind IN ('turbo', 'binary') AND contains(name, '.')
    QUALIFY row_number() OVER (PARTITION BY symbol, kind ORDER BY seq DESC) = 1)
GROUP BY symbol"""

STRIKES = f"""
WITH complete AS (
    SELECT seq, {json_integer(".active_id")} AS active_id, {json_integer(".period", as_type="INT")} AS period_s,
        {json_integer(".expiration")} AS expiry_ms, {json_integer(".value", "entry")} AS strike_micro,
        (strike_micro * 0.000001)::DECIMAL(30, 6)::VARCHAR AS strike,
        {text(".call.id", "entry")} AS call_id, {text(".put.id", "entry")} AS put_id, place
    FROM {unnest_json_array("strike-list", ".strike")}
    QUALIFY bool_and(strike_micro IS NOT NULL AND call_id IS NOT NULL AND put_id IS NOT NULL) OVER (PARTITION BY seq)
)
SELECT * EXCLUDE (place) FROM complete
QUALIFY row_number() OVER (PARTITION BY seq, strike_micro ORDER BY place DESC) = 1"""

QUOTE_PROFITS = f"SELECT seq, contract_id, recv_ts, active_id, period_s, profit FROM {QUOTED_CONTRACTS}"

SPOT_PROFITS = f"""
WITH books AS (
    SELECT active_id, period_s, seq,
        list_filter(flatten(list_transform(quotes, lambda quote: quote.symbols)), lambda id: contains(id, 'SPT'))[1]
            AS contract_id
    FROM option_quotes QUALIFY row_number() OVER (PARTITION BY active_id, period_s ORDER BY seq DESC) = 1
)
SELECT books.*, profit FROM books LEFT JOIN {QUOTED_CONTRACTS} USING (seq, contract_id)"""

SPOT_PAYOUTS = f"""
WITH spots AS (
    SELECT seq, recv_ts, {json_integer(".asset_id")} AS active_id, {number(".call.ask", "entry")} AS ask
    FROM {unnest_json_array("client-price-generated", ".prices")} WHERE {text(".strike", "entry")} = 'SPT'
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY place) = 1
)
SELECT *, try_cast(trunc((100 - ask) * 100 / ask) AS BIGINT) AS payout FROM spots
WHERE active_id IS NOT NULL AND ask <> 0"""

STRIKE_LADDERS = f"""
WITH lists AS (
    SELECT * FROM ({STRIKES}) QUALIFY seq = max(seq) OVER (PARTITION BY active_id, period_s, expiry_ms)
), books AS (
    SELECT active_id, period_s, expiry_ms, max(seq) AS book FROM option_quotes GROUP BY ALL
)
SELECT lists.* EXCLUDE (seq), calls.profit AS call_profit, puts.profit AS put_profit
FROM lists JOIN books USING (active_id, period_s, expiry_ms)
JOIN {QUOTED_CONTRACTS} calls ON calls.seq = book AND calls.contract_id = call_id
JOIN {QUOTED_CONTRACTS} puts ON puts.seq = book AND puts.contract_id = put_id"""

CONTRACTS = f"""
WITH ids AS (
    SELECT contract_id, count(*) AS n_books,
        regexp_extract(contract_id, '(?s)^do(.+)([0-9]{{12}})PT([0-9]{{1,4}})M([CP])(SPT|[0-9]{{1,18}})$',
            ['symbol', 'stamp', 'duration', 'side', 'strike']) AS part
    FROM {QUOTED_CONTRACTS} GROUP BY contract_id
), decoded AS (
    SELECT contract_id, part.symbol, to_timestamp(epoch(try_strptime(part.stamp, '%Y%m%d%H%M'))) AS expiry,
        try_cast(part.duration AS INT) AS duration, if(part.side = 'C', 'call', 'put') AS side,
        try_cast(part.strike AS BIGINT) AS strike_micro
    FROM ids WHERE expiry IS NOT NULL AND part.stamp NOT LIKE '0000%'
)
SELECT contract_id, n_books, expiry IS NOT NULL AS valid, symbol, active_id, expiry, duration, side, strike_micro
FROM ids LEFT JOIN decoded USING (contract_id) LEFT JOIN assets USING (symbol)"""

ROUTED_MESSAGES = f"""
WITH switches AS (
    SELECT seq, feed_id, name = 'subscribeMessage' AS live, {text(".name")} AS topic,
        {text(".params.routingFilters.active_id")} AS active_id, {json_integer(".params.routingFilters.asset_id")} AS asset_id,
        {json_integer(".params.routingFilters.size")} AS size,
        {text(".params.routingFilters.instrument_type")} AS instrument_type
    FROM {messages("subscribeMessage", "unsubscribeMessage")}
), spells AS (
    SELECT *, lead(seq) OVER (PARTITION BY feed_id, topic, active_id, asset_id, size, instrument_type ORDER BY seq)
        AS next_seq
    FROM switches
), routed AS (
    SELECT seq, feed_id, name, {json_integer(".active_id")}::VARCHAR AS active_id, {json_integer(".asset_id")} AS asset_id,
        {json_integer(".size")} AS size, {text(".instrument_type")} AS instrument_type
    FROM {messages("candle-generated", "candles-generated", "traders-mood-changed", "commission-changed")}
)
SELECT m.seq, m.feed_id, m.name, count(*)::INT AS n_subscriptions
FROM routed m JOIN spells s ON s.feed_id = m.feed_id AND s.topic = m.name
WHERE live AND s.seq < m.seq AND (next_seq IS NULL OR next_seq > m.seq)
    AND (s.active_id IS NULL OR s.active_id = m.active_id) AND (s.asset_id IS NULL OR s.asset_id = m.asset_id)
    AND (s.size IS NULL OR s.size = m.size) AND (s.instrument_type IS NULL OR s.instrument_type = m.instrument_type)
GROUP BY ALL"""

ALERT_HITS = f"""
WITH alerts AS (
    SELECT {json_integer(".id")} AS alert_id, {json_integer(".asset_id")} AS active_id, {number(".value")} AS value,
        coalesce({json_integer(".activations")}, 1) AS activations, recv_ts AS created
    FROM {messages("alert")} WHERE alert_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY seq) = 1
), deletions AS (
    SELECT {json_integer(".id")} AS alert_id, min(recv_ts) AS deleted FROM {messages("delete-alert")} GROUP BY ALL
), bars AS (
    SELECT symbol, to_timestamp(floor(epoch_us(ts) / 6e7) * 60) AS bar_ts, min(price) AS low, max(price) AS high
    FROM ticks WHERE isfinite(price) GROUP BY ALL
)
SELECT alert_id, row_number() OVER (PARTITION BY alert_id ORDER BY bar_ts)::INT AS hit_no, symbol, value, bar_ts, low,
    high
FROM alerts LEFT JOIN deletions USING (alert_id) JOIN {ASSET_NAMES} USING (active_id) JOIN bars USING (symbol)
WHERE bar_ts >= created AND (deleted IS NULL OR bar_ts < deleted) AND value BETWEEN low AND high
QUALIFY hit_no <= activations"""

"""Expected results of the order, position and settlement queries, in DuckDB SQL."""

from wickwork.queries.features_sql import STORED_FEATURES
from wickwork.queries.inputs_sql import (
    ASSET_NAMES,
    POSITION_STATES,
    QUOTED_CONTRACTS,
    unnest_json_array,
    finite_or_null,
    unnest_json_object,
    messages,
    number,
    epoch_seconds,
    text,
    json_integer,
)
from wickwork.queries.markets_sql import SPOT_PAYOUTS

_SLOT_TIME = "if(slot < 5, (floor((t + 30) / 60) + 1 + slot) * 60, (floor((t + 300) / 900) + slot - 4) * 900)::BIGINT"

BINARY_EXPIRIES = f"""
WITH orders AS (
    SELECT seq, ts, duration, {epoch_seconds("ts")} AS t FROM order_requests WHERE product = 'binary'
), nearest AS (
    SELECT seq, to_timestamp({_SLOT_TIME}) AS expiry, slot::INT AS slot,
        if(slot < 5, 'turbo', 'binary') AS option_type, if(slot < 5, 3, 1) AS option_type_id
    FROM (SELECT *, unnest(range(55)) AS slot FROM orders WHERE duration IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY abs({_SLOT_TIME} - t - 60::BIGINT * duration), slot) = 1
)
SELECT * EXCLUDE (t) FROM orders LEFT JOIN nearest USING (seq)"""

EXPIRY_LADDERS = f"""
SELECT seq, slot::INT AS slot, to_timestamp(t) AS server_ts, if(slot < 5, slot + 1, 15 * (slot - 4))::INT AS duration,
    to_timestamp({_SLOT_TIME}) AS expiry, ({_SLOT_TIME} - t)::INT AS seconds_left
FROM (
    SELECT seq, {json_integer("")} // 1000 AS t, unnest(range(16)) AS slot
    FROM {messages("timeSync")} WHERE {json_integer("")} BETWEEN 0 AND 99999999999999)"""

DIGITAL_EXPIRIES = f"""
WITH orders AS (
    SELECT seq, active_id, symbol, duration::BIGINT AS d, {epoch_seconds("ts")} AS t,
        CASE lower(direction) WHEN 'call' THEN 'C' WHEN 'put' THEN 'P' END AS side
    FROM order_requests LEFT JOIN {ASSET_NAMES} USING (active_id) WHERE product = 'digital' AND duration > 0
), timed AS (
    SELECT *, 60 * list_filter(range((t + 90) // 60, (t + 90) // 60 + 61), lambda m: m % 60 % d = 0)[1] AS spot,
        60 * (t // 60 + d - t // 60 % 60 % d) AS listed
    FROM orders
)
SELECT seq, to_timestamp(spot) AS spot_expiry, to_timestamp(listed + if(listed - t < 10, 60 * d, 0)) AS list_expiry,
    to_timestamp(t + 60 * d) AS plain_expiry,
    'do' || symbol || strftime(make_timestamp(spot * 1000000), '%Y%m%d%H%M') || 'PT' || d || 'M' || side || 'SPT'
        AS contract_id,
    'do' || active_id || strftime(make_timestamp(spot * 1000000), 'A%Y%m%dD%H%M00T') || d || 'M' || side || 'SPT'
        AS contract_id_v2
FROM timed"""

ORDER_OUTCOMES = f"""
WITH replies AS (
    SELECT seq, feed_id, request_id, recv_ts, {json_integer(".id")} AS id, {text(".message")} AS message,
        CASE name WHEN 'option' THEN 'binary' WHEN 'digital-option-placed' THEN 'digital' ELSE 'forex' END AS product
    FROM {messages("option", "digital-option-placed", "order-placed-temp")} WHERE id IS NOT NULL OR message IS NOT NULL
)
SELECT o.seq, CASE WHEN r.seq IS NULL THEN 'timeout' WHEN id IS NULL THEN 'rejected' ELSE 'accepted' END AS outcome,
    id AS order_id, if(id IS NULL, message, NULL) AS reason, r.seq AS reply_seq,
    (epoch_us(recv_ts) - epoch_us(ts)) // 1000 AS latency_ms
FROM order_requests o LEFT JOIN replies r
    ON o.feed_id = r.feed_id AND o.request_id = r.request_id AND o.product = r.product
    AND epoch_us(recv_ts) BETWEEN epoch_us(ts) AND epoch_us(ts) + 5000000
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY recv_ts, r.seq) = 1"""

ORDER_POSITIONS = f"""
WITH digital AS (
    SELECT order_ids[1] AS order_id, arg_max(external_id, seq) AS digital_id
    FROM position_events WHERE source = 'digital-options' AND microservice_name = 'portfolio' GROUP BY ALL
), forex AS (
    SELECT {json_integer(".id")} AS order_id, last({json_integer(".position_id")} ORDER BY seq) AS forex_id
    FROM {messages("order")} WHERE status = 2000 GROUP BY 1
), linked AS (
    SELECT seq, product, order_id,
        CASE product WHEN 'binary' THEN order_id WHEN 'digital' THEN digital_id ELSE forex_id END AS position_id
    FROM ({ORDER_OUTCOMES}) JOIN order_requests USING (seq) LEFT JOIN digital USING (order_id)
    LEFT JOIN forex USING (order_id)
    WHERE outcome = 'accepted'
)
SELECT linked.*, p.seq AS event_seq, status, instrument_type, close_ts
FROM linked LEFT JOIN {POSITION_STATES} p ON external_id = position_id"""

FOREX_DEFAULTS = f"""
SELECT seq, symbol, CASE direction WHEN 'call' THEN 'buy' WHEN 'put' THEN 'sell' ELSE direction END AS side,
    if(limit_price IS NULL, 'market', 'limit') AS order_type, stop_loss IS NULL AS auto_margin_call,
    coalesce(leverage, (
        SELECT last(default_leverages[-1] ORDER BY l.seq) FROM market_listings l
        WHERE kind = 'forex' AND l.active_id = o.active_id
    ), 100) AS leverage,
    (SELECT last(max_leverage ORDER BY l.seq) FROM market_listings l
        WHERE kind = 'marginal-forex' AND contains(name, symbol))
        AS max_leverage
FROM order_requests o LEFT JOIN {ASSET_NAMES} USING (active_id) WHERE product = 'forex'"""

SCHEDULE_STATUS = """
SELECT seq, product, active_id, ts, listing_seq,
    coalesce(len(list_filter(schedule, lambda s: s.open < epoch(ts) AND epoch(ts) < s.close)) > 0, false) AS is_open
FROM (
    SELECT o.*, l.seq AS listing_seq, schedule
    FROM order_requests o LEFT JOIN market_listings l ON l.active_id = o.active_id AND recv_ts <= ts
        AND product = CASE WHEN kind = 'digital' THEN kind WHEN kind IN ('forex', 'cfd', 'crypto') THEN 'forex' END
    WHERE product IN ('digital', 'forex')
    QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY recv_ts DESC, l.seq DESC) = 1)"""

PAYOUTS_AT_ORDERS = f"""
SELECT o.seq, o.active_id, ts, coalesce(p.payout, 0) AS payout, p.seq AS payout_seq
FROM order_requests o LEFT JOIN ({SPOT_PAYOUTS}) p
    ON p.active_id = o.active_id AND epoch_us(recv_ts) BETWEEN epoch_us(ts) - 300000000 AND epoch_us(ts)
WHERE product = 'digital'
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY recv_ts DESC, p.seq DESC) = 1"""

ENTRY_QUOTES = f"""
SELECT o.seq, o.contract_id, q.seq AS quote_seq, (epoch_us(ts) - epoch_us(recv_ts)) // 1000 AS age_ms, profit
FROM (SELECT seq, contract_id, ts FROM ({DIGITAL_EXPIRIES}) JOIN order_requests USING (seq)
    WHERE contract_id IS NOT NULL) o
LEFT JOIN {QUOTED_CONTRACTS} q ON q.contract_id = o.contract_id AND recv_ts <= ts
QUALIFY row_number() OVER (PARTITION BY o.seq ORDER BY recv_ts DESC, q.seq DESC) = 1"""

INDICATORS_AT_ORDERS = f"""
SELECT seq, o.ts, o.symbol, f.ts AS bar_ts, close, sma_20, ema_20, rsi_14, support, resistance
FROM (SELECT seq, ts, symbol FROM order_requests LEFT JOIN {ASSET_NAMES} USING (active_id)) o
ASOF LEFT JOIN (SELECT *, ts + INTERVAL 300 SECOND AS closed FROM {STORED_FEATURES} WHERE size_s = 300) f
    ON o.symbol = f.symbol AND o.ts >= closed"""


def _build_amount_sql(json_path: str) -> str:
    text_expr = text(json_path)
    parsed_expr = f"CASE WHEN regexp_full_match({text_expr}, '[-+.0-9eE]+') THEN try_cast({text_expr} AS DOUBLE) END"
    return f"coalesce({number(json_path)}, {parsed_expr})"


BINARY_SETTLEMENTS = f"""
SELECT {json_integer(".id")} AS option_id, {text(".win")} AS outcome, {_build_amount_sql(".sum")} AS stake,
    CASE outcome WHEN 'equal' THEN 0 WHEN 'loose' THEN -stake ELSE {_build_amount_sql(".win_amount")} - stake END AS profit
FROM {messages("socket-option-closed")} WHERE option_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY option_id ORDER BY seq DESC) = 1"""

RECONCILED_SETTLEMENTS = f"""
WITH outcomes AS (
    SELECT {json_integer(".id", "entry")} AS option_id, last({text(".win", "entry")} ORDER BY seq, place) AS outcome
    FROM {unnest_json_array("listInfoData", "")} WHERE {json_integer(".game_state", "entry")} = 1 GROUP BY 1
), bets AS (
    SELECT try_cast(key AS BIGINT) AS option_id,
        last({number(".profit", "entry")} - {number(".deposit", "entry")} ORDER BY seq, place) AS bet_profit
    FROM {unnest_json_object("api_game_betinfo_result", ".result.data")}
    WHERE (doc -> '$.isSuccessful') = 'true' AND {text(".win", "entry")} <> '' AND regexp_full_match(key, '-?[0-9]+')
    GROUP BY 1
), lists AS (
    SELECT {json_integer(".id[0]", "entry")} AS option_id,
        last(if({text(".win", "entry")} = 'equal', 0, {number(".win_amount", "entry")} - {number(".amount", "entry")})
            ORDER BY seq, place) AS list_profit
    FROM {unnest_json_array("options", ".closed_options")} GROUP BY 1
), sockets AS (
    SELECT option_id, profit AS socket_profit FROM ({BINARY_SETTLEMENTS})
)
SELECT *, CASE WHEN list_count([bet_profit, list_profit, socket_profit]) > 1
    THEN greatest(bet_profit, list_profit, socket_profit) - least(bet_profit, list_profit, socket_profit) < 0.005 END
        AS agree
FROM outcomes FULL JOIN bets USING (option_id) FULL JOIN lists USING (option_id) FULL JOIN sockets USING (option_id)
WHERE option_id IS NOT NULL"""

DIGITAL_SETTLEMENTS = f"""
SELECT external_id, user_balance_id, instrument_type, close_reason,
    {finite_or_null("CASE close_reason WHEN 'default' THEN pnl_realized WHEN 'expired' THEN close_profit - invest END")}
        AS profit,
    {finite_or_null("pnl_realized - CASE close_reason WHEN 'default' THEN 0 WHEN 'expired' THEN raw_event.buy_amount END")}
        AS profit_v1
FROM {POSITION_STATES} WHERE source = 'digital-options' AND status = 'closed'"""

DAILY_RESULTS = f"""
WITH orders AS (
    SELECT user_balance_id, make_timestamp(epoch_us(ts))::DATE AS day, o.outcome,
        if(seq = min(seq) OVER (PARTITION BY order_id), round(profit * 100)::BIGINT, NULL) AS cents
    FROM ({ORDER_OUTCOMES}) o JOIN order_requests USING (seq) LEFT JOIN ({BINARY_SETTLEMENTS}) ON option_id = order_id
    WHERE product = 'binary'
), days AS (
    SELECT user_balance_id, day, count(*) AS n_orders, count(*) FILTER (outcome = 'accepted') AS n_accepted,
        count(*) FILTER (outcome = 'rejected') AS n_rejected, count(*) FILTER (outcome = 'timeout') AS n_timeout,
        count(cents) AS n_settled, count(*) FILTER (cents > 0) AS n_won, coalesce(sum(cents), 0)::BIGINT AS profit_cents
    FROM orders GROUP BY ALL
)
SELECT *, sum(profit_cents) OVER (PARTITION BY user_balance_id ORDER BY day)::BIGINT AS running_cents,
    n_won / nullif(n_settled, 0) AS win_rate
FROM days"""

POSITION_VALUES = f"""
WITH updates AS (
    SELECT DISTINCT seq, external_id, recv_ts, raw_event.* FROM position_events
    WHERE source = 'digital-options' AND status = 'open'
), bids AS (
    SELECT seq, recv_ts, quote.symbols[1] AS id, first({finite_or_null("quote.bid")} ORDER BY place) AS bid
    FROM (SELECT seq, recv_ts, unnest(quotes) AS quote, unnest(range(len(quotes))) AS place FROM option_quotes)
    GROUP BY 1, 2, 3 HAVING bid IS NOT NULL
), bracketed AS (
    SELECT *,
        coalesce((SELECT last(bid ORDER BY b.recv_ts, b.seq) FROM bids b
            WHERE id = lower_id AND b.recv_ts <= u.recv_ts), 0) AS a,
        coalesce((SELECT last(bid ORDER BY b.recv_ts, b.seq) FROM bids b
            WHERE id = upper_id AND b.recv_ts <= u.recv_ts), 0) AS b,
        nullif(upper_strike - lower_strike, 0) AS width
    FROM updates u
)
SELECT seq, external_id, a AS lower_bid, b AS upper_bid,
    CASE WHEN strike IS NULL OR lower_strike IS NULL OR upper_strike IS NULL THEN NULL
        WHEN strike = lower_strike THEN a
        WHEN strike < lower_strike OR strike > upper_strike THEN b + (strike - upper_strike) / abs(width) * abs(b - a)
        ELSE b + (upper_strike - strike) / width * (a - b) END AS price,
    price / nullif({finite_or_null("currency_rate")}, 0) * {finite_or_null("count")}
        - if(isfinite(buy_amount) AND isfinite(sell_amount), greatest(buy_amount, sell_amount), NULL) AS profit
FROM bracketed"""

ACCOUNTS = f"""
SELECT user_id, pos, account.id AS user_balance_id, {finite_or_null("account.amount")} AS amount, account.currency,
    CASE account.type WHEN 1 THEN 'REAL' WHEN 2 THEN 'TOURNAMENT' WHEN 4 THEN 'PRACTICE' END AS mode,
    pos IS NOT DISTINCT FROM min(pos) FILTER (account.type = 4) OVER (PARTITION BY user_id) AS is_default
FROM (SELECT user_id, unnest(balances) AS account, unnest(range(len(balances)))::INT AS pos FROM user_profiles)
WHERE account IS NOT NULL"""

OPEN_PORTFOLIO = f"""
SELECT external_id, user_balance_id, instrument_type, status, active_id, {finite_or_null("invest")} AS invest,
    count(*) OVER alike AS group_count, coalesce(sum({finite_or_null("invest")}) OVER alike, 0) AS group_invest
FROM {POSITION_STATES} WHERE status IN ('open', 'pending') AND user_balance_id IS NOT NULL
WINDOW alike AS (PARTITION BY user_balance_id, instrument_type, status)"""

RECENT_OPTIONS = f"""
SELECT user_balance_id,
    row_number() OVER (PARTITION BY user_balance_id ORDER BY open_ts DESC NULLS LAST, external_id DESC)::INT AS place,
    external_id, instrument_type, status, open_ts, {finite_or_null("invest")} AS invest,
    {finite_or_null("close_profit")} AS close_profit
FROM {POSITION_STATES} WHERE instrument_type IN ('binary-option', 'turbo-option') AND user_balance_id IS NOT NULL
QUALIFY place <= 10"""

HISTORY_PAGES = f"""
SELECT external_id, user_balance_id, instrument_type, close_ts, n // 30 * 30 AS page_offset, (n % 30 + 1)::INT AS place
FROM (
    SELECT *, row_number()
        OVER (PARTITION BY user_balance_id, instrument_type ORDER BY close_ts DESC, external_id DESC) - 1 AS n
    FROM {POSITION_STATES}
    WHERE status = 'closed' AND user_balance_id IS NOT NULL AND instrument_type IS NOT NULL
        AND close_ts >= TIMESTAMPTZ '2025-06-25 00:00:00+00')"""

LEADERBOARD = f"""
WITH totals AS (
    SELECT user_id, count(*) AS n_positions, sum(round((close_profit - invest) * 100)::BIGINT)::BIGINT AS profit_cents
    FROM {POSITION_STATES}
    WHERE status = 'closed' AND user_id IS NOT NULL AND isfinite(invest) AND isfinite(close_profit)
    GROUP BY user_id
)
SELECT user_id, user_name, country, n_positions, profit_cents, row_number() OVER world AS world_rank,
    if(country IS NULL, NULL, row_number() OVER (PARTITION BY country ORDER BY profit_cents DESC, user_id))
        AS country_rank,
    lag(user_id) OVER world AS user_above, lead(user_id) OVER world AS user_below
FROM totals LEFT JOIN user_profiles USING (user_id)
WINDOW world AS (ORDER BY profit_cents DESC, user_id)"""

COUNTRY_LEADERS = f"""
SELECT country, country_rank::INT AS country_rank, user_id, user_name, n_positions, profit_cents
FROM ({LEADERBOARD}) WHERE country_rank <= 10"""

_TRADER_COLUMNS = "t.user_id AS trader_id, t.user_name AS trader_name, t.country AS trader_country, t.profit_cents"

NEARBY_TRADERS = f"""
WITH board AS ({LEADERBOARD})
SELECT seq, r.user_id, 'world' AS scope, t.world_rank AS rank, t.world_rank - u.world_rank AS rank_offset, {_TRADER_COLUMNS}
FROM leaderboard_requests r JOIN board u USING (user_id)
JOIN board t ON abs(t.world_rank - u.world_rank) <= greatest(near_count, 0)
UNION ALL
SELECT seq, r.user_id, 'country', t.country_rank, t.country_rank - u.country_rank, {_TRADER_COLUMNS}
FROM leaderboard_requests r JOIN board u USING (user_id)
JOIN board t ON t.country = u.country AND abs(t.country_rank - u.country_rank) <= greatest(near_country_count, 0)"""

RANK_RANGES = f"""
SELECT seq, r.country AS board, if(r.country = 'Worldwide', world_rank, country_rank) AS rank, {_TRADER_COLUMNS}
FROM leaderboard_requests r JOIN ({LEADERBOARD}) t ON r.country IN ('Worldwide', t.country)
WHERE rank BETWEEN from_position AND to_position"""

ENRICHED_POSITIONS = f"""
WITH names AS (
    SELECT {json_integer(".data.active.id")} AS active_id, last({text(".data.active.name")} ORDER BY seq) AS asset_name
    FROM {messages("financial-information")} GROUP BY 1
), fees AS (
    SELECT {json_integer(".active_id")} AS active_id, last({number(".fee")} ORDER BY seq) AS overnight_fee
    FROM {messages("overnight-fee")} WHERE status = 2000 GROUP BY 1
), signals AS (
    SELECT {json_integer(".active_id")} AS active_id,
        last(if(json_type(doc, '$.indicators') = 'ARRAY', json_array_length(doc, '$.indicators'),
            NULL) ORDER BY seq)::INT
            AS n_indicators
    FROM {messages("technical-indicators")} GROUP BY 1
), presence AS (
    SELECT {json_integer(".user_id", "entry")} AS user_id, last({text(".status", "entry")} ORDER BY seq, place) AS availability
    FROM {unnest_json_array("users-availability", ".statuses")} GROUP BY 1
)
SELECT external_id, active_id, user_id, asset_name, overnight_fee, n_indicators, availability, user_name, country
FROM {POSITION_STATES}
LEFT JOIN names USING (active_id) LEFT JOIN fees USING (active_id) LEFT JOIN signals USING (active_id)
LEFT JOIN presence USING (user_id) LEFT JOIN user_profiles USING (user_id)"""

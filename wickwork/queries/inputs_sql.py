"""DuckDB SQL fragments shared by the expected-result queries."""


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def epoch_seconds(ts: str) -> str:
    """Build an expression that floors a timestamp to integer epoch seconds."""
    return f"floor(epoch_us({ts}) / 1e6)::BIGINT"


def profit_percent(ask: str) -> str:
    """Build an expression for a contract's profit percentage at the given ask price."""
    return (
        f"CASE WHEN isfinite({ask}) AND {ask} <> 0 THEN (100 - {ask}) * 100 / {ask} END"
    )


def messages(*message_names: str) -> str:
    """Build a subquery of deduplicated messages with the given names and a valid JSON payload, parsed into ``doc``."""
    quoted_names = ", ".join(f"'{name}'" for name in message_names)
    return f"""(
        SELECT DISTINCT *, try_cast(msg AS JSON) AS doc
        FROM feed_messages WHERE name IN ({quoted_names}) AND json_valid(msg))"""


def json_integer(path: str, doc: str = "doc", as_type: str = "BIGINT") -> str:
    """Build an expression that extracts a JSON integer field, or null for any other type."""
    cast_expr = f"try_cast({doc} ->> '${path}' AS {as_type})"
    return f"CASE WHEN json_type({doc}, '${path}') IN ('BIGINT', 'UBIGINT') THEN {cast_expr} END"


def number(path: str, doc: str = "doc") -> str:
    """Build an expression that extracts a JSON numeric field as a double, or null for any other type."""
    cast_expr = f"try_cast({doc} ->> '${path}' AS DOUBLE)"
    return f"CASE WHEN json_type({doc}, '${path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {cast_expr} END"


def text(path: str, doc: str = "doc") -> str:
    """Build an expression that extracts a JSON string field, or null for any other type."""
    return f"CASE WHEN json_type({doc}, '${path}') = 'VARCHAR' THEN {doc} ->> '${path}' END"


def unnest_json_array(message_name: str, path: str) -> str:
    """Build a subquery that unnests each matching message's array at ``path`` into ``entry`` and 0-based ``place``."""
    items_expr = f"json_extract(doc, '${path}[*]')"
    return f"(SELECT *, unnest({items_expr}) AS entry, unnest(range(len({items_expr}))) AS place FROM {messages(message_name)})"


def unnest_json_object(message_name: str, path: str) -> str:
    """Build a subquery that unnests each matching message's object at ``path`` into ``key`` and ``entry``."""
    keys_expr = f"json_keys(doc, '${path}')"
    return f"""(
        SELECT *, unnest({keys_expr}) AS key, unnest(json_extract(doc, '${path}.*')) AS entry,
            unnest(range(len({keys_expr}))) AS place
        FROM {messages(message_name)} WHERE json_type(doc, '${path}') = 'OBJECT')"""


def _ohlcv_columns(*source_columns: str) -> str:
    aliases = ("open", "high", "low", "close", "volume")
    return ", ".join(
        f"{finite_or_null(column)} AS {alias}"
        for column, alias in zip(source_columns, aliases)
    )


STORED_BARS = f"""(
    SELECT symbol, size_s, ts, {_ohlcv_columns("open", "high", "low", "close", "volume")}
    FROM candles QUALIFY row_number() OVER (PARTITION BY symbol, size_s, ts ORDER BY seq) = 1)"""

NEW_BARS = f"""(
    SELECT * FROM (
        SELECT symbol, size_s, to_timestamp(from_s) AS ts, {_ohlcv_columns("open", "max", "min", "close", "volume")}, seq
        FROM wire_candles WHERE from_s >= 0 AND from_s::HUGEINT + size_s <= epoch(fetched_at)
        QUALIFY row_number() OVER (PARTITION BY symbol, size_s, from_s ORDER BY seq) = 1
    ) ANTI JOIN candles USING (symbol, size_s, ts))"""

MERGED_BARS = f"""(
    SELECT *, 'stored' AS origin FROM {STORED_BARS}
    UNION ALL SELECT * EXCLUDE (seq), 'fetched' FROM {NEW_BARS})"""

ASSET_NAMES = "(SELECT active_id, first(symbol ORDER BY pos, symbol) AS symbol FROM assets GROUP BY active_id)"

POSITION_STATES = "(SELECT * FROM position_events QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY seq DESC) = 1)"

QUOTED_CONTRACTS = f"""(
    SELECT * EXCLUDE (quote), {finite_or_null("quote.ask")} AS ask, {finite_or_null("quote.bid")} AS bid,
        {profit_percent("quote.ask")} AS profit
    FROM (
        SELECT *, unnest(quote.symbols) AS contract_id
        FROM (SELECT * EXCLUDE (quotes), unnest(quotes) AS quote, unnest(range(len(quotes))) AS place
            FROM option_quotes))
    WHERE contract_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq, contract_id ORDER BY place DESC) = 1)"""


def tick_bars(bar_sizes: str, keep: str = "true") -> str:
    """Build a subquery that aggregates ticks matching the ``keep`` predicate into bars of each comma-separated size."""
    return f"""(
        SELECT symbol, size_s, to_timestamp(floor({epoch_seconds("tick_ts")} / size_s) * size_s) AS ts,
            first(price ORDER BY tick_ts, seq) AS open, max(price) AS high, min(price) AS low,
            last(price ORDER BY tick_ts, seq) AS close, coalesce(sum({finite_or_null("qty")}), 0) AS volume, count(*) AS n_ticks
        FROM (
            SELECT *, unnest([{bar_sizes}]) AS size_s
            FROM (SELECT DISTINCT seq, symbol, ts AS tick_ts, price, qty FROM ticks WHERE isfinite(price) AND {keep}))
        GROUP BY ALL)"""

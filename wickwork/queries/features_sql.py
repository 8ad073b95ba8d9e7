"""DuckDB SQL for the expected results of the feature queries, using window functions and a recursive CTE for EMAs."""

from wickwork.queries.candles_sql import CSV_ROWS
from wickwork.queries.inputs_sql import MERGED_BARS, STORED_BARS, tick_bars

SPANS = (5, 10, 20, 50, 100, 200)


def _format_per_span(template: str) -> str:
    return ", ".join(template.format(p=span, a=f"(2e0 / {span + 1})") for span in SPANS)


def _window_frame(n_rows: int | str) -> str:
    return f"OVER (series ROWS {n_rows} - 1 PRECEDING)"


_RSI = f"100 * sum(greatest(close_diff, 0)) {_window_frame(14)} / nullif(sum(abs(close_diff)) {_window_frame(14)}, 0)"
_NEXT_EMA = """
    CASE WHEN close IS NULL THEN ema_{p} WHEN ema_{p} IS NULL OR ema_{p} = close THEN close
    ELSE (pow(1 - {a}, gap + 1) * ema_{p} + {a} * close) / (pow(1 - {a}, gap + 1) + {a}) END"""


def build_features_sql(
    bars_sql: str, partition_by: str = "symbol, size_s", order_by: str = "ts"
) -> str:
    """Build a subquery that adds the 28 derived columns to the bars."""
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY {partition_by}) AS series_no, row_number() OVER series AS bar_no,
            close - lag(close) OVER series AS close_diff,
            last_value(close IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING) AS filled,
            last_value(close IGNORE NULLS) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous
        FROM {bars_sql} WINDOW series AS (PARTITION BY {partition_by} ORDER BY {order_by})
    ), averages AS (
        SELECT series_no, bar_no, 0 AS gap, {_format_per_span("close AS ema_{p}")} FROM numbered WHERE bar_no = 1
        UNION ALL
        SELECT n.series_no, n.bar_no, if(close IS NULL, gap + 1, 0), {_format_per_span(_NEXT_EMA)}
        FROM averages a JOIN numbered n ON n.series_no = a.series_no AND n.bar_no = a.bar_no + 1
    ), returns AS (
        SELECT *, CASE WHEN previous IS NULL OR (previous = 0 AND filled = 0) THEN 0
            ELSE filled / nullif(previous, 0) - 1 END AS ret
        FROM numbered
    )
    SELECT r.* EXCLUDE (series_no, bar_no, close_diff, filled, previous, ret),
        high - close AS buy_pressure, close - low AS sell_pressure,
        {_format_per_span("avg(close) " + _window_frame("{p}") + " AS sma_{p}, ema_{p}")},
        max(high) {_window_frame(20)} AS resistance, min(low) {_window_frame(20)} AS support,
        resistance - close AS dist_resistance, close - support AS dist_support,
        close_diff, {_RSI} AS rsi_14,
        avg(volume) {_window_frame(5)} AS vol_mean_5, avg(volume) {_window_frame(20)} AS vol_mean_20,
        lead(close) OVER series AS next_close,
        hour(make_timestamp(epoch_us(ts)))::INT AS hour, minute(make_timestamp(epoch_us(ts)))::INT AS minute,
        (isodow(make_timestamp(epoch_us(ts))) - 1)::INT AS weekday,
        ret, coalesce(stddev_samp(ret) {_window_frame(10)}, 0) AS volatility
    FROM returns r JOIN averages USING (series_no, bar_no)
    WINDOW series AS (PARTITION BY series_no ORDER BY bar_no))"""


STORED_FEATURES = build_features_sql(STORED_BARS)

FEATURE_TABLE = f"SELECT * FROM {STORED_FEATURES}"
MOVING_AVERAGES = f"SELECT symbol, size_s, ts, {_format_per_span('sma_{p}')}, vol_mean_5, vol_mean_20 FROM {STORED_FEATURES}"
EXPONENTIAL_AVERAGES = (
    f"SELECT symbol, size_s, ts, {_format_per_span('ema_{p}')} FROM {STORED_FEATURES}"
)
SUPPORT_RESISTANCE = f"""
SELECT symbol, size_s, ts, resistance, support, dist_resistance, dist_support FROM {STORED_FEATURES}"""
RELATIVE_STRENGTH = (
    f"SELECT symbol, size_s, ts, close_diff, rsi_14 FROM {STORED_FEATURES}"
)
RETURN_VOLATILITY = f"SELECT symbol, size_s, ts, ret, volatility FROM {STORED_FEATURES}"

CSV_FEATURES = f"SELECT * EXCLUDE (line_no) FROM {build_features_sql(f'({CSV_ROWS})', 'file_name', 'row_no')}"

EXPORTED_FEATURES = f"""
SELECT file_name[:-5] || '_transformed_20250701_000000.csv' AS export_name, * EXCLUDE (file_name, symbol, size_s)
FROM ({CSV_FEATURES})"""

REFRESHED_FEATURES = f"""
SELECT symbol, size_s, ts, origin = 'fetched' AS is_new, * EXCLUDE (symbol, size_s, ts, origin)
FROM {build_features_sql(MERGED_BARS)}
QUALIFY bool_or(is_new)
    OVER (PARTITION BY symbol, size_s ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 FOLLOWING)"""

SNAPSHOT_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{request_name}' AS request, '{version}' AS version, symbol, size_s,
        count(*) AS n_rows, max(ts) AS last_ts, arg_max(next_close, ts) AS last_label
    FROM (
        SELECT *, lead(close) OVER (PARTITION BY symbol, size_s ORDER BY ts) AS next_close
        FROM {STORED_BARS} WHERE epoch(ts) + size_s <= epoch(strptime('{version}', '%Y%m%d_%H%M%S')))
    WHERE next_close IS NOT NULL GROUP BY symbol, size_s"""
    for request_name, version in (
        ("newest", "20250701_000000"),
        ("named", "20250630_120000"),
    )
)

TICK_INDICATORS = f"""
SELECT symbol, ts, close, avg(close) {_window_frame(20)} AS sma_20, {_RSI} AS rsi_14,
    min(low) {_window_frame(20)} AS support, max(high) {_window_frame(20)} AS resistance, lead(close) OVER series AS next_close
FROM (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS close_diff FROM {tick_bars("60")})
WINDOW series AS (PARTITION BY symbol ORDER BY ts)"""

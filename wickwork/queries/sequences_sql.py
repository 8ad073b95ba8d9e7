"""Expected results of the training-window queries, in DuckDB SQL."""

from wickwork.queries.features_sql import SPANS, STORED_FEATURES

_RANGE_SCALED = (
    "open",
    "high",
    "low",
    "close",
    "buy_pressure",
    "sell_pressure",
    "close_diff",
    "resistance",
    "support",
    "dist_resistance",
    "dist_support",
    *(f"{kind}_{span}" for span in SPANS for kind in ("sma", "ema")),
)
_STANDARDIZED = ("volume", "vol_mean_5", "vol_mean_20", "ret", "volatility")
_FEATURES = (*_RANGE_SCALED, *_STANDARDIZED, "rsi_14", "hour", "minute", "weekday")

FEATURE_VECTOR = (
    f"[{', '.join(f'try_cast({name} AS FLOAT)::DOUBLE' for name in _FEATURES)}]"
)
RECENCY_SCORE = (
    "sum(list_sum(list_transform(cells, lambda cell, i: cell * i)) / (41616 * j))"
)

_WINDOWS = f"""
features AS MATERIALIZED (SELECT * FROM {STORED_FEATURES}),
labelled AS MATERIALIZED (
    SELECT symbol, size_s, ts, {FEATURE_VECTOR} AS x,
        list_count(x) < 32 AS bad, try_cast(next_close AS FLOAT) AS label
    FROM features WHERE next_close IS NOT NULL
), kept AS (
    SELECT symbol, size_s, ts AS end_ts, min(ts) OVER frame AS start_ts, lead(label) OVER series AS y_raw,
        x[4] AS last_close
    FROM labelled
    WINDOW series AS (PARTITION BY symbol, size_s ORDER BY ts),
        frame AS (PARTITION BY symbol, size_s ORDER BY ts ROWS 287 PRECEDING)
    QUALIFY count(*) OVER frame = 288 AND NOT bool_or(bad) OVER frame AND y_raw IS NOT NULL
), windows AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, size_s ORDER BY end_ts) - 1 AS window_no,
        if(window_no < 85 * count(*) OVER (PARTITION BY symbol, size_s) // 100, 'train', 'test') AS split
    FROM kept
), scaler AS (
    SELECT symbol, size_s, count(label) AS n_train, count(*) - n_train AS n_test,
        max(end_ts) FILTER (split = 'train') AS train_end_ts,
        avg(label) AS mean, if(min(label) = max(label), 1, stddev_pop(label)) AS scale
    FROM (SELECT *, if(split = 'train', y_raw::DOUBLE, NULL) AS label FROM windows)
    GROUP BY symbol, size_s HAVING n_train > 0
)"""


def scaled_cells(features_table: str, windows_table: str) -> str:
    """Build the CTEs defining ``scaled``: one row per window and feature j, with 288 scaled values in ``cells``."""
    return f"""
frames AS (
    SELECT symbol, size_s, ts AS end_ts, j, list(value) OVER frame AS raw
    FROM (SELECT symbol, size_s, ts, unnest(x) AS value, unnest(range(1, 33)) AS j FROM {features_table})
    WINDOW frame AS (PARTITION BY symbol, size_s, j ORDER BY ts ROWS 287 PRECEDING)
), spreads AS (
    SELECT *, CASE WHEN j <= 23 THEN list_min(raw) WHEN j <= 28 THEN list_avg(raw) ELSE 0 END AS centre,
        CASE WHEN j > 28 THEN [1, 23, 59, 6][j - 28] WHEN list_min(raw) = list_max(raw) THEN 'inf'::DOUBLE
            WHEN j <= 23 THEN list_max(raw) - list_min(raw) ELSE list_stddev_pop(raw) END AS spread
    FROM frames JOIN {windows_table} USING (symbol, size_s, end_ts)
), scaled AS (
    SELECT *, list_transform(raw, lambda value: (value - centre) / spread) AS cells FROM spreads
)"""


_COLUMNS = f"{_WINDOWS}, {scaled_cells('labelled', 'windows')}"

_PREPARED = f"""{_COLUMNS},
prepared AS (
    SELECT w.*, ((y_raw - mean) / scale)::FLOAT AS y
    FROM (
        SELECT symbol, size_s, end_ts, split, y_raw,
            min(list_min(cells)) AS x_min, max(list_max(cells)) AS x_max, avg(list_avg(cells)) AS x_mean
        FROM scaled GROUP BY ALL
    ) w LEFT JOIN scaler USING (symbol, size_s)
)"""

SEQUENCE_WINDOWS = f"WITH {_WINDOWS} SELECT symbol, size_s, end_ts, start_ts, window_no, split, y_raw FROM windows"

LABEL_SCALERS = f"WITH {_WINDOWS} SELECT * FROM scaler"

SCALED_WINDOWS = f"""
WITH {_COLUMNS}
SELECT symbol, size_s, end_ts, list(cells[1]::FLOAT ORDER BY j) AS x_first,
    list(cells[288]::FLOAT ORDER BY j) AS x_last,
    list(list_avg(cells)::FLOAT ORDER BY j) AS x_mean
FROM scaled GROUP BY ALL"""

PREPARED_SET = f"WITH {_PREPARED} SELECT symbol, size_s, end_ts, split, y_raw, y, x_mean FROM prepared"

DROP_AUDIT = f"""
WITH {_WINDOWS}
SELECT symbol, size_s, n_bars, coalesce(n_rows, 0) AS n_labelled, coalesce(n_bad, 0) AS n_bad_rows,
    greatest(n_labelled - 288, 0) AS n_candidates, coalesce(n_windows, 0) AS n_kept, n_candidates - n_kept AS n_dropped
FROM (SELECT symbol, size_s, count(*) AS n_bars FROM features GROUP BY ALL)
LEFT JOIN (SELECT symbol, size_s, count(*) AS n_rows, count(*) FILTER (bad) AS n_bad FROM labelled GROUP BY ALL)
    USING (symbol, size_s)
LEFT JOIN (SELECT symbol, size_s, count(*) AS n_windows FROM windows GROUP BY ALL) USING (symbol, size_s)"""

DATASET_PROFILE = f"""
WITH {_PREPARED}
SELECT symbol, size_s, split, tensor, count(*) AS n_windows, sum(n)::BIGINT AS n_values,
    if(abs(min(low)) < 1e-5, 0, min(low)) AS min_value, if(abs(max(high)) < 1e-5, 0, max(high)) AS max_value,
    if(abs(avg(mean)) < 1e-5, 0, avg(mean)) AS mean_value,
    bool_or(isnan(mean)) AS has_nan, bool_or(isinf(low) OR isinf(high)) AS has_inf
FROM (
    SELECT symbol, size_s, split, unnest(['x', 'y']) AS tensor, unnest([9216, 1]) AS n,
        unnest([x_min, y]) AS low, unnest([x_max, y]) AS high, unnest([x_mean, y]) AS mean
    FROM prepared WHERE y IS NOT NULL)
GROUP BY ALL"""

LABEL_HISTOGRAMS = f"""
WITH {_WINDOWS},
ranges AS (
    SELECT symbol, size_s, split, if(min(y_raw) = max(y_raw), 0.5e0, 0) AS margin,
        min(y_raw)::DOUBLE - margin AS lo, max(y_raw)::DOUBLE + margin AS hi
    FROM windows GROUP BY symbol, size_s, split
), counts AS (
    SELECT symbol, size_s, split, least(floor(50 * (y_raw - lo) / (hi - lo)), 49)::INT AS bin, count(*) AS n
    FROM windows JOIN ranges USING (symbol, size_s, split) GROUP BY ALL
)
SELECT symbol, size_s, split, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
    coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (symbol, size_s, split, bin)"""

RECENCY_PREDICTIONS = f"""
WITH {_COLUMNS}
SELECT symbol, size_s, end_ts, y_raw, y_pred, y_pred * scale + mean AS predicted_close
FROM (
    SELECT symbol, size_s, end_ts, y_raw, {RECENCY_SCORE} AS y_pred
    FROM scaled WHERE split = 'test' GROUP BY ALL
) JOIN scaler USING (symbol, size_s)"""

PRICE_METRICS = f"""
SELECT symbol, size_s, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
    CASE WHEN min(y_raw) < max(y_raw) THEN 1 - avg(e * e) / var_pop(y_raw) END AS r2,
    100 * avg(abs(e / nullif(y_raw, 0))) AS mae_perc, 100 * sqrt(avg(pow(e / nullif(y_raw, 0), 2))) AS rmse_perc,
    'original' AS metric_scale
FROM (SELECT *, predicted_close - y_raw AS e FROM ({RECENCY_PREDICTIONS})) GROUP BY symbol, size_s"""

NO_CHANGE_METRICS = f"""
WITH {_WINDOWS}
SELECT symbol, size_s, split, count(*) AS n, avg(if(abs(e) <= 1, e * e / 2, abs(e) - 0.5)) AS loss,
    avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) END AS r2
FROM (SELECT *, (y_raw - mean) / scale AS y, (last_close - y_raw) / scale AS e
    FROM windows JOIN scaler USING (symbol, size_s))
GROUP BY ALL"""

APPENDED_REPORT = f"""
SELECT * FROM model_reports
UNION ALL BY NAME
SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS run_ts, symbol, size_s, 'baseline_seq288' AS model_version,
    '20250701_000000' AS data_version, '{{''seq_len'': 288}}' AS params, loss, mae, rmse, r2
FROM ({NO_CHANGE_METRICS}) WHERE split = 'test'"""

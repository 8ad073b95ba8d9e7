"""DuckDB SQL for the only forecast query with a deterministic expected result."""

BEST_RUNS = r"""
WITH runs AS (
    SELECT * REPLACE (coalesce(metric_scale, 'scaled') AS metric_scale) FROM model_reports WHERE isfinite(rmse)
)
SELECT symbol, size_s, metric_scale, count(*) OVER (PARTITION BY symbol, size_s, metric_scale) AS n_runs,
    seq, run_ts, model_version, data_version, rmse,
    try_cast(regexp_extract(params, '''seq_len''\s*:\s*([+-]?\d+)\s*[,}]', 1) AS INT) AS seq_len,
    try_cast(regexp_extract(params, '''learning_rate''\s*:\s*([-+.0-9eE]+)\s*[,}]', 1) AS DOUBLE) AS learning_rate
FROM runs
QUALIFY row_number() OVER (PARTITION BY symbol, size_s, metric_scale ORDER BY rmse, seq DESC) = 1"""

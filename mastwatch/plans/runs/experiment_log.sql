WITH entries AS (
    SELECT run_id, 'run' AS kind, 'status' AS name, status AS text_value, CAST(NULL AS DOUBLE) AS num_value FROM model_runs
    UNION ALL
    SELECT run_id, 'param', entry.name, last(entry.value ORDER BY place), NULL
    FROM (SELECT run_id, unnest(params) AS entry, generate_subscripts(params, 1) AS place FROM model_runs)
    WHERE entry.name IS NOT NULL GROUP BY run_id, entry.name
    UNION ALL
    SELECT run_id, 'metric', metric, NULL, last(metric_value ORDER BY step, logged_at, metric_value)
    FROM run_metrics WHERE isfinite(metric_value) GROUP BY run_id, metric
    UNION ALL
    SELECT run_id, 'artifact', 'forecasts', NULL, count(DISTINCT target_day) FROM run_forecasts GROUP BY run_id
    UNION ALL
    SELECT run_id, 'artifact', 'scores', NULL, count(DISTINCT row_id) FROM run_scores GROUP BY run_id
)
SELECT run_id, kind, name, model, governorate, text_value, num_value FROM entries JOIN model_runs USING (run_id)

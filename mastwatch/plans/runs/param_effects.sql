-- uses: forecast_errors
WITH scored AS (
    SELECT run_id, model, sqrt(avg(error ** 2)) AS rmse FROM forecast_errors
    WHERE status = 'FINISHED' AND model IS NOT NULL AND error IS NOT NULL GROUP BY run_id, model
), settings AS (
    SELECT DISTINCT run_id, entry.name AS param_name, entry.value AS param_value
    FROM (SELECT run_id, unnest(params) AS entry FROM model_runs)
    WHERE entry.name IS NOT NULL AND entry.value IS NOT NULL
)
SELECT model, param_name, param_value, count(*) AS n_runs, avg(rmse) AS mean_rmse, min(rmse) AS best_rmse
FROM scored JOIN settings USING (run_id)
GROUP BY model, param_name, param_value

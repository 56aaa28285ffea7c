-- uses: forecast_errors
WITH points AS (
    SELECT *, round(sqrt(avg(error ** 2) OVER (PARTITION BY run_id)), 6) AS run_rmse
    FROM forecast_errors WHERE status = 'FINISHED' AND model IS NOT NULL AND error IS NOT NULL
)
SELECT governorate, model, count(DISTINCT run_id) AS n_runs, count(*) AS n_points, sqrt(avg(error ** 2)) AS rmse,
       CAST(rank() OVER (PARTITION BY governorate ORDER BY round(sqrt(avg(error ** 2)), 6)) AS INTEGER) AS rank,
       first(run_id ORDER BY run_rmse, run_id) AS best_run_id
FROM points
GROUP BY governorate, model

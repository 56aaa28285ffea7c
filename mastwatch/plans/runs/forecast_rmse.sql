-- uses: forecast_errors
SELECT run_id, model, governorate, count(*) AS n_forecasts, count(error) AS n, sqrt(avg(error ** 2)) AS rmse
FROM forecast_errors
GROUP BY run_id, model, governorate

-- uses: actuals
-- Every distinct forecast of a known run, with its error where there is one.
SELECT run_id, model, governorate, status, started_at, target_day,
       CASE WHEN isfinite(yhat) THEN yhat END AS yhat,
       CASE WHEN isfinite(yhat) THEN yhat - actual END AS error
FROM (SELECT DISTINCT *, target_day AS day FROM run_forecasts)
JOIN model_runs USING (run_id)
LEFT JOIN actuals USING (governorate, day)

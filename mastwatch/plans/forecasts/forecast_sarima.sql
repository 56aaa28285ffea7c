-- uses: seasonal_forecasts
SELECT governorate, day, CASE WHEN n_days >= 28 THEN 'ok' ELSE 'too_short' END AS status,
       CASE WHEN n_days >= 28 THEN phi END AS phi, CASE WHEN n_days >= 28 THEN intercept END AS intercept,
       CASE WHEN n_days >= 28 THEN yhat END AS yhat
FROM seasonal_forecasts
WHERE t = n_days

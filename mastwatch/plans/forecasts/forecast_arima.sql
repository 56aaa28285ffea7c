-- uses: user_series
WITH RECURSIVE changes AS (
    SELECT *, y - lag(y) OVER by_day AS change, lag(y) OVER by_day - lag(y, 2) OVER by_day AS previous
    FROM user_series WINDOW by_day AS (PARTITION BY governorate ORDER BY day)
), steps AS (
    SELECT governorate, max(day) AS day, max(n_days) >= 28 AS fitted, 0 AS horizon,
           CASE WHEN max(previous) - min(previous) > 1e-9 THEN regr_slope(change, previous) ELSE 0 END AS phi,
           regr_avgy(change, previous) - phi * avg(previous) AS intercept,
           arg_max(change, day) AS last_change, arg_max(y, day) AS yhat
    FROM changes GROUP BY governorate
    UNION ALL
    SELECT governorate, day + 1, fitted, horizon + 1, phi, intercept, intercept + phi * last_change,
           yhat + intercept + phi * last_change
    FROM steps WHERE horizon < 7
)
SELECT governorate, day, CASE WHEN fitted THEN 'ok' ELSE 'too_short' END AS status, CASE WHEN fitted THEN phi END AS phi,
       CASE WHEN fitted THEN intercept END AS intercept, CASE WHEN fitted THEN yhat END AS yhat
FROM steps
WHERE horizon > 0

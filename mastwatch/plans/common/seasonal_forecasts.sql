-- uses: user_series
-- Seasonal ARIMA(1,0,0)(0,1,0) fitted up to every day, with its forecasts of the week after.
WITH RECURSIVE changes AS (
    SELECT *, y - lag(y, 7) OVER by_day AS change, lag(y) OVER by_day - lag(y, 8) OVER by_day AS previous
    FROM user_series WINDOW by_day AS (PARTITION BY governorate ORDER BY day)
), steps AS (
    SELECT origin.governorate, origin.day, origin.t, origin.n_days, 0 AS horizon,
           CASE WHEN max(past.previous) - min(past.previous) > 1e-9 THEN regr_slope(past.change, past.previous) ELSE 0 END AS phi,
           regr_avgy(past.change, past.previous) - phi * avg(past.previous) AS intercept, origin.change AS predicted
    FROM changes origin JOIN changes past ON past.governorate = origin.governorate AND past.t <= origin.t
    GROUP BY origin.governorate, origin.day, origin.t, origin.n_days, origin.change
    UNION ALL
    SELECT governorate, day + 1, t, n_days, horizon + 1, phi, intercept, intercept + phi * predicted
    FROM steps WHERE horizon < 7
)
SELECT steps.*, week_before.y AS last_week, week_before.y + predicted AS yhat
FROM steps LEFT JOIN user_series week_before ON week_before.governorate = steps.governorate AND week_before.day = steps.day - 7
WHERE horizon > 0

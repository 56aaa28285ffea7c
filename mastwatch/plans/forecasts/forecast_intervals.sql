-- uses: seasonal_forecasts
WITH changes AS (
    SELECT *, y - lag(y, 7) OVER by_day AS change, lag(y) OVER by_day - lag(y, 8) OVER by_day AS previous
    FROM user_series WINDOW by_day AS (PARTITION BY governorate ORDER BY day)
), fits AS (
    SELECT governorate, count(*) AS pairs, sum((change - intercept - phi * previous) ** 2) AS squares,
           (arg_max(change, changes.t) - avg(previous)) ** 2 / nullif(var_pop(previous), 0) AS leverage
    FROM changes JOIN seasonal_forecasts fit USING (governorate)
    WHERE fit.t = fit.n_days AND horizon = 1 AND previous IS NOT NULL
    GROUP BY governorate
), bands AS (
    SELECT *, 1.959963984540054 AS z,
           sum(phi ** (2 * horizon - 2)) OVER ahead + (
               sum(phi ** (horizon - 1)) OVER ahead ** 2 + if(phi = 0, 0, (horizon * phi ** (horizon - 1)) ** 2 * leverage)
           ) / pairs AS growth
    FROM seasonal_forecasts LEFT JOIN fits USING (governorate)
    WHERE t = n_days WINDOW ahead AS (PARTITION BY governorate ORDER BY horizon)
), margins AS (
    SELECT *, CASE WHEN n_days >= 28 THEN sqrt(squares / (pairs - 2) * growth)
        * (z + (z ** 3 + z) / 4 / (pairs - 2) + (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96 / (pairs - 2) ** 2) END AS margin
    FROM bands
)
SELECT governorate, day, horizon, if(n_days >= 28, 'ok', 'too_short') AS status, if(n_days >= 28, yhat, NULL) AS yhat,
       yhat - margin AS low, yhat + margin AS high
FROM margins

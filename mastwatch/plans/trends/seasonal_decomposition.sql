-- uses: user_series
WITH smoothed AS (
    SELECT *, isodow(day) AS weekday,
           CASE WHEN t > 3 AND t <= n_days - 3
                THEN avg(y) OVER (PARTITION BY governorate ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) END AS trend
    FROM user_series WHERE n_days >= 28
), effects AS (
    SELECT governorate, weekday, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY governorate) AS season
    FROM smoothed GROUP BY governorate, weekday
)
SELECT governorate, day, y, trend, season, y - trend - season AS remainder
FROM smoothed JOIN effects USING (governorate, weekday)

-- uses: readings
WITH calendar AS (
    SELECT governorate, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM readings WHERE governorate IS NOT NULL GROUP BY governorate
), daily AS (
    SELECT governorate, day, count(row_id) AS n_rows, avg(avg_users) FILTER (isfinite(avg_users)) AS mean_users,
           avg(load) AS mean_load, avg(dl_user_thrput_all) FILTER (isfinite(dl_user_thrput_all)) AS mean_thrput
    FROM calendar LEFT JOIN readings USING (governorate, day)
    GROUP BY governorate, day
)
SELECT *, last_value(mean_users IGNORE NULLS) OVER (PARTITION BY governorate ORDER BY day) AS users_filled,
       avg(mean_users) OVER (PARTITION BY governorate ORDER BY day ROWS 6 PRECEDING) AS users_week
FROM daily

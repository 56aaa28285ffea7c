-- uses: actuals
-- The daily user load without gaps; t numbers the days from 1.
SELECT governorate, day,
       last_value(actual IGNORE NULLS) OVER (PARTITION BY governorate ORDER BY day) AS y,
       row_number() OVER (PARTITION BY governorate ORDER BY day) AS t,
       count(*) OVER (PARTITION BY governorate) AS n_days
FROM (SELECT governorate, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
      FROM actuals GROUP BY governorate)
LEFT JOIN actuals USING (governorate, day)

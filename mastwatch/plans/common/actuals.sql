-- uses: readings
-- The mean number of users per governorate and day.
SELECT governorate, day, avg(avg_users) AS actual
FROM readings
WHERE governorate IS NOT NULL AND day IS NOT NULL AND isfinite(avg_users)
GROUP BY ALL

-- uses: readings
-- The mean load per cell and day.
SELECT cell_name, day, avg(load) AS y
FROM readings
WHERE cell_name IS NOT NULL AND day IS NOT NULL AND load IS NOT NULL
GROUP BY ALL

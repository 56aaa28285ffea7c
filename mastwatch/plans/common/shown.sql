-- uses: readings
-- The readings in the dashboard's time range.
SELECT * FROM readings
WHERE CAST(day AS TIMESTAMP) BETWEEN TIMESTAMP '2024-05-04 17:41:50.689' AND TIMESTAMP '2024-07-15 00:00:00'

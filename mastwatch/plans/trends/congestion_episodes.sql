-- uses: readings
WITH congested AS (
    SELECT cell_name, day, max(load) AS peak,
           day - CAST(row_number() OVER (PARTITION BY cell_name ORDER BY day) AS INTEGER) AS episode
    FROM readings WHERE cell_name IS NOT NULL AND day IS NOT NULL
    GROUP BY cell_name, day HAVING max(load) >= 80
)
SELECT cell_name, min(day) AS start_day, max(day) AS end_day, CAST(count(*) AS INTEGER) AS n_days,
       max(peak) AS peak_load, first(day ORDER BY peak DESC, day) AS peak_day
FROM congested
GROUP BY cell_name, episode
HAVING count(*) >= 3

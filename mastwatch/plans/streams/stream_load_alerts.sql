-- uses: readings
SELECT cell_name, day - CAST(back AS INTEGER) AS window_start, count(*) AS n_values, avg(load) AS mean_load,
       max(load) AS max_load
FROM readings, range(7) AS offsets(back)
WHERE cell_name IS NOT NULL AND day IS NOT NULL AND load IS NOT NULL
GROUP BY cell_name, window_start
HAVING count(*) >= 5 AND round(avg(load), 6) >= 80

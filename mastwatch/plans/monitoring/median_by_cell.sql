-- uses: readings
SELECT cell_name, count(*) AS n_rows, count(load) AS n_values, median(load) AS median_load
FROM readings
WHERE cell_name IS NOT NULL
GROUP BY cell_name

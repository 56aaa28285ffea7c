-- uses: readings
SELECT cell_name, count(*) AS n_rows, median(load) AS median_load
FROM readings
WHERE (cell_name = 'CELL_0' OR regexp_full_match(cell_name, '.*_L(8|18)[A-C]')) AND NOT regexp_full_match(cell_name, 'OST.*')
GROUP BY cell_name

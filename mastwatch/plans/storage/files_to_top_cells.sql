-- uses: file_readings
WITH stored AS (
    SELECT * FROM file_readings WHERE cell_name IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), ranks AS (
    SELECT cell_name, least(6, row_number() OVER (ORDER BY round(median(load), 6) DESC NULLS LAST, cell_name)) AS rank
    FROM stored GROUP BY cell_name
)
SELECT CAST(rank AS INTEGER) AS rank, CASE WHEN rank < 6 THEN min(cell_name) END AS cell_name, rank = 6 AS is_other,
       count(*) AS n_rows, median(load) AS median_load
FROM stored JOIN ranks USING (cell_name)
GROUP BY ranks.rank

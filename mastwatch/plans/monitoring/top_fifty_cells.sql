-- uses: readings
WITH ranks AS (
    SELECT cell_name, least(51, row_number() OVER (ORDER BY round(median(load), 6) DESC NULLS LAST, cell_name)) AS rank
    FROM readings WHERE cell_name IS NOT NULL GROUP BY cell_name
)
SELECT CAST(rank AS INTEGER) AS rank, CASE WHEN rank < 51 THEN min(cell_name) END AS cell_name, rank = 51 AS is_other,
       count(*) AS n_rows, median(load) AS median_load
FROM readings JOIN ranks USING (cell_name)
GROUP BY ranks.rank

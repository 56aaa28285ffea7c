-- uses: readings
WITH ranks AS (
    SELECT governorate, cell_name, least(6, row_number() OVER (
               PARTITION BY governorate ORDER BY round(median(load), 6) DESC NULLS LAST, cell_name
           )) AS rank
    FROM readings WHERE governorate IS NOT NULL AND cell_name IS NOT NULL GROUP BY governorate, cell_name
)
SELECT governorate, CAST(rank AS INTEGER) AS rank, CASE WHEN rank < 6 THEN min(cell_name) END AS cell_name,
       rank = 6 AS is_other, count(*) AS n_rows, median(load) AS median_load
FROM readings JOIN ranks USING (governorate, cell_name)
GROUP BY governorate, ranks.rank

-- uses: shown
WITH fdd AS (
    SELECT * FROM shown WHERE duplex_mode = 'FDD'
), passing AS (
    SELECT 'bar' AS panel, 5 AS size, cell_name, load
    FROM fdd WHERE governorate IS DISTINCT FROM 'Valmerrak' AND cell_name <> 'CELL_0'
    UNION ALL
    SELECT 'table', 50, cell_name, load FROM fdd WHERE regexp_full_match(cell_name, '.*_L(8|18)[A-C]')
), ranks AS (
    SELECT panel, cell_name,
           row_number() OVER (PARTITION BY panel ORDER BY round(median(load), 6) DESC NULLS LAST, cell_name) AS rank
    FROM passing GROUP BY panel, cell_name
)
SELECT 'map' AS panel, row_id AS item, cell_name, load
FROM fdd
WHERE load >= 60 AND latitude BETWEEN 35.46067 AND 38.82259 AND longitude BETWEEN 8.4375 AND 12.65625
UNION ALL
SELECT panel, least(rank, size + 1), min(CASE WHEN rank <= size THEN cell_name END), median(load)
FROM passing JOIN ranks USING (panel, cell_name)
GROUP BY panel, least(rank, size + 1)

-- uses: shown
WITH ranks AS (
    SELECT cell_name, row_number() OVER (ORDER BY round(median(load), 6) DESC NULLS LAST, cell_name) AS rank
    FROM shown WHERE cell_name IS NOT NULL GROUP BY cell_name
)
SELECT 'map' AS panel, row_id AS item, cell_name, load
FROM shown
WHERE lat BETWEEN 35.46067 AND 38.82259 AND lon BETWEEN 8.4375 AND 12.65625
UNION ALL
SELECT panel, least(rank, size + 1), min(CASE WHEN rank <= size THEN cell_name END), median(load)
FROM shown JOIN ranks USING (cell_name), (VALUES ('bar', 5), ('table', 50)) AS panels(panel, size)
GROUP BY panel, least(rank, size + 1)

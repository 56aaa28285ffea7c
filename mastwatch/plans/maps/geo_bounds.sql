-- uses: readings
SELECT points, governorate, count(*) AS n_rows, min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
FROM readings, (VALUES ('stored'), ('measured')) AS kinds(points)
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (points = 'stored' OR NOT geo_imputed)
GROUP BY points, ROLLUP (governorate)
HAVING governorate IS NOT NULL OR grouping(governorate) = 1

-- uses: readings
SELECT day, count(*) AS n_rows, count(DISTINCT cell_name) AS n_cells,
       count(*) FILTER (lat = 0 AND lon = 0) AS n_at_origin,
       sum(dl_traffic_gb) FILTER (isfinite(dl_traffic_gb)) AS dl_traffic_gb
FROM readings
WHERE abs(lat) <= 90 AND abs(lon) <= 180
GROUP BY day

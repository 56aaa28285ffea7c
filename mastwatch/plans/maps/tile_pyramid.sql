-- uses: tiled
SELECT zoom, x, y, count(*) AS n_rows, count(DISTINCT cell_name) AS n_cells, avg(load) AS mean_load, max(load) AS max_load
FROM tiled
GROUP BY zoom, x, y

-- uses: readings, file_readings
SELECT day, rebuilt, count(*) AS n_rows, count(DISTINCT cell_name) AS n_cells, avg(load) AS mean_load
FROM (SELECT day, false AS rebuilt, cell_name, load FROM readings
      WHERE day NOT BETWEEN DATE '2024-07-18' AND DATE '2024-07-24'
      UNION ALL
      SELECT day, true, cell_name, load FROM file_readings
      WHERE day BETWEEN DATE '2024-07-18' AND DATE '2024-07-24'
        AND batch_id IN (SELECT min(batch_id) FROM kpi_files GROUP BY body))
GROUP BY day, rebuilt

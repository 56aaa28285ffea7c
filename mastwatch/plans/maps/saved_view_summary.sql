-- uses: readings
WITH points AS (
    SELECT *, epoch_us(CAST(day AS TIMESTAMP)) AS micros FROM readings
    WHERE day IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
)
SELECT view_id, count(row_id) AS n_rows, count(DISTINCT cell_name) AS n_cells, avg(load) AS mean_load, max(load) AS max_load
FROM map_views LEFT JOIN points
  ON coalesce(micros >= epoch_us(time_from), true) AND coalesce(micros <= epoch_us(time_to), true)
 AND coalesce(lat >= south, true) AND coalesce(lat <= north, true)
 AND CASE WHEN west > east THEN lon >= west OR lon <= east
          ELSE coalesce(lon >= west, true) AND coalesce(lon <= east, true) END
GROUP BY view_id

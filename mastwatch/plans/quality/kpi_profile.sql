WITH cells AS (
    SELECT row_id, column_name, value, CASE WHEN isfinite(value) THEN value END AS usable
    FROM (SELECT * EXCLUDE (received_at, date_text, enodeb_name, duplex_mode, cell_name, dl_bandwidth, tx_rx_mode,
                            enodeb_function_name, integrity, governorate) FROM cell_kpis)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT column_name, count(row_id) - count(value) AS n_null, count(value) - count(usable) AS n_nonfinite,
       count(usable) AS n_finite, count(*) FILTER (value = 0) AS n_zero, min(usable) AS min_value,
       max(usable) AS max_value, avg(usable) AS mean_value, stddev_pop(usable) AS std_value
FROM (DESCRIBE SELECT * FROM cell_kpis) LEFT JOIN cells USING (column_name)
WHERE column_type = 'DOUBLE'
GROUP BY column_name

-- uses: readings, file_readings
SELECT day, enodeb_name, local_cell_id, source, source_id, cell_name, avg_users, prb_load_dl
FROM (SELECT *, 'table' AS source, row_id AS source_id FROM readings
      UNION ALL BY NAME
      SELECT *, 'file' AS source, batch_id AS source_id FROM file_readings)
WHERE day IS NOT NULL AND enodeb_name IS NOT NULL AND isfinite(local_cell_id)
QUALIFY row_number() OVER (
    PARTITION BY day, enodeb_name, local_cell_id ORDER BY received_at DESC, source, source_id DESC, line_no DESC
) = 1

-- uses: readings
SELECT * FROM readings WHERE day IS NOT NULL AND enodeb_name IS NOT NULL AND isfinite(local_cell_id)

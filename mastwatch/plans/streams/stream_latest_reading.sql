-- uses: keyed
SELECT enodeb_name, local_cell_id, row_id, day, cell_name, lat, lon, prb_load_dl,
       count(*) OVER cell AS n_rows, min(day) OVER cell AS first_day
FROM keyed
WINDOW cell AS (PARTITION BY enodeb_name, local_cell_id)
QUALIFY row_number() OVER (cell ORDER BY day DESC, received_at DESC, row_id DESC) = 1

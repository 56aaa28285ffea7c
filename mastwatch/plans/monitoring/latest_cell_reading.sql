-- uses: readings
SELECT cell_name, row_id, day, enodeb_name, lat, lon, dl_user_thrput_all, prb_load_dl, prb_load_ul
FROM readings
WHERE cell_name IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cell_name ORDER BY day DESC, received_at DESC, row_id DESC) = 1

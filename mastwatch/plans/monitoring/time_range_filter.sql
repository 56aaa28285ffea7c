-- uses: shown
SELECT row_id, CAST(day AS TIMESTAMP) AS ts, enodeb_name, cell_name, governorate, avg_users, prb_load_dl FROM shown

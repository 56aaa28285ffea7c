SELECT row_id, cell_name, governorate, prb_load_dl, dl_user_thrput_all
FROM cell_kpis
WHERE duplex_mode = 'FDD' AND governorate IS DISTINCT FROM 'Valmerrak'
  AND prb_load_dl >= 60 AND prb_load_dl < 100 AND isfinite(dl_user_thrput_all)

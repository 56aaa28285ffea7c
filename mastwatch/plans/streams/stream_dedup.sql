SELECT date_text, enodeb_name, local_cell_id, cell_name, governorate, avg_users, prb_load_dl
FROM (SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM cell_kpis)

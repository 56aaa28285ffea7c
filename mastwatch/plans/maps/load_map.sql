-- uses: shown
WITH scale AS (
    SELECT greatest(min(load), avg(load) - 5 * stddev_pop(load)) AS lo,
           least(max(load), avg(load) + 5 * stddev_pop(load)) AS hi
    FROM shown
)
SELECT row_id, day, cell_name, enodeb_name, lat, lon, dl_user_thrput_all, prb_load_dl, prb_load_ul,
       CASE WHEN load IS NULL THEN NULL
            WHEN hi <= lo THEN 0
            ELSE least(1, greatest(0, (load - lo) / (hi - lo))) END AS severity
FROM shown, scale
WHERE lat BETWEEN 35.46067 AND 38.82259 AND lon BETWEEN 8.4375 AND 12.65625

WITH cells AS (
    SELECT row_id, governorate, unnest([1, 2, 3, 4, 5, 6]) AS place,
           unnest(['avg_users', 'prb_load_dl', 'prb_load_ul', 'dl_user_thrput_all', 'call_setup_sr', 'ul_interference']) AS feature,
           unnest([avg_users, prb_load_dl, prb_load_ul, dl_user_thrput_all, call_setup_sr, ul_interference]) AS value
    FROM cell_kpis
    WHERE governorate IS NOT NULL AND isfinite(avg_users) AND isfinite(prb_load_dl) AND isfinite(prb_load_ul)
      AND isfinite(dl_user_thrput_all) AND isfinite(call_setup_sr) AND isfinite(ul_interference)
), distances AS (
    SELECT *, CASE WHEN min(value) OVER peers = max(value) OVER peers THEN 0
                   ELSE abs(value - avg(value) OVER peers) / stddev_pop(value) OVER peers END AS z
    FROM cells WINDOW peers AS (PARTITION BY governorate, feature)
)
SELECT row_id, governorate, max(z) AS score, first(feature ORDER BY round(z, 6) DESC, place) AS feature,
       round(max(z), 6) > 5 AS is_anomaly
FROM distances
GROUP BY row_id, governorate

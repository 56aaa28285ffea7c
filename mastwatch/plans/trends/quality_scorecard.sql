-- uses: readings
SELECT governorate, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS n_rows,
       100 * sum(init_erab_succ) FILTER (erab) / nullif(sum(init_erab_succ + init_erab_fail) FILTER (erab), 0) AS erab_sr,
       100 * sum(ho_x2_succ) FILTER (x2) / nullif(sum(ho_x2_succ + ho_x2_fail) FILTER (x2), 0) AS x2_handover_sr,
       100 * sum(ho_s1_succ) FILTER (s1) / nullif(sum(ho_s1_req) FILTER (s1), 0) AS s1_handover_sr,
       sum(dl_user_thrput_all * avg_users) FILTER (speed) / nullif(sum(avg_users) FILTER (speed), 0) AS user_thrput,
       sum(dl_delay_ms * avg_users) FILTER (delay) / nullif(sum(avg_users) FILTER (delay), 0) AS user_delay_ms
FROM (SELECT *,
             isfinite(init_erab_succ) AND isfinite(init_erab_fail) AS erab,
             isfinite(ho_x2_succ) AND isfinite(ho_x2_fail) AS x2,
             isfinite(ho_s1_succ) AND isfinite(ho_s1_req) AS s1,
             isfinite(dl_user_thrput_all) AND isfinite(avg_users) AS speed,
             isfinite(dl_delay_ms) AND isfinite(avg_users) AS delay
      FROM readings WHERE governorate IS NOT NULL AND day IS NOT NULL)
GROUP BY governorate, week

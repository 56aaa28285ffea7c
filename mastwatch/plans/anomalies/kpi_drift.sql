-- uses: readings
WITH cells AS (
    SELECT governorate, feature, CASE WHEN isfinite(raw) THEN raw END AS value,
           CASE WHEN day < DATE '2024-07-01' THEN value END AS training,
           CASE WHEN day >= DATE '2024-07-01' THEN value END AS recent
    FROM (SELECT * FROM readings WHERE governorate IS NOT NULL AND day IS NOT NULL)
    UNPIVOT INCLUDE NULLS (
        raw FOR feature IN (avg_users, prb_load_dl, prb_load_ul, dl_user_thrput_all, call_setup_sr, ul_interference)
    )
), shares AS (
    SELECT *, count(training) OVER (peers ORDER BY value) / nullif(count(training) OVER peers, 0)
              - count(recent) OVER (peers ORDER BY value) / nullif(count(recent) OVER peers, 0) AS gap
    FROM cells WINDOW peers AS (PARTITION BY governorate, feature)
)
SELECT governorate, feature, count(training) AS n_training, count(recent) AS n_recent, avg(training) AS mean_training,
       avg(recent) AS mean_recent, max(abs(gap)) AS ks
FROM shares
GROUP BY governorate, feature

-- uses: logged_flags
WITH judged AS (
    SELECT logged_flags.*, call_setup_sr < 90 OR ul_interference > -105 AS faulty
    FROM logged_flags JOIN cell_kpis USING (row_id)
    WHERE model IS NOT NULL AND logged_flags.governorate IS NOT NULL AND isfinite(call_setup_sr) AND isfinite(ul_interference)
), pairs AS (
    SELECT bad.governorate, bad.model, avg((sign(bad.score - good.score) + 1) / 2) AS auc
    FROM judged bad JOIN judged good ON bad.run_id = good.run_id AND bad.faulty AND NOT good.faulty
    GROUP BY ALL
)
SELECT governorate, model, count(*) AS n_scored, count(*) FILTER (faulty) AS n_faulty,
       count(*) FILTER (flagged) AS n_flagged, count(*) FILTER (faulty AND flagged) AS n_caught,
       n_caught / nullif(n_flagged, 0) AS "precision", n_caught / nullif(n_faulty, 0) AS recall, any_value(auc) AS auc
FROM judged LEFT JOIN pairs USING (governorate, model)
GROUP BY governorate, model

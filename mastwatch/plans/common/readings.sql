-- The readings with their day, their filled coordinates and their finite load.
SELECT *,
       CASE WHEN regexp_full_match(date_text, '\d\d-\d\d-\d{4}') AND date_text NOT LIKE '%0000'
            THEN CAST(try_strptime(date_text, '%m-%d-%Y') AS DATE) END AS day,
       CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0 ELSE latitude END AS lat,
       CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0 ELSE longitude END AS lon,
       coalesce(isnan(latitude), true) OR coalesce(isnan(longitude), true) AS geo_imputed,
       CASE WHEN isfinite(prb_load_dl) THEN prb_load_dl END AS load
FROM cell_kpis

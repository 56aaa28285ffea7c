-- uses: logged_flags
WITH verdicts AS (
    SELECT governorate, row_id, bool_or(flagged) FILTER (model = 'iforest') AS forest,
           bool_or(flagged) FILTER (model = 'autoencoder') AS network
    FROM logged_flags WHERE governorate IS NOT NULL GROUP BY governorate, row_id
)
SELECT governorate, count(*) AS n_compared, count(*) FILTER (forest AND network) AS n_both,
       count(*) FILTER (forest AND NOT network) AS n_forest_only,
       count(*) FILTER (network AND NOT forest) AS n_autoencoder_only,
       count(*) FILTER (NOT forest AND NOT network) AS n_neither, n_both / nullif(n_compared - n_neither, 0) AS jaccard
FROM verdicts
WHERE forest IS NOT NULL AND network IS NOT NULL
GROUP BY governorate

-- uses: logged_flags, readings
SELECT cell_name, count(DISTINCT row_id) AS n_scored, count(DISTINCT row_id) FILTER (flagged) AS n_flagged,
       CAST(count(DISTINCT model) FILTER (flagged) AS INTEGER) AS n_models, max(day) FILTER (flagged) AS last_day,
       CAST(rank() OVER (ORDER BY count(DISTINCT row_id) FILTER (flagged) DESC) AS INTEGER) AS rank
FROM logged_flags JOIN readings USING (row_id)
WHERE model IS NOT NULL AND cell_name IS NOT NULL
GROUP BY cell_name
HAVING bool_or(flagged)

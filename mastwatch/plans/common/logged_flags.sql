-- The distinct finite scores of finished runs, flagged if in their run's top twentieth.
SELECT run_id, model, governorate, row_id, score,
       row_number() OVER (PARTITION BY run_id ORDER BY score DESC, row_id)
           <= ceil(count(*) OVER (PARTITION BY run_id) / 20) AS flagged
FROM (SELECT DISTINCT * FROM run_scores WHERE isfinite(score))
JOIN model_runs USING (run_id)
WHERE status = 'FINISHED'

WITH logged AS (
    SELECT * FROM run_metrics WHERE isfinite(metric_value)
    QUALIFY row_number() OVER (PARTITION BY run_id, metric, step ORDER BY logged_at DESC, metric_value DESC) = 1
), curves AS (
    SELECT run_id, count(*) AS n_steps, first(step ORDER BY metric_value, step) AS best_step,
           min(metric_value) AS best_val_loss, arg_max(metric_value, step) AS final_val_loss
    FROM logged WHERE metric = 'val_loss' GROUP BY run_id
)
SELECT run_id, model, status, n_steps, best_step, best_val_loss, final_val_loss,
       count(*) FILTER (metric = 'val_loss' AND step > best_step) AS steps_after_best,
       max(metric_value) FILTER (metric = 'loss' AND step = best_step) AS loss_at_best
FROM curves JOIN model_runs USING (run_id) JOIN logged USING (run_id)
GROUP BY run_id, model, status, n_steps, best_step, best_val_loss, final_val_loss

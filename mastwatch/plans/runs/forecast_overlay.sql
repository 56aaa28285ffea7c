-- uses: forecast_errors
WITH newest AS (
    SELECT governorate, target_day AS day, model, yhat FROM forecast_errors
    WHERE status = 'FINISHED' AND governorate IS NOT NULL AND yhat IS NOT NULL
      AND model IN ('arima', 'sarima', 'additive', 'lstm')
    QUALIFY row_number() OVER (PARTITION BY governorate, target_day, model ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT governorate, day, actual, max(yhat) FILTER (model = 'arima') AS arima, max(yhat) FILTER (model = 'sarima') AS sarima,
       max(yhat) FILTER (model = 'additive') AS additive, max(yhat) FILTER (model = 'lstm') AS lstm
FROM newest LEFT JOIN actuals USING (governorate, day)
GROUP BY governorate, day, actual

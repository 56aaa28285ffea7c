-- uses: seasonal_forecasts
SELECT governorate, model, horizon, count(*) AS n_origins,
       sqrt(avg((CASE model WHEN 'sarima' THEN yhat ELSE last_week END - y) ** 2)) AS rmse
FROM seasonal_forecasts origin JOIN user_series USING (governorate, day),
     (VALUES ('seasonal_naive'), ('sarima')) AS models(model)
WHERE origin.t >= 28 AND origin.t % 7 = 0 AND origin.t + 7 <= origin.n_days
GROUP BY governorate, model, horizon

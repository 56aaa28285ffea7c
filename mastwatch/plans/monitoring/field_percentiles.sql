-- uses: shown
SELECT unnest([50, 75, 90, 95, 99]) AS "percent", count(load) AS n,
       unnest(quantile_cont(load, [0.5, 0.75, 0.9, 0.95, 0.99])) AS load
FROM shown

-- uses: readings
SELECT governorate, day, count(*) AS n_rows, avg(avg_users) FILTER (isfinite(avg_users)) AS mean_users,
       avg(load) AS mean_load, max(load) AS max_load,
       sum(total_traffic_gb) FILTER (isfinite(total_traffic_gb)) AS traffic_gb,
       make_timestamp(epoch_us(max(received_at))) AS last_received
FROM readings
WHERE governorate IS NOT NULL AND day IS NOT NULL
GROUP BY governorate, day

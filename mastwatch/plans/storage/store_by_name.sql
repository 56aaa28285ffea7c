-- uses: readings
WITH loads AS (
    SELECT CASE WHEN epoch(received_at) < epoch(DATE '2024-06-01') THEN 'a'
                WHEN epoch(received_at) < epoch(DATE '2024-07-01') THEN 'b' ELSE 'c' END AS load_name,
           count(*) AS n_rows, count(*) FILTER (day BETWEEN '2024-05-05' AND '2024-07-15') AS n_in_range,
           count(DISTINCT day) AS n_days, sum(dl_traffic_gb) FILTER (isfinite(dl_traffic_gb)) AS dl_traffic_gb
    FROM readings
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    GROUP BY ALL
), stages AS (
    SELECT unnest([1, 2, 3, 4, 5, 6]) AS stage, *
    FROM (VALUES ('a', 2), ('b', 5), ('c', 4)) AS finished(load_name, finished_in)
)
SELECT stage, stages.load_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_in_range, 0) AS n_in_range,
       coalesce(n_days, 0) AS n_days, dl_traffic_gb
FROM stages LEFT JOIN loads ON loads.load_name = stages.load_name AND stage >= finished_in

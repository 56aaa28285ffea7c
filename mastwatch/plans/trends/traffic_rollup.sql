-- uses: keyed
WITH counted AS (
    SELECT *, CAST(date_trunc('month', day) AS DATE) AS month FROM keyed
    QUALIFY row_number() OVER (PARTITION BY day, enodeb_name, local_cell_id ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT month,
       CASE grouping(governorate, enodeb_name, cell_name)
            WHEN 0 THEN 'cell' WHEN 1 THEN 'site' WHEN 3 THEN 'governorate' ELSE 'network' END AS level,
       governorate, enodeb_name, cell_name, count(*) AS n_rows,
       sum(dl_traffic_gb) FILTER (isfinite(dl_traffic_gb)) AS dl_gb,
       sum(ul_traffic_gb) FILTER (isfinite(ul_traffic_gb)) AS ul_gb,
       sum(volte_traffic_gb) FILTER (isfinite(volte_traffic_gb)) AS volte_gb
FROM counted
GROUP BY month, ROLLUP (governorate, enodeb_name, cell_name)

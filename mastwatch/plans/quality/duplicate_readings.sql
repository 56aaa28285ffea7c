-- uses: keyed
WITH versions AS (
    SELECT day, enodeb_name, local_cell_id, count(*) AS n_versions
    FROM (SELECT DISTINCT * EXCLUDE (row_id, received_at) FROM keyed)
    GROUP BY ALL
)
SELECT day, enodeb_name, local_cell_id, count(*) AS n_rows, n_versions,
       CASE n_versions WHEN 1 THEN 'resent' ELSE 'corrected' END AS kind,
       first(row_id ORDER BY received_at, row_id) AS first_row_id,
       last(row_id ORDER BY received_at, row_id) AS last_row_id
FROM keyed JOIN versions USING (day, enodeb_name, local_cell_id)
GROUP BY day, enodeb_name, local_cell_id, n_versions
HAVING count(*) > 1

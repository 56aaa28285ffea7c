-- uses: readings
SELECT enodeb_name,
       CAST(row_number() OVER (PARTITION BY enodeb_name ORDER BY day DESC, received_at DESC, row_id DESC) AS INTEGER) AS recency,
       row_id, day, cell_name, prb_load_dl
FROM readings
WHERE enodeb_name IS NOT NULL AND day IS NOT NULL
QUALIFY recency <= 3

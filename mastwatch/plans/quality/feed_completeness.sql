-- uses: readings
WITH arrived AS (
    SELECT *, CAST(make_timestamp(epoch_us(received_at)) AS DATE) - day AS delay
    FROM readings WHERE governorate IS NOT NULL AND day IS NOT NULL
), calendar AS (
    SELECT governorate, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM arrived GROUP BY governorate
)
SELECT governorate, day, count(row_id) AS n_rows,
       count(DISTINCT (enodeb_name, local_cell_id)) FILTER (enodeb_name IS NOT NULL AND isfinite(local_cell_id)) AS n_cells,
       count(*) FILTER (delay > 1) AS n_late, CAST(max(delay) AS INTEGER) AS max_delay,
       count(row_id) FILTER (integrity IS DISTINCT FROM '100%') AS n_incomplete
FROM calendar LEFT JOIN arrived USING (governorate, day)
GROUP BY governorate, day

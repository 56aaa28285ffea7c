-- uses: readings
WITH calendar AS (
    SELECT cell_name,
           CAST(unnest(generate_series(min(day), (SELECT max(day) FROM readings), INTERVAL 1 DAY)) AS DATE) AS day
    FROM readings WHERE cell_name IS NOT NULL GROUP BY cell_name
), silent AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY cell_name ORDER BY day) AS INTEGER) AS stretch
    FROM calendar ANTI JOIN readings USING (cell_name, day)
)
SELECT cell_name, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS n_days,
       max(day) = (SELECT max(day) FROM readings) AS ongoing
FROM silent
GROUP BY cell_name, stretch

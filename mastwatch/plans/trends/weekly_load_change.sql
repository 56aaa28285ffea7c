-- uses: readings
WITH weekly AS (
    SELECT cell_name, CAST(date_trunc('week', day) AS DATE) AS week, count(*) AS n_values, median(load) AS median_load
    FROM readings WHERE cell_name IS NOT NULL AND day IS NOT NULL AND load IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT this.*, round(this.median_load - previous.median_load, 6) AS load_change
    FROM weekly this LEFT JOIN weekly previous ON previous.cell_name = this.cell_name AND previous.week = this.week - 7
)
SELECT *, CASE WHEN load_change IS NOT NULL
               THEN CAST(rank() OVER (PARTITION BY week ORDER BY load_change DESC NULLS LAST) AS INTEGER) END AS rise_rank
FROM changes

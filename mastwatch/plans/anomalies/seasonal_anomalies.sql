-- uses: readings
WITH daily AS (
    SELECT cell_name, day, avg(avg_users) AS users FROM readings
    WHERE cell_name IS NOT NULL AND day IS NOT NULL AND isfinite(avg_users) GROUP BY ALL
), judged AS (
    SELECT this.cell_name, this.day, this.users, median(earlier.users) AS baseline, this.users / baseline AS ratio
    FROM daily this JOIN daily earlier ON earlier.cell_name = this.cell_name AND this.day - earlier.day IN (7, 14, 21, 28)
    GROUP BY this.cell_name, this.day, this.users
    HAVING count(*) >= 3 AND baseline > 0
)
SELECT *, CASE WHEN ratio < 1 THEN 'drop' ELSE 'surge' END AS kind
FROM judged
WHERE round(ratio, 6) NOT BETWEEN 0.5 AND 2

-- uses: readings
WITH RECURSIVE daily AS (
    SELECT cell_name, day, avg(load) AS y FROM readings
    WHERE cell_name IS NOT NULL AND day IS NOT NULL AND load IS NOT NULL GROUP BY ALL
), series AS (
    SELECT cell_name, day + CAST(unnest(range(gap)) AS INTEGER) AS day, y
    FROM (SELECT *, coalesce(lead(day) OVER (PARTITION BY cell_name ORDER BY day) - day, 1) AS gap FROM daily)
), changes AS MATERIALIZED (
    SELECT *, avg(change) OVER cell AS drift, greatest(max(abs(y)) OVER cell, 1e-300) AS scale,
           (change - drift) / scale AS z
    FROM (SELECT *, y - lag(y, 7) OVER (PARTITION BY cell_name ORDER BY day) AS change FROM series)
    WINDOW cell AS (PARTITION BY cell_name)
), pairs AS MATERIALIZED (
    SELECT now.cell_name, now.day, now.z, back, earlier.z AS earlier
    FROM (SELECT *, CAST(unnest(range(22)) AS INTEGER) AS back FROM changes) now
    LEFT JOIN changes earlier ON earlier.cell_name = now.cell_name AND earlier.day = now.day - back
), covariances AS (
    SELECT cell_name, list(total ORDER BY back) AS c
    FROM (SELECT cell_name, back, coalesce(sum(z * earlier), 0) AS total FROM pairs GROUP BY ALL) GROUP BY ALL
), levinson(cell_name, c, k, a, variance) AS (
    SELECT cell_name, c, 0, []::DOUBLE[], c[1] * 1.001 + 1e-18 FROM covariances
    UNION ALL
    SELECT cell_name, c, k + 1, list_append([a[i] - partial * a[k + 1 - i] FOR i IN range(1, k + 1)], partial),
           variance * (1 - partial * partial)
    FROM (SELECT *, (c[k + 2] - coalesce(list_sum([a[i] * c[k + 2 - i] FOR i IN range(1, k + 1)]), 0)) / variance AS partial
          FROM levinson WHERE k < 21)
), long_fits AS MATERIALIZED (
    SELECT cell_name, a FROM levinson WHERE k = 21
), shocks AS (
    SELECT cell_name, day, IF(count(earlier) = 22, sum(IF(back = 0, 1, -a[back]) * earlier), NULL) AS shock
    FROM pairs JOIN long_fits USING (cell_name) GROUP BY ALL
), days AS MATERIALIZED (
    SELECT *, lag(z) OVER cell AS u, lag(shock, 7) OVER cell AS v
    FROM changes JOIN shocks USING (cell_name, day) WINDOW cell AS (PARTITION BY cell_name ORDER BY day)
), fits AS (
    SELECT cell_name, sum(u * u) * 1.001 + 1e-18 AS uu, sum(v * v) * 1.001 + 1e-18 AS vv, sum(u * v) AS uv,
           (vv * sum(u * z) - uv * sum(v * z)) / (uu * vv - uv * uv) AS phi,
           (uu * sum(v * z) - uv * sum(u * z)) / (uu * vv - uv * uv) AS theta
    FROM days WHERE v IS NOT NULL GROUP BY cell_name HAVING count(*) >= 14
), models AS MATERIALIZED (
    SELECT *, CASE WHEN abs(phi) < 1 THEN 'ok' WHEN phi IS NOT NULL THEN 'long_ar' ELSE 'too_short' END AS status
    FROM (SELECT cell_name, max(day) AS last_day, any_value(drift) AS drift, any_value(scale) AS scale,
                 list(y ORDER BY day DESC) AS ys, list(z ORDER BY day DESC) AS zs, list(shock ORDER BY day DESC) AS es
          FROM days GROUP BY ALL)
    JOIN long_fits USING (cell_name) LEFT JOIN fits USING (cell_name)
), paths(cell_name, horizon, path) AS (
    SELECT cell_name, 0, zs FROM models
    UNION ALL
    SELECT cell_name, horizon + 1,
           list_prepend(CASE status WHEN 'ok' THEN phi * path[1] + theta * es[7 - horizon]
                                    WHEN 'long_ar' THEN list_sum([a[i] * path[i] FOR i IN range(1, 22)]) END, path)
    FROM paths JOIN models USING (cell_name) WHERE horizon < 7
)
SELECT cell_name, last_day + horizon AS day, status, IF(status = 'ok', phi, NULL) AS phi,
       IF(status = 'ok', theta, NULL) AS seasonal_theta, path[1] * scale + drift + ys[8 - horizon] AS yhat
FROM paths JOIN models USING (cell_name) WHERE horizon > 0

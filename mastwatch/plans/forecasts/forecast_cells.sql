-- uses: cell_days
WITH centred AS (
    SELECT cell_name, day, isodow(day) AS weekday, y, day - DATE '1970-01-01' AS x,
           avg(y) OVER same_weekday AS mean_y, avg(day - DATE '1970-01-01') OVER same_weekday AS mean_x
    FROM cell_days WINDOW same_weekday AS (PARTITION BY cell_name, isodow(day))
), ahead AS (
    SELECT cell_name, CAST(count(*) AS INTEGER) AS n_days,
           sum((x - mean_x) * (y - mean_y)) / sum((x - mean_x) ** 2) AS slope,
           max(day) + unnest([1, 2, 3, 4, 5, 6, 7]) AS future_day
    FROM centred GROUP BY cell_name HAVING count(*) >= 28 AND count(DISTINCT weekday) = 7
)
SELECT ahead.cell_name, future_day AS day, n_days, slope,
       mean_y + slope * (future_day - DATE '1970-01-01' - mean_x) AS yhat, round(yhat, 6) >= 80 AS overloaded
FROM ahead JOIN (SELECT DISTINCT cell_name, weekday, mean_x, mean_y FROM centred) AS levels
  ON levels.cell_name = ahead.cell_name AND weekday = isodow(future_day)

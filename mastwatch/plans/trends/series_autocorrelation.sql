-- uses: cell_days
WITH cells AS (
    SELECT cell_name, avg(y) AS mean, count(*) * var_pop(y) AS squares, round(min(y), 6) < round(max(y), 6) AS varies
    FROM cell_days GROUP BY cell_name HAVING count(*) >= 28
), pairs AS (
    SELECT a.cell_name, b.day - a.day AS lag, a.y AS first_y, b.y AS second_y
    FROM cell_days a JOIN cell_days b ON a.cell_name = b.cell_name AND b.day - a.day BETWEEN 1 AND 14
)
SELECT cell_name, CAST(lag AS INTEGER) AS lag, count(first_y) AS n_pairs,
       CASE WHEN varies THEN sum((first_y - mean) * (second_y - mean)) / squares END AS acf
FROM (SELECT *, unnest(range(1, 15)) AS lag FROM cells) AS wanted
LEFT JOIN pairs USING (cell_name, lag)
GROUP BY cell_name, wanted.lag, varies, squares

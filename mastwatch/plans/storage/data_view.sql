-- uses: shown
SELECT governorate, count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day
FROM shown
WHERE lat BETWEEN 35.46067 AND 38.82259 AND lon BETWEEN 8.4375 AND 12.65625
GROUP BY governorate

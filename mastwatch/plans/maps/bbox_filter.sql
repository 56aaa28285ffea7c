-- uses: readings
SELECT row_id, cell_name, lat, lon
FROM readings
WHERE lat BETWEEN 35.46067 AND 38.82259 AND lon BETWEEN 8.4375 AND 12.65625

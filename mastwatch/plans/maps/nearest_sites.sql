-- uses: readings, site_positions
WITH sites AS (
    SELECT * FROM site_positions JOIN (SELECT enodeb_name, avg(load) AS load FROM readings GROUP BY ALL) USING (enodeb_name)
), pairs AS (
    SELECT a.enodeb_name, b.enodeb_name AS neighbour, a.load AS site_load, b.load AS neighbour_load,
           2 * 6371.0088 * asin(sqrt(least(1,
               sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
           ))) AS distance_km
    FROM sites a JOIN sites b ON a.enodeb_name <> b.enodeb_name
)
SELECT enodeb_name,
       CAST(row_number() OVER (PARTITION BY enodeb_name ORDER BY round(distance_km, 6), neighbour) AS INTEGER) AS rank,
       neighbour, distance_km, site_load, neighbour_load
FROM pairs
WHERE distance_km <= 10
QUALIFY rank <= 3

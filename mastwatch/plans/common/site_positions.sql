SELECT enodeb_name, latitude AS lat, longitude AS lon
FROM cell_kpis
WHERE enodeb_name IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
GROUP BY enodeb_name, latitude, longitude
QUALIFY row_number() OVER (PARTITION BY enodeb_name ORDER BY count(*) DESC, latitude, longitude) = 1

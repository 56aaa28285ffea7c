-- uses: tiled
WITH RECURSIVE hot AS (
    SELECT zoom, x, y, count(*) AS n_hot FROM tiled
    WHERE zoom IN (11, 15) AND load >= 80 AND NOT geo_imputed AND (lat <> 0 OR lon <> 0)
    GROUP BY ALL
), reach AS (
    SELECT zoom, x, y, x AS to_x, y AS to_y FROM hot
    UNION
    SELECT reach.zoom, reach.x, reach.y, hot.x, hot.y
    FROM reach JOIN hot ON hot.zoom = reach.zoom AND abs(hot.x - to_x) <= 1 AND abs(hot.y - to_y) <= 1
)
SELECT own.zoom, own.x, own.y, own.n_hot, min([to_x, to_y])[1] AS hotspot_x, min([to_x, to_y])[2] AS hotspot_y,
       count(*) AS hotspot_tiles, CAST(sum(other.n_hot) AS BIGINT) AS hotspot_readings
FROM hot own
JOIN reach USING (zoom, x, y)
JOIN hot other ON other.zoom = own.zoom AND other.x = to_x AND other.y = to_y
GROUP BY own.zoom, own.x, own.y, own.n_hot

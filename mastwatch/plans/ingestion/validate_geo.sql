-- uses: readings
SELECT row_id, lat, lon, geo_imputed, abs(lat) <= 90 AND abs(lon) <= 180 AS geo_valid,
       CASE WHEN abs(lat) > 90 AND abs(lon) > 180 THEN 'both'
            WHEN abs(lat) > 90 THEN 'latitude'
            WHEN abs(lon) > 180 THEN 'longitude' END AS reason
FROM readings

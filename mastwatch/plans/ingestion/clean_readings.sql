-- uses: readings
SELECT row_id, CAST(day AS TIMESTAMP) AS ts, strftime(day, '%Y-%m-%dT00:00:00.000Z') AS date_iso,
       lat AS latitude, lon AS longitude, {'lat': lat, 'lon': lon} AS location, geo_imputed
FROM readings

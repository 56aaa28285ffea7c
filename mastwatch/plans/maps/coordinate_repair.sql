-- uses: site_positions
SELECT row_id,
       CASE WHEN is_usable THEN latitude ELSE coalesce(lat, 0) END AS lat,
       CASE WHEN is_usable THEN longitude ELSE coalesce(lon, 0) END AS lon,
       CASE WHEN is_usable THEN 'own' WHEN site_positions.lat IS NOT NULL THEN 'site' ELSE 'none' END AS origin
FROM (SELECT *, abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS is_usable
      FROM cell_kpis)
LEFT JOIN site_positions USING (enodeb_name)

-- uses: tiled
SELECT row_id, x, y FROM cell_kpis LEFT JOIN (SELECT row_id, x, y FROM tiled WHERE zoom = 8) USING (row_id)

WITH kpis AS (
    SELECT column_name, row_number() OVER () - 2 AS field FROM (DESCRIBE SELECT * FROM cell_kpis)
    QUALIFY field BETWEEN 14 AND 67
), cells AS (
    SELECT row_id, field, value
    FROM (SELECT * EXCLUDE (received_at, date_text, enodeb_name, duplex_mode, cell_name, dl_bandwidth, tx_rx_mode,
                            enodeb_function_name, integrity, governorate) FROM cell_kpis)
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    JOIN kpis USING (column_name)
    WHERE isfinite(value)
), pairs AS (
    SELECT a.field AS field_a, b.field AS field_b, count(*) AS n,
           CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS correlation
    FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.field < b.field
    GROUP BY a.field, b.field
)
SELECT a.column_name AS kpi_a, b.column_name AS kpi_b, coalesce(n, 0) AS n, correlation
FROM kpis a JOIN kpis b ON a.field < b.field
LEFT JOIN pairs ON field_a = a.field AND field_b = b.field

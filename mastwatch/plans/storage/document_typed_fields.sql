-- uses: json_objects
WITH members AS (
    SELECT document_id, member.key AS field, member.value ->> '$' AS text,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS type
    FROM json_objects, json_each(document) AS member
    WHERE member.key NOT IN ('Date', 'location')
    QUALIFY row_number() OVER (PARTITION BY document_id, member.key ORDER BY member.id DESC) = 1
), typed AS (
    SELECT field, type, text, first(type) OVER (PARTITION BY field ORDER BY received_at, document_id) AS field_type,
           CASE WHEN type = 'double' AND field_type = 'double' THEN CAST(text AS DOUBLE) END AS number
    FROM members JOIN kpi_documents USING (document_id)
    WHERE type <> 'null'
)
SELECT field, field_type, count(*) FILTER (type = field_type) AS n_values,
       count(*) FILTER (type <> field_type) AS n_conflicts,
       CASE WHEN field_type = 'string' THEN count(DISTINCT text) FILTER (type = 'string') END AS n_distinct,
       min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number,
       avg(number) FILTER (isfinite(number)) AS mean_number
FROM typed
GROUP BY field, field_type

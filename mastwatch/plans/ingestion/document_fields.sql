-- uses: json_objects
WITH members AS (
    SELECT document_id, member.key AS field,
           CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN member.type = 'VARCHAR' THEN 'string'
                ELSE lower(member.type) END AS json_type
    FROM json_objects, json_each(document) AS member
    QUALIFY row_number() OVER (PARTITION BY document_id, member.key ORDER BY member.id DESC) = 1
)
SELECT field, json_type, count(*) AS n_documents, min(document_id) AS first_document_id,
       count(nullif(json_type, 'null')) OVER (PARTITION BY field) > 1 AS conflict
FROM members
GROUP BY field, json_type

-- The documents that are one strict JSON object. DuckDB also accepts NaN, Infinity and trailing commas,
-- so those are looked for outside the strings.
SELECT document_id, CAST(document AS JSON) AS document
FROM kpi_documents
WHERE json_valid(document)
  AND regexp_matches(document, '^\s*\{')
  AND NOT regexp_matches(regexp_replace(document, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')

-- uses: files
SELECT batch_id, received_at, CAST(line_no AS INTEGER) AS line_no, line,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
           lambda field: CASE WHEN field LIKE '"%'
                              THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                              ELSE field END
       ) AS fields,
       list_transform(
           fields,
           lambda field: CASE WHEN regexp_full_match(field, ' *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Inf) *')
                              THEN try_cast(trim(field) AS DOUBLE) END
       ) AS numbers
FROM (SELECT batch_id, received_at, lines[1] AS header, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
      FROM files)
WHERE line <> header

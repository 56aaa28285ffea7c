-- uses: files
SELECT batch_id,
       CASE WHEN lines IS NULL THEN 'error'
            WHEN len(lines) = 0 THEN 'empty'
            WHEN len(lines) = 1 AND starts_with(lines[1], 'Date') THEN 'header_only'
            WHEN len(list_distinct(lines)) = 1 THEN 'no_rows'
            ELSE 'ok' END AS status,
       coalesce(len(list_filter(lines, lambda line: line <> lines[1])), 0) AS n_rows,
       octet_length(body) AS n_bytes
FROM files

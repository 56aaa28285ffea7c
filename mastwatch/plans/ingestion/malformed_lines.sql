-- uses: data_lines
WITH numeric_columns AS (
    SELECT list(column_name) AS names, list(column_type = 'DOUBLE') AS is_numeric
    FROM (DESCRIBE SELECT * EXCLUDE (row_id, received_at) FROM cell_kpis)
), checked AS (
    SELECT *, list_filter(range(1, 69), lambda i: is_numeric[i] AND fields[i] <> '' AND numbers[i] IS NULL) AS bad
    FROM data_lines, numeric_columns
)
SELECT batch_id, line_no, line, CAST(len(fields) AS INTEGER) AS n_fields, CAST(len(bad) AS INTEGER) AS n_bad,
       names[bad[1]] AS first_bad
FROM checked
WHERE len(fields) <> 68 OR len(bad) > 0

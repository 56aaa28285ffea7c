-- Each file's non-blank lines; null if it isn't UTF-8.
SELECT *,
       list_filter(
           regexp_split_to_array(try(decode(body)), '[\n\x0B\f\r\x1C-\x1E\x{85}\x{2028}\x{2029}]'),
           lambda line: regexp_matches(line, '[^\t\p{Z}]')
       ) AS lines
FROM kpi_files

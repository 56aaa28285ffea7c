-- uses: data_lines
SELECT batch_id, received_at, line_no,
       CASE WHEN regexp_full_match(fields[1], '\d\d-\d\d-\d{4}') AND fields[1] NOT LIKE '%0000'
            THEN CAST(try_strptime(fields[1], '%m-%d-%Y') AS DATE) END AS day,
       nullif(fields[2], '') AS enodeb_name,
       nullif(fields[5], '') AS cell_name,
       numbers[9] AS local_cell_id,
       CASE WHEN NOT isnan(numbers[11]) THEN numbers[11] ELSE 0 END AS lat,
       CASE WHEN NOT isnan(numbers[12]) THEN numbers[12] ELSE 0 END AS lon,
       numbers[15] AS avg_users,
       numbers[16] AS prb_load_dl,
       CASE WHEN isfinite(numbers[16]) THEN numbers[16] END AS load
FROM data_lines

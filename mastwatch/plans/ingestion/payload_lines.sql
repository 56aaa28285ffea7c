-- uses: data_lines
SELECT batch_id, line_no, line FROM data_lines

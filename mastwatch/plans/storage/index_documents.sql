-- uses: json_objects
WITH members AS (
    SELECT document_id, document,
           document ->> '$.Date' AS date_text,
           CASE WHEN json_type(document, '$.Date') <> 'VARCHAR' THEN NULL
                WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?)?')
                THEN try_cast(date_text AS TIMESTAMP)
                WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                THEN make_timestamp(epoch_us(try_cast(date_text AS TIMESTAMPTZ))) END AS ts,
           list_transform(
               [document -> '$.location.lat', document -> '$.location.lon',
                document -> '$."FT_PHYSICAL RESOURCE BLOCKS LOAD DL(%)"'],
               lambda value: CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(value AS DOUBLE) END
           ) AS numbers
    FROM json_objects
), outcomes AS (
    SELECT document_id,
           CASE WHEN members.document IS NULL THEN 'bad_json'
                WHEN date_text IS NOT NULL AND ts IS NULL THEN 'bad_date'
                WHEN (members.document ->> '$.location') IS NOT NULL
                     AND NOT coalesce(abs(numbers[1]) <= 90 AND abs(numbers[2]) <= 180, false) THEN 'bad_location'
                ELSE 'stored' END AS outcome
    FROM kpi_documents LEFT JOIN members USING (document_id)
)
SELECT outcomes.document_id, outcome, ts, document ->> '$."Cell Name"' AS cell_name,
       numbers[1] AS lat, numbers[2] AS lon, numbers[3] AS prb_load_dl
FROM outcomes LEFT JOIN members ON members.document_id = outcomes.document_id AND outcome = 'stored'

-- Status moves reported by UPDATE rows after dropping redelivered and replayed rows.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM loan_binlog),
ok AS (SELECT * FROM m WHERE msg_value IS NOT NULL AND json_valid(msg_value)
                         AND json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT'),
r AS (SELECT topic, part_id, msg_offset, msg_value,
             TRY_CAST(json_extract(msg_value, '$.es') AS BIGINT) AS es,
             json_extract_string(msg_value, '$.type') AS change_type,
             json_extract_string(msg_value, '$.table') AS table_name,
             unnest(range(CAST(json_array_length(json_extract(msg_value, '$.data')) AS BIGINT))) AS i
      FROM ok),
e AS (SELECT *, json_extract(msg_value, '$.data[' || i || ']') AS el,
                json_extract(msg_value, '$.old[' || i || ']') AS old_el FROM r),
d AS (SELECT *, row_number() OVER (PARTITION BY topic, part_id, table_name, change_type, es, el::VARCHAR
                                   ORDER BY msg_offset, i) AS dup FROM e),
u AS (SELECT * FROM d WHERE dup = 1 AND table_name = 'loan_application' AND change_type = 'UPDATE'
                        AND old_el IS NOT NULL AND json_type(old_el) = 'OBJECT' AND list_contains(json_keys(old_el), 'STATUS'))
SELECT json_extract_string(old_el, '$.STATUS') AS from_status, json_extract_string(el, '$.STATUS') AS to_status,
       count(*) AS transitions
FROM u GROUP BY ALL

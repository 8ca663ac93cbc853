-- Columns reported as changed by UPDATE rows, previous and new text.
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
k AS (SELECT *, unnest(json_keys(old_el)) AS column_name FROM e
      WHERE change_type = 'UPDATE' AND old_el IS NOT NULL AND json_type(old_el) = 'OBJECT')
SELECT topic, part_id, msg_offset, CAST(i AS INTEGER) AS row_index,
       json_extract_string(el, '$.APP_CODE') AS app_code, column_name,
       json_extract_string(old_el, '$."' || column_name || '"') AS old_value,
       json_extract_string(el, '$."' || column_name || '"') AS new_value
FROM k

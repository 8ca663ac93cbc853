-- Application code, submission and payout times and status of every decoded row.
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
                json_extract(msg_value, '$.old[' || i || ']') AS old_el FROM r)
SELECT topic, part_id, msg_offset, CAST(i AS INTEGER) AS row_index,
       json_extract_string(el, '$.APP_CODE') AS app_code,
       CASE WHEN regexp_full_match(json_extract_string(el, '$.first_submit'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(json_extract_string(el, '$.first_submit'), '%Y-%m-%d %H:%M:%S') END AS first_submit,
       CASE WHEN regexp_full_match(json_extract_string(el, '$.LOAN_TIME'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(json_extract_string(el, '$.LOAN_TIME'), '%Y-%m-%d %H:%M:%S') END AS loan_time,
       json_extract_string(el, '$.STATUS') AS status
FROM e

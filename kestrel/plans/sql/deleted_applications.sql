-- Applications whose latest change is a DELETE.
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
k AS (SELECT *, json_extract_string(el, '$.APP_CODE') AS app FROM e WHERE table_name = 'loan_application'),
l AS (SELECT *, row_number() OVER (PARTITION BY app ORDER BY es DESC NULLS LAST, part_id DESC, msg_offset DESC, i DESC) AS rn
      FROM k WHERE app IS NOT NULL)
SELECT app AS app_code,
       TRY_CAST(regexp_replace(json_extract_string(el, '$.APP_NO'), '^\s+|\s+$', '', 'g') AS BIGINT) AS app_no,
       make_timestamptz(es * 1000) AS deleted_at,
       json_extract_string(el, '$.STATUS') AS last_status,
       json_extract_string(el, '$.LOAN_TIME') IS NOT NULL AS was_paid_out
FROM l WHERE rn = 1 AND change_type = 'DELETE'

-- Schema-change messages.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM loan_binlog),
ok AS (SELECT * FROM m WHERE msg_value IS NOT NULL AND json_valid(msg_value)
                         AND json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT')
SELECT topic, part_id, msg_offset,
       make_timestamptz(TRY_CAST(json_extract(msg_value, '$.es') AS BIGINT) * 1000) AS event_time,
       json_extract_string(msg_value, '$.table') AS table_name,
       json_extract_string(msg_value, '$.sql') AS ddl_sql
FROM ok WHERE json_extract(msg_value, '$.isDdl') = 'true'::JSON

-- Change type of every distinct message that is exactly one JSON object.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM loan_binlog),
ok AS (SELECT * FROM m WHERE msg_value IS NOT NULL AND json_valid(msg_value)
                         AND json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT')
SELECT topic, part_id, msg_offset, json_extract_string(msg_value, '$.type') AS change_type FROM ok

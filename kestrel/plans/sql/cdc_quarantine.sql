-- Distinct messages that are not exactly one JSON object, with the reason.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM loan_binlog)
SELECT topic, part_id, msg_offset,
       CASE WHEN msg_value IS NULL THEN 'null'
            WHEN regexp_full_match(msg_value, '\s*') THEN 'empty' ELSE 'malformed' END AS reason,
       msg_value
FROM m
WHERE msg_value IS NULL OR NOT json_valid(msg_value)
   OR json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) <> 'OBJECT'

-- Loan change rows with the representative's supervisor and title.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM loan_binlog),
ok AS (SELECT * FROM m WHERE msg_value IS NOT NULL AND json_valid(msg_value)
                         AND json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT'),
r AS (SELECT topic, part_id, msg_offset, msg_value,
             unnest(range(CAST(json_array_length(json_extract(msg_value, '$.data')) AS BIGINT))) AS i
      FROM ok WHERE json_extract_string(msg_value, '$.table') = 'loan_application'),
e AS (SELECT *, json_extract(msg_value, '$.data[' || i || ']') AS el FROM r),
k AS (SELECT topic, part_id, msg_offset, CAST(i AS INTEGER) AS row_index,
             json_extract_string(el, '$.APP_CODE') AS app_code,
             TRY_CAST(regexp_replace(json_extract_string(el, '$.BELONG_SALE'), '^\s+|\s+$', '', 'g') AS BIGINT) AS rep_id
      FROM e)
SELECT k.*, s.top_id AS supervisor_id, CASE WHEN s.id IS NOT NULL THEN p.name END AS rep_title
FROM k LEFT JOIN sale_staff s ON s.id = k.rep_id LEFT JOIN sale_positions p ON p.id = s.position

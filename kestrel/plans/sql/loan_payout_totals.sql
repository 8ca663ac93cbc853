-- Paid-out loans per payout day at each application's latest change.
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
      FROM k WHERE app IS NOT NULL),
p AS (SELECT CAST(CASE WHEN regexp_full_match(json_extract_string(el, '$.LOAN_TIME'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                       THEN try_strptime(json_extract_string(el, '$.LOAN_TIME'), '%Y-%m-%d %H:%M:%S') END AS DATE) AS loan_date,
             TRY_CAST(json_extract_string(el, '$.R_LOAN_AMOUNT') AS DECIMAL(10,2)) AS amount
      FROM l WHERE rn = 1 AND change_type IS DISTINCT FROM 'DELETE')
SELECT loan_date, count(*) AS loan_count, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS loan_amount
FROM p WHERE loan_date IS NOT NULL GROUP BY ALL

-- Creation-month cohorts of applications first seen as INSERT, by stage reached.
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
o AS (SELECT *, row_number() OVER (PARTITION BY app ORDER BY es NULLS FIRST, part_id, msg_offset, i) AS first_rn,
                row_number() OVER (PARTITION BY app ORDER BY es DESC NULLS LAST, part_id DESC, msg_offset DESC, i DESC) AS last_rn
      FROM k WHERE app IS NOT NULL),
a AS (SELECT app,
             max(CASE WHEN first_rn = 1 THEN change_type END) AS first_type,
             max(CASE WHEN first_rn = 1 THEN left(json_extract_string(el, '$.CREATE_TIME'), 7) END) AS cohort_month,
             max(CASE WHEN last_rn = 1 THEN change_type END) AS last_type,
             max(CASE WHEN json_extract_string(el, '$.first_submit') IS NOT NULL THEN 1 ELSE 0 END) AS sub,
             max(CASE WHEN json_extract_string(el, '$.STATUS') IN ('20', '30') THEN 1 ELSE 0 END) AS appr,
             max(CASE WHEN json_extract_string(el, '$.LOAN_TIME') IS NOT NULL THEN 1 ELSE 0 END) AS paid
      FROM o GROUP BY app)
SELECT cohort_month, count(*) AS created, CAST(sum(sub) AS BIGINT) AS submitted, CAST(sum(appr) AS BIGINT) AS approved,
       CAST(sum(paid) AS BIGINT) AS paid_out, CAST(sum(CASE WHEN last_type = 'DELETE' THEN 1 ELSE 0 END) AS BIGINT) AS deleted
FROM a WHERE first_type = 'INSERT' GROUP BY ALL

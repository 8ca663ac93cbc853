-- Messages and data rows per table, change type and UTC+8 day of the commit.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value FROM loan_binlog),
ok AS (SELECT * FROM m WHERE msg_value IS NOT NULL AND json_valid(msg_value)
                         AND json_type(CASE WHEN json_valid(msg_value) THEN msg_value END) = 'OBJECT')
SELECT json_extract_string(msg_value, '$.table') AS table_name,
       json_extract_string(msg_value, '$.type') AS change_type,
       CAST(make_timestamp((TRY_CAST(json_extract(msg_value, '$.es') AS BIGINT) + 28800000) * 1000) AS DATE) AS event_date,
       count(*) AS messages,
       CAST(sum(coalesce(json_array_length(json_extract(msg_value, '$.data')), 0)) AS BIGINT) AS changed_rows
FROM ok GROUP BY ALL

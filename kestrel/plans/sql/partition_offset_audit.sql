-- Offset holes and repeated rows per partition of both recorded topics.
WITH r AS (SELECT topic, part_id, msg_offset FROM topic_messages
           UNION ALL SELECT topic, part_id, msg_offset FROM loan_binlog)
SELECT topic, part_id, count(DISTINCT msg_offset) AS messages, min(msg_offset) AS min_offset,
       max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       count(*) - count(DISTINCT msg_offset) AS repeated_rows
FROM r GROUP BY ALL

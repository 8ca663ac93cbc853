-- Messages per daily batch (UTC+8 days from 2026-01-01) and exact value.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value, msg_time FROM topic_messages)
SELECT CAST(floor((epoch_us(msg_time) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+08')) / 86400000000) AS BIGINT) AS batch_id,
       msg_value, count(*) AS n
FROM m GROUP BY ALL

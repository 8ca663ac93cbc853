-- Lifetime total per value at every daily batch in which the value occurs.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_value, msg_time FROM topic_messages),
b AS (SELECT CAST(floor((epoch_us(msg_time) - epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+08')) / 86400000000) AS BIGINT) AS batch_id,
             msg_value, count(*) AS n FROM m GROUP BY ALL)
SELECT batch_id, msg_value,
       CAST(sum(n) OVER (PARTITION BY msg_value ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM b

-- Messages more than five minutes behind the latest earlier time of their partition.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_time FROM topic_messages),
p AS (SELECT *, max(msg_time) OVER (PARTITION BY topic, part_id ORDER BY msg_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM m)
SELECT topic, part_id, msg_offset, msg_time,
       CAST((epoch_us(prior_max) - epoch_us(msg_time)) // 1000 AS BIGINT) AS lateness_ms
FROM p WHERE (epoch_us(prior_max) - epoch_us(msg_time)) // 1000 > 300000

WITH received AS (
    SELECT m.topic, m.msg_time, min(a.received_at) AS came
    FROM (SELECT DISTINCT topic, part_id, msg_offset, msg_time FROM topic_messages) m
    JOIN topic_arrivals a USING (topic, part_id, msg_offset)
    GROUP BY m.topic, m.part_id, m.msg_offset, m.msg_time),
timed AS (
    SELECT topic, (epoch_us(msg_time) // 600000000 + 1) * 600000000 AS window_end,
           max(epoch_us(msg_time)) OVER (PARTITION BY topic ORDER BY epoch_us(came) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM received)
SELECT topic, minutes::INT AS allowance_minutes, count(*) AS messages,
       count(*) FILTER (WHERE newest - minutes * 60000000 >= window_end) AS missed,
       floor(max(newest - window_end) / 1000)::BIGINT AS needed_ms
FROM timed, (SELECT unnest([10, 60, 360, 1440, 5760])::BIGINT AS minutes)
GROUP BY topic, minutes

-- Messages and distinct keys per topic in ten-minute windows aligned to the epoch.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key, msg_time FROM topic_messages),
w AS (SELECT topic, msg_key, make_timestamptz((epoch_us(msg_time) // 600000000) * 600000000) AS window_start FROM m)
SELECT topic, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS messages,
       count(DISTINCT msg_key) AS distinct_keys
FROM w GROUP BY topic, window_start

-- Sessions per key separated by gaps longer than 30 minutes.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key, msg_time FROM topic_messages WHERE msg_key IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(msg_time) - epoch_us(lag(msg_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS brk
      FROM m WINDOW w AS (PARTITION BY topic, msg_key ORDER BY msg_time)),
s AS (SELECT *, sum(brk) OVER (PARTITION BY topic, msg_key ORDER BY msg_time, brk DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT topic, msg_key, min(msg_time) AS session_start, max(msg_time) AS session_end, count(*) AS messages
FROM s GROUP BY topic, msg_key, sid

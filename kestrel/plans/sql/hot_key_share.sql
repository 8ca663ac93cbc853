-- Keys with at least 5% of their topic's distinct messages.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key FROM topic_messages),
n AS (SELECT topic, count(*) AS total FROM m GROUP BY ALL),
k AS (SELECT topic, msg_key, count(*) AS messages FROM m WHERE msg_key IS NOT NULL GROUP BY ALL)
SELECT k.topic, k.msg_key, k.messages, CAST(k.messages AS DOUBLE) / n.total AS share
FROM k JOIN n USING (topic) WHERE CAST(k.messages AS DOUBLE) / n.total >= 0.05

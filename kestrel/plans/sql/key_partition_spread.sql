-- Keys that occur in two or more partitions of a topic.
WITH m AS (SELECT DISTINCT topic, part_id, msg_offset, msg_key FROM topic_messages WHERE msg_key IS NOT NULL)
SELECT topic, msg_key, CAST(count(DISTINCT part_id) AS INTEGER) AS partitions, count(*) AS messages
FROM m GROUP BY ALL HAVING count(DISTINCT part_id) >= 2
